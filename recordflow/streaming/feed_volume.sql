SELECT
    source, version_time::DATE AS version_day, count(*) AS records,
    count(*) FILTER (record_key IS NULL) AS without_key,
    count(DISTINCT (record_key, version_time)) FILTER (record_key IS NOT NULL) AS versions
FROM ({{arrivals}})
WHERE version_time IS NOT NULL
GROUP BY source, version_day
