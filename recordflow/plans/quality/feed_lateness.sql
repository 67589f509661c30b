WITH compared AS (
    SELECT *,
        record_key IS NOT NULL AND version_time IS NOT NULL AS usable,
        max(version_time) OVER (
            PARTITION BY source, record_key ORDER BY epoch_us(landed_at)
            RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest
    FROM ({{arrivals}})
)
SELECT
    source, (landed_at AT TIME ZONE 'UTC')::DATE AS landed_day, count(*) AS records,
    count(*) FILTER (NOT usable) AS unusable,
    count(*) FILTER (usable AND newest IS NULL) AS first_seen,
    count(*) FILTER (usable AND version_time > newest) AS newer,
    count(*) FILTER (usable AND version_time = newest) AS repeated,
    count(*) FILTER (usable AND version_time < newest) AS late,
    max((epoch_us(newest) - epoch_us(version_time)) // 1000000)
        FILTER (usable AND version_time < newest) AS max_late_seconds
FROM compared
GROUP BY source, landed_day
