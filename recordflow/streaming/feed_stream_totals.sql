SELECT source AS feed, count(*) AS records, count(*) - count(record_key) AS dropped,
    count(DISTINCT (record_key, version_time)) AS versions, count(DISTINCT record_key) AS works
FROM ({{arrivals}})
GROUP BY source
