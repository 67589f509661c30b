SELECT
    work_key, match_type, pmid, title,
    count(*) OVER (PARTITION BY match_type) AS stratum_size,
    stratum_size / least(stratum_size, 200) AS weight
FROM ({{keyed_works}})
QUALIFY row_number() OVER (PARTITION BY match_type ORDER BY md5(work_key), work_key) <= 200
