WITH candidates AS (
    SELECT pmid, registry_doi, coalesce(lower(doi), 'pmid:' || pmid) AS work_key,
        doi IS NULL OR row_number() OVER (
            PARTITION BY lower(doi) ORDER BY quality_score DESC, pmid NULLS LAST, registry_doi
        ) = 1 AS wins
    FROM ({{merge_candidates}})
), leads AS (
    SELECT source, record_key, bool_or(wins) AS wins,
        list_sort(list(DISTINCT work_key)) AS work_keys
    FROM (
        SELECT unnest(['biomed', 'registry']) AS source,
            unnest([pmid::VARCHAR, registry_doi]) AS record_key, work_key, wins
        FROM candidates)
    GROUP BY ALL
), records AS (
    SELECT *, min(record_id) OVER (PARTITION BY source, record_key, version_time) AS first_id,
        if(record_key IS NULL, NULL, first_value(record_id) OVER (
            PARTITION BY source, record_key ORDER BY version_time DESC NULLS LAST, record_id
        )) AS current_record_id
    FROM ({{arrivals}}) WHERE source <> 'repository'
)
SELECT source, record_id,
    CASE WHEN record_key IS NULL THEN 'no_key'
        WHEN record_id <> first_id THEN 'repeat'
        WHEN record_id <> current_record_id THEN 'superseded'
        WHEN wins THEN 'published' ELSE 'outranked' END AS fate,
    current_record_id, coalesce(work_keys, []) AS work_keys
FROM records LEFT JOIN leads USING (source, record_key)
