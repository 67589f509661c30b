SELECT *, count(*) OVER (PARTITION BY id_type, id_value) > 1 AS ambiguous
FROM (
    SELECT DISTINCT
        unnest(['doi', 'pmid', 'pmcid']) AS id_type,
        unnest([lower(doi), pmid::VARCHAR, pmc_id]) AS id_value,
        coalesce(lower(doi), 'pmid:' || pmid) AS work_key
    FROM ({{merge_candidates}}))
WHERE id_value IS NOT NULL
