-- The merged works with their keys.
SELECT coalesce(lower(doi), 'pmid:' || pmid) AS work_key, * FROM ({{merged_works}})
