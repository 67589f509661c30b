-- The nodes of the citation graph.
SELECT lower(doi) AS work_key FROM ({{registry_works}})
UNION SELECT coalesce(ids.doi, 'pmid:' || pmid) FROM ({{biomed_works}})
