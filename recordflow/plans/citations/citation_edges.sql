WITH biomed AS MATERIALIZED (
    SELECT pmid, coalesce(ids.doi, 'pmid:' || pmid) AS work_key, "references"
    FROM ({{biomed_works}})
), mentions AS (
    SELECT citing_key, lower(entry.doi) AS cited_key, true AS from_registry
    FROM (SELECT lower(doi) AS citing_key, unnest("references") AS entry FROM ({{registry_works}}))
    UNION ALL
    SELECT citing_key, coalesce(lower(cited_doi), biomed.work_key), false
    FROM (
        SELECT
            citing_key,
            list_filter(entry.ids, lambda id: id.id_type = 'doi')[1].id_value AS cited_doi,
            list_filter(entry.ids, lambda id: id.id_type = 'pubmed')[1].id_value AS cited_pmid
        FROM (SELECT work_key AS citing_key, unnest("references") AS entry FROM biomed))
    LEFT JOIN biomed ON cited_pmid = pmid::VARCHAR
)
SELECT
    citing_key, cited_key,
    bool_or(from_registry) AS in_registry, bool_or(NOT from_registry) AS in_biomed
FROM mentions
WHERE cited_key <> citing_key AND cited_key IN ({{known_works}})
GROUP BY citing_key, cited_key
