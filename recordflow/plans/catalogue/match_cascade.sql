WITH biomed AS MATERIALIZED (
    SELECT pmid, ids.doi AS doi, normalized_title FROM ({{biomed_works}})
), registry AS MATERIALIZED (
    SELECT doi AS registry_doi, normalized_title FROM ({{registry_works}})
), by_doi AS (
    SELECT pmid, registry_doi, 'doi_match' AS match_type
    FROM biomed JOIN registry ON lower(doi) = lower(registry_doi)
), pairs AS (
    FROM by_doi
    UNION ALL
    SELECT pmid, registry_doi, 'title_match' FROM biomed JOIN registry USING (normalized_title)
    WHERE doi IS NULL AND length(normalized_title) > 20
        AND registry_doi NOT IN (SELECT registry_doi FROM by_doi)
)
FROM pairs
UNION ALL SELECT pmid, NULL, 'single_source' FROM biomed ANTI JOIN pairs USING (pmid)
UNION ALL
SELECT NULL, registry_doi, 'single_source' FROM registry ANTI JOIN pairs USING (registry_doi)
