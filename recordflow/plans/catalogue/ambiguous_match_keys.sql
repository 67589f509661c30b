WITH works AS (
    SELECT true AS is_biomed, ids.doi AS doi, normalized_title FROM ({{biomed_works}})
    UNION ALL SELECT false, doi, normalized_title FROM ({{registry_works}})
)
SELECT
    key_type, key_value,
    count(*) FILTER (is_biomed) AS biomed_count,
    count(*) FILTER (NOT is_biomed) AS registry_count,
    biomed_count * registry_count AS possible_pairs
FROM (
    SELECT is_biomed, 'doi' AS key_type, lower(doi) AS key_value FROM works WHERE doi IS NOT NULL
    UNION ALL
    SELECT is_biomed, 'title', normalized_title FROM works WHERE length(normalized_title) > 20)
GROUP BY key_type, key_value
HAVING biomed_count > 1 OR registry_count > 1
