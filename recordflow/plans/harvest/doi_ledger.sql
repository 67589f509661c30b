WITH registered AS (
    SELECT lower(doi) AS doi, true AS in_registry, max(indexed.date_time) AS last_indexed
    FROM registry_records GROUP BY ALL
), indexed AS (
    SELECT doi, min(medlinecitation.pmid._value) AS first_pmid
    FROM biomed_records JOIN ({{biomed_identifiers}}) USING (record_id)
    WHERE medlinecitation.pmid._value IS NOT NULL GROUP BY ALL
), harvested AS (
    SELECT
        lower(coalesce(doi, CASE WHEN regexp_matches(url, '^https://doi\.(org|example)/')
            THEN regexp_replace(url, '^https://doi\.(org|example)/', '') END)) AS doi,
        max(last_harvested) AS last_harvested,
        if(bool_or(code = 200 AND error IS NULL AND is_soft_block IS NOT TRUE), 'good', 'failed')
            AS harvest
    FROM harvest_results GROUP BY 1
)
SELECT doi, in_registry IS NOT NULL AS in_registry, last_indexed AT TIME ZONE 'UTC' AS last_indexed,
    first_pmid, coalesce(harvest, 'never_tried') AS harvest,
    last_harvested AT TIME ZONE 'UTC' AS last_harvested
FROM registered FULL JOIN indexed USING (doi) FULL JOIN harvested USING (doi)
WHERE doi IS NOT NULL
