SELECT pmid, doi, biomed_first, registry_first, greatest(biomed_first, registry_first) AS linked_at
FROM (
    SELECT medlinecitation.pmid._value AS pmid, doi,
        min(landed_at) AT TIME ZONE 'UTC' AS biomed_first
    FROM biomed_records JOIN (SELECT record_id, doi FROM ({{biomed_identifiers}})) USING (record_id)
    GROUP BY ALL)
JOIN (
    SELECT lower(doi) AS doi, min(landed_at) AT TIME ZONE 'UTC' AS registry_first
    FROM registry_records GROUP BY ALL) USING (doi)
WHERE pmid IS NOT NULL
