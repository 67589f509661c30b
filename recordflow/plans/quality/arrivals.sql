-- Every landed record by its source, key and version.
SELECT
    'registry' AS source, record_id, landed_at, doi AS record_key,
    indexed.date_time AT TIME ZONE 'UTC' AS version_time
FROM registry_records
UNION ALL
SELECT 'biomed', record_id, landed_at, medlinecitation.pmid._value::VARCHAR, updated_date::TIMESTAMP
FROM biomed_records JOIN ({{biomed_dates}}) USING (record_id)
UNION ALL
SELECT 'repository', record_id, landed_at, header.identifier, header.datestamp AT TIME ZONE 'UTC'
FROM repository_records
