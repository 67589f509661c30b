SELECT
    field_name,
    field_name IN (
        'DOI', 'type', 'title', 'abstract', 'publisher', 'container-title', 'ISSN', 'language',
        'issue', 'page', 'volume', 'indexed', 'created', 'deposited', 'author', 'reference',
        'funder') AS declared,
    count(*) AS records, count(DISTINCT file_id) AS files,
    min(arrived_at) AT TIME ZONE 'UTC' AS first_seen
FROM (
    SELECT file_id, arrived_at, unnest(list_distinct(json_keys(item))) AS field_name
    FROM (
        SELECT file_id, arrived_at,
            unnest(json_extract(if(json_valid(body), body, '{}'), '$.items[*]')) AS item
        FROM registry_files))
GROUP BY field_name
