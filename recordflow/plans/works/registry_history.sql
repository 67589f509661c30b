WITH versions AS (
    SELECT *, indexed.date_time AT TIME ZONE 'UTC' AS valid_from FROM registry_records
    WHERE doi IS NOT NULL AND indexed.date_time IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY doi, indexed.date_time ORDER BY record_id) = 1
), compared AS (
    SELECT
        doi, valid_from, record_id,
        lead(valid_from) OVER timeline AS valid_to,
        row_number() OVER timeline AS version_no,
        [if(abstract IS DISTINCT FROM lag(abstract) OVER timeline, 'abstract', NULL),
         if(author IS DISTINCT FROM lag(author) OVER timeline, 'author', NULL),
         if(page IS DISTINCT FROM lag(page) OVER timeline, 'page', NULL),
         if(reference IS DISTINCT FROM lag(reference) OVER timeline, 'reference', NULL),
         if(title IS DISTINCT FROM lag(title) OVER timeline, 'title', NULL),
         if(volume IS DISTINCT FROM lag(volume) OVER timeline, 'volume', NULL)] AS differing
    FROM versions
    WINDOW timeline AS (PARTITION BY doi ORDER BY valid_from)
)
SELECT
    doi, valid_from, valid_to, version_no, record_id,
    list_filter(differing, lambda field: field IS NOT NULL AND version_no > 1) AS changed_fields
FROM compared
