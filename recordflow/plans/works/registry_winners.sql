-- The winning record of each DOI.
SELECT * FROM registry_records
WHERE doi IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY doi ORDER BY indexed.date_time DESC NULLS LAST, record_id) = 1
