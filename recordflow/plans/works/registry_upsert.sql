WITH best AS (
    SELECT
        doi,
        landed_at >= TIMESTAMPTZ '2024-06-01 00:00:00+00' AS is_change,
        record_id, indexed.date_time AT TIME ZONE 'UTC' AS indexed_date, title[1] AS title,
        count(*) OVER (PARTITION BY doi, is_change) AS records
    FROM registry_records
    WHERE doi IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY doi, is_change ORDER BY indexed.date_time DESC NULLS LAST, record_id) = 1
), outcomes AS (
    SELECT
        doi,
        CASE WHEN kept.record_id IS NULL THEN 'inserted'
            WHEN incoming.record_id IS NULL THEN 'untouched'
            WHEN incoming.indexed_date > coalesce(kept.indexed_date, '-infinity') THEN 'updated'
            ELSE 'ignored' END AS outcome,
        coalesce(incoming.records, 0) AS changes
    FROM (FROM best WHERE NOT is_change) kept
    FULL JOIN (FROM best WHERE is_change) incoming USING (doi)
)
SELECT doi, outcome, record_id, indexed_date, title, changes
FROM outcomes JOIN best USING (doi)
WHERE is_change = (outcome IN ('inserted', 'updated'))
