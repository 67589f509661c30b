-- The log of weekly feed runs, from `delivered_files` (feed, file_id, arrived_at) and the
-- `delivered_records` (feed, file_id, record_key, version_time) that those files hold.
WITH files AS (
    SELECT *, date_trunc('week', arrived_at AT TIME ZONE 'UTC')::DATE AS run_week
    FROM delivered_files
), records AS (FROM delivered_records JOIN files USING (feed, file_id)),
versions AS (
    SELECT feed, min(run_week) AS run_week FROM records GROUP BY feed, record_key, version_time
), keys AS (
    SELECT *, max(latest) OVER (PARTITION BY feed, record_key ORDER BY run_week
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before
    FROM (
        SELECT feed, run_week, record_key, coalesce(max(version_time), '-infinity') AS latest
        FROM records WHERE record_key IS NOT NULL GROUP BY ALL)
), marks AS (
    SELECT feed, run_week, 'files' AS mark FROM files
    UNION ALL SELECT feed, run_week, 'records' FROM records
    UNION ALL SELECT feed, run_week, 'dropped' FROM records WHERE record_key IS NULL
    UNION ALL SELECT feed, run_week, 'new_versions' FROM versions
    UNION ALL SELECT feed, run_week, 'inserted' FROM keys WHERE before IS NULL
    UNION ALL SELECT feed, run_week, 'updated' FROM keys WHERE latest > before
)
SELECT *, (sum(inserted) OVER (PARTITION BY feed ORDER BY run_week))::BIGINT AS works
FROM (PIVOT marks ON mark IN ('files', 'records', 'dropped', 'new_versions', 'inserted', 'updated')
    USING count(*))
