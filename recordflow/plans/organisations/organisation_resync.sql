WITH kept AS ({{organisation_feed}}), wanted AS ({{organisation_load}})
SELECT
    id,
    CASE WHEN kept.id IS NULL THEN 'insert' WHEN wanted.id IS NULL THEN 'delete' ELSE 'update'
    END AS operation,
    kept.updated_date AS target_updated_date, wanted.updated_date AS snapshot_updated_date
FROM kept FULL JOIN wanted USING (id)
WHERE kept IS DISTINCT FROM wanted
