WITH all_biomed AS (FROM biomed_records), all_registry AS (FROM registry_records),
earlier AS (
    WITH biomed_records AS (
        FROM all_biomed WHERE landed_at < TIMESTAMPTZ '2024-06-01 00:00:00+00'
    ), registry_records AS (
        FROM all_registry WHERE landed_at < TIMESTAMPTZ '2024-06-01 00:00:00+00'
    )
    FROM ({{keyed_works}})
), later AS ({{keyed_works}})
SELECT
    coalesce(earlier.work_key, later.work_key) AS work_key,
    CASE WHEN earlier.match_type IS NULL THEN 'inserted'
        WHEN later.match_type IS NULL THEN 'deleted' ELSE 'updated' END AS change_type,
    earlier.match_type AS old_match_type, later.match_type AS new_match_type,
    earlier.quality_score AS old_score, later.quality_score AS new_score
FROM earlier FULL JOIN later
    ON earlier.work_key = later.work_key AND (earlier.doi IS NULL) = (later.doi IS NULL)
WHERE earlier IS DISTINCT FROM later
