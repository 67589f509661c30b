-- Replays the loads. After each run, `target` says which release every id's row stems from.
WITH RECURSIVE releases AS MATERIALIZED (
    SELECT dense_rank() OVER (ORDER BY snapshot_date) AS origin, * FROM ({{organisation_releases}})
), target AS (
    SELECT 1 AS run, id, origin, updated_date FROM releases WHERE origin = 1
    UNION ALL
    SELECT * FROM (
        SELECT * FROM (
            SELECT run + 1 AS run, id, origin, updated_date FROM target
            UNION ALL
            SELECT run + 1, id, origin, updated_date
            FROM releases
            JOIN (SELECT run, max(updated_date) AS mark FROM target GROUP BY run)
                ON origin = run + 1
            WHERE mark IS NULL OR updated_date > mark)
        WHERE run <= (SELECT max(origin) FROM releases)
        QUALIFY row_number() OVER (PARTITION BY id ORDER BY origin DESC) = 1)
)
SELECT * EXCLUDE (origin, snapshot_date)
FROM releases
SEMI JOIN (FROM target WHERE run = (SELECT max(origin) FROM releases)) USING (id, origin)
