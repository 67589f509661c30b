WITH RECURSIVE edges AS MATERIALIZED ({{citation_edges}}),
nodes AS MATERIALIZED (
    SELECT work_key, cites, count(*) OVER () AS size FROM ({{citation_counts}})
), scores AS (
    SELECT 0 AS iteration, work_key, cites, size, 1 / size AS score FROM nodes
    UNION ALL
    SELECT
        iteration + 1, work_key, cites, size,
        0.15 / size + 0.85 * (coalesce(inflow, 0) + sum(if(cites = 0, score, 0)) OVER () / size)
    FROM scores
    LEFT JOIN (
        SELECT cited_key, sum(score / cites) AS inflow
        FROM scores JOIN edges ON citing_key = work_key
        GROUP BY cited_key) ON cited_key = work_key
    WHERE iteration < 20
)
SELECT work_key, score FROM scores WHERE iteration = 20
