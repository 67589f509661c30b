WITH edges AS MATERIALIZED ({{citation_edges}})
SELECT
    one.citing_key AS work_key, other.citing_key AS related_key,
    row_number() OVER (PARTITION BY work_key ORDER BY count(*) DESC, related_key)::INT AS related_rank,
    count(*) AS shared_references
FROM edges one JOIN edges other USING (cited_key)
WHERE one.citing_key <> other.citing_key
GROUP BY work_key, related_key
HAVING count(*) >= 2
QUALIFY related_rank <= 10
