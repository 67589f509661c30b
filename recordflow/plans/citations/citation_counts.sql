WITH edges AS MATERIALIZED ({{citation_edges}})
SELECT
    work_key,
    (SELECT count(*) FROM edges WHERE cited_key = work_key) AS cited_by,
    (SELECT count(*) FROM edges WHERE citing_key = work_key) AS cites
FROM ({{known_works}})
