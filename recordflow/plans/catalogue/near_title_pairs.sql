-- Every pair of unlinked works whose titles reach a similarity of 0.8, found exhaustively.
WITH alone AS MATERIALIZED (
    FROM ({{match_cascade}}) WHERE match_type = 'single_source'
), titles AS MATERIALIZED (
    SELECT pmid, registry_doi, normalized_title AS title
    FROM alone JOIN ({{biomed_works}}) USING (pmid) WHERE ids.doi IS NULL
    UNION ALL
    SELECT pmid, registry_doi, normalized_title
    FROM alone JOIN ({{registry_works}}) ON doi = registry_doi
), pieces AS (
    SELECT pmid, registry_doi, unnest(runs) AS piece, len(runs) AS size
    FROM (
        SELECT *, list_distinct(list_transform(
            range(1, length(title) - 2), lambda start: substr(title, start, 4))) AS runs
        FROM titles WHERE length(title) > 20)
)
SELECT b.pmid, r.registry_doi, count(*) / (b.size + r.size - count(*)) AS similarity
FROM pieces b JOIN pieces r USING (piece)
WHERE b.pmid IS NOT NULL AND r.registry_doi IS NOT NULL
GROUP BY b.pmid, r.registry_doi, b.size, r.size
HAVING similarity >= 0.8
