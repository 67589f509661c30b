WITH RECURSIVE members AS MATERIALIZED (
    SELECT 'registry:' || doi AS member_id, lower(doi) AS doi, normalized_title AS title
    FROM ({{registry_works}})
    UNION ALL SELECT 'biomed:' || pmid, lower(ids.doi), normalized_title FROM ({{biomed_works}})
    UNION ALL
    SELECT 'repository:' || identifier, lower(ids.doi), normalized_title FROM ({{repository_works}})
), ties AS MATERIALIZED (
    SELECT a.member_id AS near, b.member_id AS far FROM members a JOIN members b USING (doi)
    UNION
    SELECT a.member_id, b.member_id FROM members a JOIN members b USING (title)
    WHERE length(title) > 20
), reached AS (
    SELECT member_id, member_id AS near FROM members
    UNION SELECT member_id, far FROM reached JOIN ties USING (near)
)
SELECT
    member_id, cluster_id,
    count(*) OVER (PARTITION BY cluster_id) AS cluster_size,
    count(DISTINCT doi) OVER (PARTITION BY cluster_id) AS cluster_dois
FROM members
JOIN (SELECT member_id, min(near) AS cluster_id FROM reached GROUP BY ALL) USING (member_id)
