WITH own AS ({{asserted_organisations}}), credited AS (
    SELECT work_key, organisation_id AS id, true AS is_own FROM own
    UNION ALL
    SELECT work_key, ancestor_id, false
    FROM own JOIN ({{organisation_ancestors}}) USING (organisation_id)
)
SELECT
    id AS organisation_id, name,
    count(DISTINCT work_key) FILTER (is_own) AS own_works, count(DISTINCT work_key) AS total_works
FROM ({{organisation_load}}) LEFT JOIN credited USING (id)
GROUP BY id, name
