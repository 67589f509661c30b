WITH members AS MATERIALIZED (
    SELECT work_key, id, country_code, count(*) OVER (PARTITION BY work_key) AS team_size
    FROM ({{asserted_organisations}}) JOIN ({{organisation_load}}) ON id = organisation_id
)
SELECT
    a.id AS organisation_a, b.id AS organisation_b, count(*) AS works,
    sum(1 / (a.team_size - 1)) AS weight, a.country_code <> b.country_code AS international
FROM members a JOIN members b ON a.work_key = b.work_key AND a.id < b.id
GROUP BY ALL
