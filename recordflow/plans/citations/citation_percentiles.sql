SELECT
    work_key, created_year, cited_by,
    (rank() OVER (PARTITION BY created_year ORDER BY cited_by) - 1
        + count(*) OVER (PARTITION BY created_year, cited_by) / 2)
    / count(*) OVER (PARTITION BY created_year) AS percentile
FROM (
    SELECT lower(doi) AS work_key, min(year(created_date))::INT AS created_year
    FROM ({{registry_works}})
    GROUP BY work_key)
JOIN ({{citation_counts}}) USING (work_key)
