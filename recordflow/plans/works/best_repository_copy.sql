SELECT
    doi, identifier, repository, completeness,
    count(*) OVER (PARTITION BY doi) AS copies,
    count(DISTINCT repository) OVER (PARTITION BY doi) AS repositories
FROM (
    SELECT *, ids.doi AS doi,
        (title IS NOT NULL)::INT + (authors IS NOT NULL)::INT + (published_date IS NOT NULL)::INT
            AS completeness
    FROM ({{repository_works}}))
WHERE doi IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY doi ORDER BY completeness DESC, updated_date DESC NULLS LAST, identifier) = 1
