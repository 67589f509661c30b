WITH authored AS (
    SELECT
        upper(trim(string_split(person.orcid, '/')[-1], ' ')) AS orcid, work_key,
        min(year(created_date)) AS first_year, max(year(created_date)) AS last_year
    FROM (
        SELECT lower(doi) AS work_key, created_date, unnest(authors) AS person
        FROM ({{registry_works}}))
    GROUP BY ALL
)
SELECT
    orcid, count(*) AS works, min(first_year)::INT AS first_year, max(last_year)::INT AS last_year,
    sum(cited_by)::BIGINT AS citations, (count(*) FILTER (cited_by >= place))::INT AS h_index
FROM (
    SELECT *, row_number() OVER (PARTITION BY orcid ORDER BY cited_by DESC) AS place
    FROM authored JOIN ({{citation_counts}}) USING (work_key)
    WHERE orcid <> '')
GROUP BY orcid
