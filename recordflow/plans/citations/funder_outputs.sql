SELECT
    lower(trim(coalesce(entry.doi, entry.name), ' ')) AS funder_key,
    year(created_date)::INT AS created_year,
    count(DISTINCT lower(doi)) AS works,
    len(list_distinct(flatten(list(entry.award)))) AS awards
FROM (SELECT doi, created_date, unnest(funder) AS entry FROM ({{registry_works}}))
WHERE funder_key <> ''
GROUP BY funder_key, created_year
