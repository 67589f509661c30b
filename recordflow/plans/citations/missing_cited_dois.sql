SELECT
    cited AS doi, count(*) AS mentions, count(DISTINCT citing) AS citing_works,
    min(created_date) AS first_cited
FROM (
    SELECT citing, created_date, list_transform([entry.doi], {{doi_cleaner}})[1] AS cited
    FROM (
        SELECT lower(doi) AS citing, created_date, unnest("references") AS entry
        FROM ({{registry_works}})))
ANTI JOIN registry_records known ON cited = lower(known.doi)
WHERE cited IS NOT NULL
GROUP BY cited
