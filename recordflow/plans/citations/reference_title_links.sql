WITH works AS MATERIALIZED ({{registry_works}}),
titled AS MATERIALIZED (
    SELECT
        citing_doi, reference_no::INT AS reference_no,
        list_transform([entry.article_title], {{title_normaliser}})[1] AS cited_title
    FROM (
        SELECT doi AS citing_doi, unnest("references") AS entry,
            generate_subscripts("references", 1) AS reference_no
        FROM works)
    WHERE entry.doi IS NULL AND entry.article_title IS NOT NULL
)
SELECT
    citing_doi, reference_no, count(DISTINCT lower(doi)) AS candidates,
    if(candidates = 1, min(lower(doi)), NULL) AS cited_doi
FROM titled
LEFT JOIN (FROM works WHERE length(normalized_title) > 20)
    ON normalized_title = cited_title AND lower(doi) <> lower(citing_doi)
GROUP BY citing_doi, reference_no
