WITH works AS MATERIALIZED (
    SELECT work_key, journal_id, year(publication_date)::INT AS publication_year
    FROM ({{keyed_works}})
    LEFT JOIN ({{journal_clusters}})
        ON issn = upper(trim(list_filter(source_issns, lambda text: trim(text, ' ') <> '')[1], ' '))
), citations AS MATERIALIZED (
    SELECT cited.journal_id, citing.publication_year
    FROM ({{citation_edges}})
    JOIN works citing ON citing.work_key = citing_key
    JOIN works cited ON cited.work_key = cited_key
    WHERE citing.publication_year - cited.publication_year IN (1, 2)
)
SELECT *, citations / nullif(prior_works, 0) AS impact
FROM (
    SELECT *,
        (SELECT count(*) FROM works WHERE journal_id IS NOT DISTINCT FROM own.journal_id
            AND own.publication_year - publication_year IN (1, 2)) AS prior_works,
        (SELECT count(*) FROM citations WHERE journal_id IS NOT DISTINCT FROM own.journal_id
            AND own.publication_year = publication_year) AS citations
    FROM (SELECT journal_id, publication_year, count(*) AS works FROM works GROUP BY ALL) own)
