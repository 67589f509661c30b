SELECT *, works / sum(works) OVER (PARTITION BY publication_year) AS share_of_year
FROM (
    SELECT
        year(publication_date)::INT AS publication_year, primary_source, match_type,
        count(*) AS works, count(doi) AS with_doi, count(abstract) AS with_abstract,
        count(authors) AS with_authors, avg(quality_score) AS mean_score
    FROM ({{merged_works}})
    GROUP BY ALL)
