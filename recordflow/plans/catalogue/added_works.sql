-- The works that the catalogue lacks, given the `directory_articles` of the dump.
WITH titled AS (
    SELECT *, list_transform([title], {{title_normaliser}})[1] AS key
    FROM (
        SELECT 'repository' AS source, identifier AS location_id, NULL AS datestamp,
            list_transform([ids.doi], {{doi_cleaner}})[1] AS doi, title, authors, publisher, type
        FROM ({{repository_works}})
        UNION ALL
        SELECT 'directory', article_id, datestamp,
            list_filter(list_transform(identifiers, {{doi_cleaner}}), lambda d: d IS NOT NULL)[1],
            title, authors, publisher, type
        FROM directory_articles WHERE article_id IS NOT NULL)
), locations AS (
    SELECT *, if(length(key) > 20, key, NULL) AS title_key FROM titled WHERE key <> ''
    QUALIFY row_number() OVER (PARTITION BY source, location_id ORDER BY
        datestamp DESC, doi DESC, title DESC, authors DESC, publisher DESC, type DESC) = 1
), known AS (
    SELECT lower(doi) AS doi, list_transform([title], {{title_normaliser}})[1] AS key
    FROM ({{merged_works}})
), unknown AS (
    FROM locations one WHERE NOT EXISTS (
        FROM known WHERE known.doi = one.doi OR one.doi IS NULL AND known.key = one.title_key)
), members AS (
    SELECT * REPLACE (coalesce(doi, (
        SELECT min(doi) FROM unknown other WHERE other.title_key = one.title_key
        HAVING count(DISTINCT doi) = 1)) AS doi)
    FROM unknown one
)
SELECT source, location_id, doi, title, authors, publisher, type, count(*) OVER work AS copies
FROM members
WINDOW work AS (PARTITION BY coalesce(doi, title_key, source || ' ' || location_id))
QUALIFY row_number() OVER (work ORDER BY authors IS NULL, source, location_id) = 1
