SELECT
    work_key, author_no::INT AS author_no,
    CASE author_no WHEN 1 THEN 'first' WHEN author_count THEN 'last' ELSE 'middle'
    END AS author_role,
    coalesce(author.name, concat_ws(' ', author.given, author.family)) AS display_name,
    author.orcid AS orcid, author.affiliations AS affiliations
FROM (
    SELECT work_key, unnest(authors) AS author, generate_subscripts(authors, 1) AS author_no,
        len(authors) AS author_count
    FROM ({{keyed_works}}))
