SELECT * FROM (
    SELECT
        pmid, r.doi AS registry_doi,
        unnest(['title', 'volume', 'issue', 'year', 'author_count']) AS field_name,
        unnest([nullif(b.normalized_title, ''), b.volume, b.issue,
            year(b.publication_date)::VARCHAR, len(b.authors)::VARCHAR]) AS biomed_value,
        unnest([nullif(r.normalized_title, ''), r.volume, r.issue,
            year(r.created_date)::VARCHAR, len(r.authors)::VARCHAR]) AS registry_value
    FROM ({{biomed_works}}) b JOIN ({{registry_works}}) r ON lower(b.ids.doi) = lower(r.doi))
WHERE biomed_value <> registry_value
