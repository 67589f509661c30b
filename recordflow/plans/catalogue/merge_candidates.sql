SELECT *,
    2 * (doi IS NOT NULL)::INT + 2 * (pmid IS NOT NULL)::INT + (title IS NOT NULL)::INT
    + (abstract IS NOT NULL)::INT + (authors IS NOT NULL)::INT
    + (publication_date IS NOT NULL)::INT AS quality_score
FROM (
    SELECT
        registry_doi, pmid, coalesce(b.doi, r.doi) AS doi, pmc_id,
        coalesce(b.title, r.title) AS title,
        coalesce(b.abstract, r.abstract) AS abstract,
        coalesce(b.type, r.type) AS work_type,
        coalesce(b.authors, r.authors) AS authors,
        coalesce(b.source_title, r.source_name) AS source_name,
        coalesce(b.source_issns, r.source_issns) AS source_issns,
        coalesce(b.volume, r.volume) AS volume,
        coalesce(b.issue, r.issue) AS issue,
        coalesce(b.publication_date, r.created_date::DATE) AS publication_date,
        coalesce(b.updated_date::TIMESTAMP, r.indexed_date) AS last_updated_date,
        if(pmid IS NULL, 'crossref', 'pubmed') AS primary_source,
        match_type
    FROM ({{match_cascade}})
    LEFT JOIN ({{biomed_conformed}}) b USING (pmid)
    LEFT JOIN ({{registry_works}}) r ON r.doi = registry_doi)
