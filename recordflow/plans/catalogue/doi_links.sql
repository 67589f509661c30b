SELECT
    pmid, r.doi AS registry_doi, lower(coalesce(b.ids.doi, r.doi)) AS doi_lower,
    CASE WHEN pmid IS NULL THEN 'registry_only' WHEN r.doi IS NULL THEN 'biomed_only' ELSE 'both'
    END AS status
FROM ({{biomed_works}}) b FULL JOIN ({{registry_works}}) r ON lower(b.ids.doi) = lower(r.doi)
