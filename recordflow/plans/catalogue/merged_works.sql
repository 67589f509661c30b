SELECT * EXCLUDE (registry_doi) FROM ({{merge_candidates}})
QUALIFY doi IS NULL OR row_number() OVER (
    PARTITION BY lower(doi) ORDER BY quality_score DESC, pmid NULLS LAST, registry_doi) = 1
