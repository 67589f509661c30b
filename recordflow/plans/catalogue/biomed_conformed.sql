SELECT pmid, ids.doi AS doi, ids.pmcid AS pmc_id, * EXCLUDE (pmid, ids) REPLACE (
    list_transform(authors, lambda a: {
        'given': a.given, 'family': a.family, 'name': concat_ws(' ', a.given, a.family),
        'orcid': NULL::VARCHAR, 'affiliations': a.affiliations}) AS authors)
FROM ({{biomed_works}})
