SELECT
    doi,
    r.title[1] AS title,
    list_transform([r.title[1]], {{title_normaliser}})[1] AS normalized_title,
    type,
    list_transform(author, lambda a: {
        'given': a.given, 'family': a.family, 'name': a.name, 'orcid': a.orcid,
        'affiliations': list_transform(a.affiliation, lambda entry: entry.name)}) AS authors,
    publisher,
    container_title[1] AS source_name,
    issn AS source_issns,
    abstract,
    reference AS "references",
    funder, language, issue, page, volume,
    deposited.date_time AT TIME ZONE 'UTC' AS deposited_date,
    indexed.date_time AT TIME ZONE 'UTC' AS indexed_date,
    created.date_time AT TIME ZONE 'UTC' AS created_date
FROM ({{registry_winners}}) r
