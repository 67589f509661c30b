SELECT
    medlinecitation.pmid._value AS pmid,
    {'pmid': i.pmid, 'pmcid': i.pmcid, 'pii': i.pii, 'mid': i.mid, 'doi': i.doi} AS ids,
    article.articletitle AS title,
    list_transform([article.articletitle], {{title_normaliser}})[1] AS normalized_title,
    list_aggregate(article.abstract.abstracttext, 'string_agg', ' ') AS abstract,
    article.publicationtypelist.publicationtype[1]._value AS type,
    list_transform(article.authorlist.author, lambda a: {
        'given': a.forename, 'family': a.lastname, 'initials': a.initials,
        'affiliations': coalesce(list_filter(
            list_transform(a.affiliationinfo, lambda entry: entry.affiliation),
            lambda place: place IS NOT NULL), [])}) AS authors,
    article.journal.title AS source_title,
    list_filter(
        [article.journal.issn._value,
         nullif(medlinecitation.medlinejournalinfo.issnlinking, article.journal.issn._value)],
        lambda number: trim(number, ' ') <> '') AS source_issns,
    article.journal.journalissue.volume AS volume,
    article.journal.journalissue.issue AS issue,
    list_transform(pubmeddata.referencelist.reference, lambda cited: {
        'citation': cited.citation,
        'ids': list_transform(cited.articleidlist.articleid,
            lambda entry: {'id_type': entry._idtype, 'id_value': entry._value})}) AS "references",
    publication_date, created_date, updated_date
FROM (SELECT *, medlinecitation.article AS article FROM ({{biomed_winners}}))
JOIN ({{biomed_identifiers}}) i USING (record_id)
