SELECT
    source, raw_text,
    list_transform([raw_text], {{doi_cleaner}})[1] AS clean_doi,
    count(*) AS occurrences
FROM (
    SELECT 'registry' AS source, doi AS raw_text FROM registry_records
    UNION ALL
    SELECT 'reference', entry.doi FROM (SELECT unnest(reference) AS entry FROM registry_records)
    UNION ALL
    SELECT 'biomed', entry._value
    FROM (SELECT unnest(pubmeddata.articleidlist.articleid) AS entry FROM biomed_records)
    WHERE entry._idtype = 'doi'
    UNION ALL
    SELECT 'repository', unnest(metadata.dc.identifier) FROM repository_records)
WHERE raw_text IS NOT NULL
GROUP BY source, raw_text
