SELECT
    record_id,
    CASE WHEN regexp_full_match(picked[1], ' *[+-]?\d+ *') THEN try_cast(picked[1] AS BIGINT)
    END AS pmid,
    lower(picked[2]) AS pmcid, lower(picked[3]) AS pii,
    lower(picked[4]) AS mid, lower(picked[5]) AS doi
FROM (
    SELECT record_id, list_transform(
        ['pubmed', 'pmc', 'pii', 'mid', 'doi'],
        lambda kind: list_filter(entries, lambda entry: entry._idtype = kind)[1]._value) AS picked
    FROM (SELECT record_id, pubmeddata.articleidlist.articleid AS entries FROM biomed_records))
