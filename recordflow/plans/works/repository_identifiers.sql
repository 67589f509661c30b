SELECT
    record_id,
    lower(string_split(header.identifier, ':')[if(starts_with(header.identifier, 'oai:'), 2, 1)])
        AS repository,
    lower(left(regexp_replace(
        list_filter(metadata.dc.identifier, lambda entry:
            regexp_matches(lower(entry), '^(doi:|https://doi\.(org|example)/)'))[1],
        '^(doi:|https://[^/]*/)', '', 'i'), 1000)) AS doi
FROM repository_records
