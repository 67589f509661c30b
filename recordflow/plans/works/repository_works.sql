SELECT
    header.identifier AS identifier,
    repository,
    metadata.dc.title[1] AS title,
    list_transform([metadata.dc.title[1]], {{title_normaliser}})[1] AS normalized_title,
    metadata.dc.creator AS authors,
    metadata.dc.identifier AS identifiers,
    {'doi': doi} AS ids,
    metadata.dc.publisher AS publisher,
    metadata.dc.language AS language,
    metadata.dc.type AS type,
    metadata.dc.rights AS rights,
    CASE WHEN regexp_full_match(metadata.dc.date[1], '\d{4}(-\d\d-\d\d)?')
        AND NOT starts_with(metadata.dc.date[1], '0000')
        THEN try_strptime(metadata.dc.date[1], ['%Y-%m-%d', '%Y'])::DATE END AS published_date,
    header.datestamp AT TIME ZONE 'UTC' AS updated_date
FROM repository_records JOIN ({{repository_identifiers}}) USING (record_id)
WHERE header.identifier IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY header.identifier ORDER BY header.datestamp DESC NULLS LAST, record_id) = 1
