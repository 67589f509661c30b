-- A lambda from any spelling of a DOI to its clean form, or to null.
lambda spelling: nullif(regexp_extract(
    trim(regexp_replace(
        trim(lower(spelling), ' '),
        '^(doi:|info:doi/|https?://(dx\.)?doi\.(org|example)/)', ''), ' '),
    '^10\.\d{4,9}/[^\s\v]+$'), '')
