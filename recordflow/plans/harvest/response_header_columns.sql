SELECT
    doi,
    headers['content-type'] AS content_type,
    try_cast(regexp_extract(headers['content-length'], '^\d{1,18}$') AS BIGINT) AS content_length,
    headers['content-language'] AS content_language,
    headers['server'] AS server,
    try_cast(regexp_extract(headers['retry-after'], '^\d{1,18}$') AS BIGINT) AS retry_after
FROM publisher_pages
