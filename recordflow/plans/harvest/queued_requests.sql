-- The requests that the host queue makes for the frontier, without their times.
WITH answered AS (
    SELECT doi, code, error, coalesce(code IN (429, 503), false) AS is_busy, retry_after,
        if(contains(final_url, '://'), lower(regexp_extract(final_url, '://([^/:?#]*)', 1)),
            'doi.example') AS host
    FROM ({{frontier_fetches}})
    LEFT JOIN publisher_pages USING (doi)
    LEFT JOIN (SELECT doi, retry_after FROM ({{response_header_columns}})) USING (doi)
)
SELECT doi, unnest(if(is_busy, [1, 2, 3], [1])) AS attempt, host, code, error,
    if(is_busy, least(coalesce(retry_after, 60), 86400), 0)::INT AS pause_seconds
FROM answered
