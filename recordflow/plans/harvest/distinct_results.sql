-- The distinct rows of the log of fetches, with their key, host and verdict.
SELECT
    * REPLACE (last_harvested AT TIME ZONE 'UTC' AS last_harvested),
    lower(CASE WHEN doi IS NOT NULL THEN doi
        WHEN starts_with(url, 'https://doi.org/') THEN url[17:]
        WHEN starts_with(url, 'https://doi.example/') THEN url[21:] END) AS result_key,
    if(contains(resolved_url, '://'), lower(regexp_extract(resolved_url, '://([^/:?#]*)', 1)), NULL)
        AS host,
    (code = 200 AND error IS NULL AND is_soft_block IS NOT TRUE) IS TRUE AS is_good
FROM (SELECT DISTINCT * FROM harvest_results)
