SELECT
    result_key AS doi, count(*) OVER (PARTITION BY result_key) AS attempts,
    last_harvested, code, s3_path, resolved_url, is_soft_block, error
FROM ({{distinct_results}})
WHERE result_key IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY result_key ORDER BY
    last_harvested DESC NULLS LAST, code DESC NULLS LAST, s3_path DESC NULLS LAST,
    resolved_url DESC NULLS LAST, is_soft_block DESC NULLS LAST, error DESC NULLS LAST) = 1
