SELECT
    result_key AS doi, count(*) AS attempts, max(last_harvested) AS last_attempt,
    first(error ORDER BY last_harvested DESC NULLS LAST, error DESC) FILTER (error IS NOT NULL)
        AS last_error
FROM ({{distinct_results}})
WHERE result_key IN (SELECT lower(doi) FROM registry_records)
GROUP BY result_key
HAVING NOT bool_or(is_good)
