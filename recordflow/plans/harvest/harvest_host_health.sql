SELECT
    host, count(*) AS results, count(*) FILTER (is_good) AS good,
    count(*) FILTER (is_soft_block) AS soft_blocks, count(*) FILTER (code >= 400) AS http_errors,
    avg(elapsed) FILTER (NOT isnan(elapsed)) AS mean_elapsed
FROM ({{distinct_results}})
GROUP BY host
