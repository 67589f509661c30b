SELECT
    window_start, window_start + INTERVAL 1 HOUR AS window_end, count(*) AS processed,
    count(error) AS errors, count(*) FILTER (is_soft_block) AS soft_blocks,
    100 * errors / processed AS error_pct
FROM (
    SELECT *, time_bucket(INTERVAL 15 MINUTES, last_harvested) - to_minutes(unnest([0, 15, 30, 45]))
        AS window_start
    FROM ({{distinct_results}})
    WHERE last_harvested IS NOT NULL)
GROUP BY window_start
