SELECT
    host, min(last_harvested) AS episode_start, max(last_harvested) AS episode_end,
    count(*) AS refusals
FROM (
    SELECT *, count(*) FILTER (gap > INTERVAL 30 MINUTES)
        OVER (PARTITION BY host ORDER BY last_harvested) AS episode
    FROM (
        SELECT *, last_harvested - lag(last_harvested)
            OVER (PARTITION BY host ORDER BY last_harvested) AS gap
        FROM ({{distinct_results}})
        WHERE (is_soft_block OR code IN (403, 429))
            AND last_harvested IS NOT NULL AND host IS NOT NULL))
GROUP BY host, episode
