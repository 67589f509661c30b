WITH timed AS (
    FROM ({{distinct_results}}) WHERE last_harvested IS NOT NULL
), runs AS (
    SELECT *, count(*) FILTER (gap > INTERVAL 30 MINUTES) OVER (ORDER BY last_harvested) AS run
    FROM (
        SELECT *, last_harvested - lag(last_harvested) OVER (ORDER BY last_harvested) AS gap,
            'DOI ' || coalesce(doi, '') || ': ' || error AS notice
        FROM timed)
)
SELECT
    min(last_harvested) AS run_start, max(last_harvested) AS run_end,
    count(*) AS processed, count(error) AS errors, 100 * errors / processed AS error_pct,
    (epoch_us(run_end) - epoch_us(run_start)) / 1e6 AS elapsed_seconds,
    if(elapsed_seconds = 0, 0, processed / (elapsed_seconds / 3600)) AS dois_per_hour,
    coalesce(first(notice ORDER BY last_harvested DESC, notice DESC) FILTER (error IS NOT NULL), '')
        AS last_error
FROM runs
GROUP BY run
