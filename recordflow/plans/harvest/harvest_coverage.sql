SELECT
    publisher, count(*) AS works,
    count(*) FILTER (tries = 0) AS never_tried,
    count(*) FILTER (tries > 0 AND successes = 0) AS failed,
    count(*) FILTER (is_stale) AS stale,
    count(*) FILTER (successes > 0 AND is_stale IS NOT TRUE) AS fresh
FROM (
    SELECT
        publisher, count(result_key) AS tries, count(*) FILTER (is_good) AS successes,
        deposited_date > max(last_harvested) FILTER (is_good) AS is_stale
    FROM ({{registry_works}}) w LEFT JOIN ({{distinct_results}}) ON result_key = lower(w.doi)
    GROUP BY w.doi, publisher, deposited_date)
GROUP BY publisher
