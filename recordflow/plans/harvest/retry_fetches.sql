WITH asked AS (FROM ({{harvest_frontier}}) UNION ALL SELECT doi FROM ({{harvest_retry_frontier}}))
FROM ({{recorded_fetches}})
