WITH asked AS ({{harvest_frontier}})
FROM ({{recorded_fetches}})
