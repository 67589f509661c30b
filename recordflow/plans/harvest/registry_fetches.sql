WITH asked AS (SELECT DISTINCT doi FROM registry_records WHERE doi IS NOT NULL)
FROM ({{recorded_fetches}})
