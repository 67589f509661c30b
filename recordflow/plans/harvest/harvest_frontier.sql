SELECT lower(doi) AS doi FROM registry_records WHERE doi IS NOT NULL
EXCEPT SELECT result_key FROM ({{distinct_results}})
