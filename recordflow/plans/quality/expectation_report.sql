SELECT
    source,
    unnest([key_rule, 'has_version', 'has_title']) AS rule_name,
    unnest(['drop', 'warn', 'warn']) AS on_failure,
    checked,
    unnest([checked - keyed, checked - versioned, checked - titled]) AS failed
FROM (
    SELECT
        source, key_rule, count(record_id) AS checked, count(record_key) AS keyed,
        count(version_time) AS versioned, count(nullif(normalized_title, '')) AS titled
    FROM (VALUES
        ('registry', 'valid_DOI'), ('biomed', 'valid_pmid'), ('repository', 'valid_identifier')
    ) rules(source, key_rule)
    LEFT JOIN (FROM ({{arrivals}}) JOIN ({{normalize_titles}}) USING (source, record_id))
        USING (source)
    GROUP BY source, key_rule)
