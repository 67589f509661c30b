WITH marks AS (
    SELECT header.identifier, max(header.datestamp) AS withdrawn_at
    FROM repository_records
    WHERE metadata IS NULL AND header.identifier IS NOT NULL AND header.datestamp IS NOT NULL
    GROUP BY ALL
), judged AS (
    SELECT marks.*, record_id, header.datestamp,
        coalesce(header.datestamp > withdrawn_at, false) AS is_kept
    FROM marks LEFT JOIN repository_records
        ON header.identifier = marks.identifier AND metadata IS NOT NULL
)
SELECT identifier, withdrawn_at AT TIME ZONE 'UTC' AS withdrawn_at,
    if(bool_or(is_kept), 'reinstated', 'withdrawn') AS status,
    count(record_id) FILTER (NOT is_kept) AS erased_records,
    count(*) FILTER (is_kept) AS kept_records,
    first(record_id ORDER BY datestamp DESC, record_id) FILTER (is_kept) AS current_record_id
FROM judged
GROUP BY identifier, judged.withdrawn_at
