WITH records AS (
    SELECT DISTINCT * FROM organisation_snapshots
), steps AS (
    SELECT snapshot_date AS later, lag(snapshot_date) OVER (ORDER BY snapshot_date) AS earlier
    FROM (SELECT DISTINCT snapshot_date FROM records)
    QUALIFY earlier IS NOT NULL
), compared AS (
    SELECT
        later AS snapshot_date, id,
        CASE WHEN a.id IS NULL THEN 'added' WHEN b.id IS NULL THEN 'removed' ELSE 'changed'
        END AS change_type,
        [if(a.admin IS DISTINCT FROM b.admin, 'admin', NULL),
         if(a.established IS DISTINCT FROM b.established, 'established', NULL),
         if(a.external_ids IS DISTINCT FROM b.external_ids, 'external_ids', NULL),
         if(a.links IS DISTINCT FROM b.links, 'links', NULL),
         if(a.locations IS DISTINCT FROM b.locations, 'locations', NULL),
         if(a.names IS DISTINCT FROM b.names, 'names', NULL),
         if(a.relationships IS DISTINCT FROM b.relationships, 'relationships', NULL),
         if(a.types IS DISTINCT FROM b.types, 'types', NULL)] AS differing
    FROM (FROM records JOIN steps ON snapshot_date = earlier) a
    FULL JOIN (FROM records JOIN steps ON snapshot_date = later) b USING (later, id)
)
SELECT
    snapshot_date, id, change_type,
    list_filter(differing, lambda field: field IS NOT NULL AND change_type = 'changed')
        AS changed_fields
FROM compared
WHERE change_type <> 'changed' OR list_count(differing) > 0
