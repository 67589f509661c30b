WITH RECURSIVE listed AS MATERIALIZED (
    SELECT DISTINCT work_id, upper(trim(issn, ' ')) AS issn
    FROM (
        SELECT 'r' || doi AS work_id, unnest(source_issns) AS issn FROM ({{registry_works}})
        UNION ALL SELECT 'b' || pmid, unnest(source_issns) FROM ({{biomed_works}}))
    WHERE trim(issn, ' ') <> ''
), ties AS MATERIALIZED (
    SELECT DISTINCT a.issn AS near, b.issn AS far FROM listed a JOIN listed b USING (work_id)
), reached AS (
    SELECT issn, issn AS near FROM listed
    UNION SELECT issn, far FROM reached JOIN ties USING (near)
), journals AS (
    SELECT issn, min(near) AS journal_id, count(*) AS journal_issns FROM reached GROUP BY issn
)
SELECT issn, journal_id, journal_issns, journal_works
FROM journals
JOIN (
    SELECT journal_id, count(DISTINCT work_id) AS journal_works
    FROM listed JOIN journals USING (issn) GROUP BY journal_id) USING (journal_id)
