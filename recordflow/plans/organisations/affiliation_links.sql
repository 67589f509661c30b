WITH texts AS (
    SELECT affiliation, count(*) AS mentions
    FROM (
        SELECT unnest(person.affiliations) AS affiliation
        FROM (SELECT unnest(authors) AS person FROM ({{registry_works}}))
        UNION ALL
        SELECT unnest(person.affiliations)
        FROM (SELECT unnest(authors) AS person FROM ({{biomed_works}})))
    WHERE affiliation IS NOT NULL
    GROUP BY affiliation
), bearers AS (
    SELECT lower(trim(entry.value, ' ')) AS piece, min(id) AS id
    FROM (
        SELECT id, unnest(names) AS entry FROM organisation_snapshots
        WHERE snapshot_date = (SELECT max(snapshot_date) FROM organisation_snapshots))
    GROUP BY piece
    HAVING count(DISTINCT id) = 1 AND piece <> ''
), linked AS (
    SELECT affiliation, arg_min(id, place) AS id
    FROM (
        SELECT affiliation, unnest(pieces) AS raw_piece, generate_subscripts(pieces, 1) AS place
        FROM (SELECT affiliation, regexp_split_to_array(affiliation, '[,;]') AS pieces FROM texts))
    JOIN bearers ON piece = lower(trim(raw_piece, ' '))
    GROUP BY affiliation
)
SELECT affiliation, mentions, id AS organisation_id, country_code
FROM texts LEFT JOIN linked USING (affiliation) LEFT JOIN ({{organisation_load}}) USING (id)
