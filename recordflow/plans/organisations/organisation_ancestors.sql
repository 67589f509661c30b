WITH RECURSIVE units AS MATERIALIZED ({{organisation_load}}),
parents AS MATERIALIZED (
    SELECT DISTINCT
        if(tie.type = 'parent', id, tie.id) AS unit, if(tie.type = 'parent', tie.id, id) AS parent
    FROM (SELECT id, unnest(relationships) AS tie FROM units)
    WHERE tie.type IN ('parent', 'child') AND tie.id <> id AND tie.id IN (SELECT id FROM units)
), paths AS (
    SELECT unit AS organisation_id, parent AS ancestor_id, [unit, parent] AS visited FROM parents
    UNION ALL
    SELECT organisation_id, parent, list_append(visited, parent)
    FROM paths JOIN parents ON unit = ancestor_id
    WHERE NOT list_contains(visited, parent)
)
SELECT
    organisation_id, ancestor_id, (min(len(visited)) - 1)::INT AS depth,
    ancestor_id NOT IN (SELECT unit FROM parents) AS is_root
FROM paths
GROUP BY organisation_id, ancestor_id
