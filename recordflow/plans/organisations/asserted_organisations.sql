SELECT DISTINCT work_key, asserted.id AS organisation_id
FROM (SELECT work_key, unnest(place.id) AS asserted
    FROM (SELECT work_key, unnest(person.affiliation) AS place
        FROM (SELECT lower(doi) AS work_key, unnest(author) AS person FROM ({{registry_winners}}))))
