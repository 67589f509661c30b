-- Every release of the register, flattened.
SELECT DISTINCT
    snapshot_date, id,
    list_filter(names, lambda entry: list_contains(entry.types, 'label'))[1].value AS name,
    place.country_code, place.country_name, place.name AS location_name,
    place.lat AS latitude, place.lng AS longitude, locations[1].geonames_id AS geonames_id,
    types, relationships, links, established, external_ids,
    admin.created.date AS created_date, admin.last_modified.date AS updated_date
FROM (SELECT *, locations[1].geonames_details AS place FROM organisation_snapshots)
