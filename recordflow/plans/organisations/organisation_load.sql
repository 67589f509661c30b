SELECT * EXCLUDE (snapshot_date) FROM ({{organisation_releases}})
WHERE snapshot_date = (SELECT max(snapshot_date) FROM organisation_snapshots)
