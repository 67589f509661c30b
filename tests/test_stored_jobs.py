"""Tests for the tables that batch jobs write, including idempotency on reruns."""

import pytest

from recordflow.plans.inputs import NEW_SINCE, Inputs
from recordflow.plans.organisations import register
from recordflow.plans.quality.records import screen
from recordflow.plans.works import REGISTRY
from recordflow.plans.works.upkeep import apply_changes, upsert_works
from tests.support import assert_same_rows, to_dicts, run_sql_spec


@pytest.fixture
def inputs(spark, odd_dir):
    return Inputs(spark, odd_dir)


def test_apply_changes_is_idempotent(inputs, warehouse):
    initial_df, changes_df = inputs.records_split_at(REGISTRY, NEW_SINCE)
    upsert_works(REGISTRY, initial_df, warehouse)
    first_run_df, rerun_df = (
        apply_changes(REGISTRY, changes_df, warehouse) for _ in range(2)
    )
    assert {row.outcome for row in rerun_df.select("outcome").collect()} == {
        "ignored",
        "untouched",
    }
    assert_same_rows(rerun_df.drop("outcome"), first_run_df.drop("outcome"))


def test_organisations_are_written_only_when_changed(inputs, odd_dir, warehouse):
    table = warehouse.table(register.ORGANISATIONS_TABLE)
    snapshots = inputs.snapshots()
    oldest_release = register.release(
        snapshots, next(register.iter_release_dates(snapshots))
    )
    latest_release = register.get_latest_release(snapshots)
    for snapshot in (oldest_release, latest_release, latest_release):
        register.load_release(snapshot, table)
    assert table.version() == 2

    assert not register.resync(latest_release, table).isEmpty()
    assert register.resync(latest_release, table).isEmpty()
    assert table.version() == 3
    assert_same_rows(table.read(), run_sql_spec("organisation_load", odd_dir))


def test_screen_accepts_or_quarantines_every_record(inputs, odd_tables, warehouse):
    screen({REGISTRY: inputs.records(REGISTRY)}, warehouse)
    records = to_dicts(odd_tables["registry_records"])
    accepted = [record for record in records if record["doi"] is not None]
    quarantined = [
        record | {"broken_rule": "valid_DOI"}
        for record in records
        if record["doi"] is None
    ]
    assert_same_rows(warehouse.table("registry_accepted").read(), accepted)
    assert_same_rows(warehouse.table("registry_quarantine").read(), quarantined)
