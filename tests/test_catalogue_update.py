"""Test that an incremental update, which recomputes only affected works, matches a full rebuild.

The records form hundreds of small, independent scenarios with disjoint keys. Each gets a single
change per update, so another change cannot mask a row missed by the search for affected works.
"""

from datetime import UTC, datetime
from itertools import count
from random import Random

import pyarrow as pa
import pytest

from recordflow.operators.unions import union_all
from recordflow.plans.catalogue.merge import MERGED_TABLE
from recordflow.plans.catalogue.update import (
    CHANGES_TABLE,
    STATE_SECTION,
    TIES_TABLE,
    build_catalogue,
    update_catalogue,
)
from recordflow.plans.works import BIOMED, REGISTRY
from recordflow.plans.works.upkeep import read_stored_works
from recordflow.sources.store import Table
from tests.support import assert_same_rows, run_sql_spec

NUM_SCENARIOS = 700


class RecordGenerator:
    """Generate yearly batches of synthetic records, retaining them to compute expected results."""

    def __init__(self, spark, odd_tables):
        self.spark = spark
        self.random = Random(4)
        self.ids = count()
        self.schemas = {
            f: odd_tables[f.table("records")].schema for f in (BIOMED, REGISTRY)
        }
        self.landed = {BIOMED: [], REGISTRY: []}

    def deliver(self, year, per_world):
        batch = {BIOMED: [], REGISTRY: []}
        for scenario_id in range(NUM_SCENARIOS):
            for feed in self.random.choices(list(batch), k=per_world):
                batch[feed].append(
                    {
                        "record_id": next(self.ids),
                        **self._record(feed, scenario_id, year),
                    }
                )
        for feed, records in batch.items():
            self.landed[feed] += records
        return {
            feed: self.spark.createDataFrame(self._table(feed, batch[feed]))
            for feed in batch
        }

    def expected(self, spec_name):
        tables = {
            f.table("records"): self._table(f, rows) for f, rows in self.landed.items()
        }
        return run_sql_spec(spec_name, **tables)

    def _table(self, feed, records):
        return pa.Table.from_pylist(records, self.schemas[feed])

    def _record(self, feed, scenario_id, year):
        choice = self.random.choice
        scenario_tag = "".join(chr(ord("k") + int(digit)) for digit in str(scenario_id))
        title = choice(
            [
                *(
                    f"Sufficiently long title {scenario_tag}{suffix}"
                    for suffix in "xxyy"
                ),
                "Short",
            ]
        )
        doi = f"10.1000/{scenario_id}{choice('aAbB')}"
        abstract = choice(["Text", None])
        if feed is REGISTRY:
            indexed = {"date_time": datetime(year, 1, 1, tzinfo=UTC)}
            return {
                "doi": doi,
                "title": [title],
                "abstract": abstract,
                "indexed": indexed,
            }
        citation = {
            "pmid": {"_value": 10 * scenario_id + choice(range(4))},
            "daterevised": {"year": str(year)},
            "article": {
                "articletitle": title,
                "abstract": {"abstracttext": [abstract]},
            },
        }
        article_ids = {
            "articleid": [{"_idtype": "doi", "_value": choice([doi, None, None])}]
        }
        return {
            "medlinecitation": citation,
            "pubmeddata": {"articleidlist": article_ids},
        }


@pytest.fixture
def sources(spark, odd_tables, warehouse):
    generator = RecordGenerator(spark, odd_tables)
    build_catalogue(generator.deliver(2020, per_world=7), warehouse)
    return generator


def test_incremental_updates_match_full_rebuild(sources, warehouse):
    for year in (2022, 2021):
        changes_df = update_catalogue(sources.deliver(year, per_world=1), warehouse)
        assert_same_rows(
            warehouse.table(MERGED_TABLE).read(), sources.expected("merged_works")
        )
        assert {row.change_type for row in changes_df.collect()} == {
            "inserted",
            "updated",
            "deleted",
        }


def test_update_looks_up_each_key_in_ties_table_once(sources, warehouse, monkeypatch):
    lookups = []

    def spy_read(table, *args, original_read=Table.read):
        if table.path.endswith(f"/{TIES_TABLE}") and args:
            lookups.append([key for (key,) in args[1].collect()])
        return original_read(table, *args)

    records = sources.deliver(2021, per_world=1)
    # Include each record twice, plus a third copy with a null key.
    key_columns = {BIOMED: "medlinecitation", REGISTRY: "doi"}
    for feed, df in records.items():
        records[feed] = union_all([df, df, df.drop(key_columns[feed])])
    monkeypatch.setattr(Table, "read", spy_read)
    update_catalogue(records, warehouse)

    lookup_keys = [key for keys in lookups for key in keys]
    assert len(lookups) == 4
    assert len(lookup_keys) == len(set(lookup_keys))
    assert_same_rows(
        warehouse.table(MERGED_TABLE).read(), sources.expected("merged_works")
    )


def test_update_interrupted_twice_publishes_changes_exactly_once(
    sources, warehouse, monkeypatch
):
    records = sources.deliver(2021, per_world=1)

    def run_update_failing_at(table_name):
        def failing_merge(table, *args, original_merge=Table.merge, **kwargs):
            if table.path.endswith(f"/{table_name}"):
                raise InterruptedError
            original_merge(table, *args, **kwargs)

        with monkeypatch.context() as patch, pytest.raises(InterruptedError):
            patch.setattr(Table, "merge", failing_merge)
            update_catalogue(records, warehouse)

    run_update_failing_at(MERGED_TABLE)
    published_df = warehouse.table(CHANGES_TABLE).read()
    run_update_failing_at(REGISTRY.table("works"))
    update_catalogue(records, warehouse)

    assert_same_rows(warehouse.table(CHANGES_TABLE).read(), published_df)
    assert_same_rows(
        warehouse.table(MERGED_TABLE).read(), sources.expected("merged_works")
    )
    state = warehouse.section(STATE_SECTION)
    assert_same_rows(
        read_stored_works(REGISTRY, state), sources.expected("registry_works")
    )


def test_doi_colliding_with_pmid_key_remains_separate_work(
    spark, odd_tables, warehouse
):
    def make_batch(biomed, registry):
        return {
            feed: spark.createDataFrame(
                pa.Table.from_pylist(records, odd_tables[feed.table("records")].schema)
            )
            for feed, records in {BIOMED: biomed, REGISTRY: registry}.items()
        }

    record_without_doi = {"record_id": 1, "medlinecitation": {"pmid": {"_value": 7}}}
    build_catalogue(make_batch([record_without_doi], []), warehouse)
    changes_df = update_catalogue(
        make_batch([], [{"record_id": 1, "doi": "pmid:7"}]), warehouse
    )
    assert changes_df.select("work_key", "change_type").collect() == [
        ("pmid:7", "inserted")
    ]
    works_df = warehouse.table(MERGED_TABLE).read().select("pmid", "doi")
    assert set(works_df.collect()) == {(7, None), (None, "pmid:7")}
