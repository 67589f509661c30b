"""Tests that a small incremental batch scans only a small fraction of the stored data."""

import re
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from recordflow.plans.catalogue.merge import rebuild_catalogue
from recordflow.plans.catalogue.update import (
    MERGED_FEEDS,
    STATE_SECTION,
    build_catalogue,
    update_catalogue,
)
from recordflow.plans.inputs import Inputs
from recordflow.plans.works import BIOMED, REGISTRY
from recordflow.plans.works.upkeep import (
    append_versions,
    upsert_works,
    versions_table,
    works_table,
)
from recordflow.scratch import materialize_to_parquet
from recordflow.sources import layout
from tests.support import final_plan, rows_read


@pytest.fixture(scope="module")
def records(spark, data_root):
    inputs = Inputs(spark, str(data_root / "sf0.1"))
    return {feed: inputs.records(feed) for feed in MERGED_FEEDS}


@pytest.fixture(scope="module")
def newer_record(records):
    old_df = records[REGISTRY].dropna(subset="doi").orderBy("doi").limit(1)
    return materialize_to_parquet(
        old_df.withColumn("indexed", F.struct(F.current_timestamp().alias("date_time")))
    )


@pytest.mark.parametrize(
    "step, table_of", [(upsert_works, works_table), (append_versions, versions_table)]
)
def test_single_record_write_scans_under_a_tenth_of_table(
    spark, warehouse, records, newer_record, step, table_of
):
    step(REGISTRY, records[REGISTRY], warehouse)
    table = table_of(REGISTRY, warehouse)
    rows_scanned = rows_read(spark, lambda: step(REGISTRY, newer_record, warehouse))
    assert 0 < rows_scanned < table.read().count() / 10
    lookup_df = REGISTRY.works(newer_record)
    matched_df = table.matching(lookup_df, ["doi", "indexed_date"])
    assert matched_df.count() == 1
    assert re.search(r"PartitionFilters: \[[^\]]*_bucket", final_plan(matched_df))


def test_incremental_update_scans_far_fewer_rows_than_rebuild(
    spark, warehouse, records, newer_record
):
    build_catalogue(records, warehouse)
    batch = {BIOMED: records[BIOMED].limit(0), REGISTRY: newer_record}
    update_cost = rows_read(spark, lambda: update_catalogue(batch, warehouse))
    rebuild_cost = rows_read(
        spark, lambda: rebuild_catalogue(warehouse.path(STATE_SECTION), warehouse)
    )
    assert 0 < update_cost < rebuild_cost / 4


def create_doi_keys_df(spark, *range_args):
    return spark.range(*range_args).selectExpr("'10.1000/' || id AS doi", "id")


def test_rows_scanned_scale_with_key_count_not_table_size(spark, warehouse):
    def measure_lookup(table, keys_df, expected_count):
        counts = []
        rows_scanned = rows_read(
            spark, lambda: counts.append(table.matching(keys_df, ["doi"]).count())
        )
        assert counts == [expected_count]
        return rows_scanned

    small, large = (warehouse.table(name, "doi") for name in ("small", "large"))
    small.replace(create_doi_keys_df(spark, 1_000_000))
    large.replace(create_doi_keys_df(spark, 2_000_000))
    existing_keys_df = create_doi_keys_df(spark, 0, 1_000_000, 5_000)
    small_cost = measure_lookup(small, existing_keys_df, 200)
    large_cost = measure_lookup(large, existing_keys_df, 200)
    assert large_cost < 2_000_000 / 50 and large_cost < 1.2 * small_cost
    assert (
        measure_lookup(large, create_doi_keys_df(spark, 0, 1_000_000, 1_000), 1_000)
        < 6 * large_cost
    )
    assert measure_lookup(large, create_doi_keys_df(spark, -200, 0), 0) < large_cost / 4


def test_lookup_above_key_limit_still_scans_about_one_page_per_key(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr(layout, "MOST_KEYS", 150)
    table = warehouse.table("large", "doi")
    matched_rows = []
    table.replace(create_doi_keys_df(spark, 1_000_000))
    keys_df = create_doi_keys_df(spark, 0, 1_000_000, 2_500)
    duplicated_keys_df = keys_df.union(keys_df)
    rows_scanned = rows_read(
        spark,
        lambda: matched_rows.extend(
            table.matching(duplicated_keys_df, ["doi"]).collect()
        ),
    )
    assert sorted(matched_rows) == sorted(keys_df.collect())
    assert rows_scanned < 2 * 128 * 400

    table.merge(keys_df.withColumn("id", F.lit(-1)), ["doi"])
    assert [row.id for row in table.read(near=keys_df.select("doi")).collect()] == [
        -1
    ] * 400


def test_growing_table_adds_buckets_and_lookups_stay_exact(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr(layout, "FOLDER_BYTES", 20_000)
    monkeypatch.setattr(layout, "MOST_KEYS", 600)
    table = warehouse.table("growing", "doi")
    table.replace(create_doi_keys_df(spark, 10))
    table.merge(create_doi_keys_df(spark, 30_000), ["doi"])
    table.merge(create_doi_keys_df(spark, 30_000, 30_010), ["doi"])
    assert len(list(Path(table.path).glob("*-compacted/_bucket=*"))) >= 16
    for count in (1, 500, 5_000):
        keys_df = create_doi_keys_df(spark, 30_010 - count, 30_020)
        assert (
            sorted(table.matching(keys_df, ["doi"]).collect())
            == keys_df.collect()[:count]
        )


def test_batch_of_any_size_scans_only_matching_month_partitions(
    spark, warehouse, records, monkeypatch
):
    monkeypatch.setattr(layout, "MOST_KEYS", 10)
    append_versions(REGISTRY, records[REGISTRY], warehouse)
    table = versions_table(REGISTRY, warehouse)
    key_columns = ["doi", "indexed_date"]
    march_filter = "indexed_date >= '2024-03-01 00:00:00Z' AND indexed_date < '2024-04-01 00:00:00Z'"
    march_df = materialize_to_parquet(
        table.read().filter(march_filter).select(key_columns)
    )
    pruned_df = table.read(near=table.keys_of(march_df))
    assert (
        rows_read(spark, pruned_df.count) == pruned_df.count() == march_df.count() > 10
    )
