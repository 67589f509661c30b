"""Tests that shuffles and writes of wide rows stay minimal, even without auto-broadcast joins."""

from datetime import UTC, datetime, timedelta
from random import Random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from recordflow.operators.sieve import HashPrefilter
from recordflow.operators.unions import union_all
from recordflow.plans.catalogue.merge import merge_works, rebuild_catalogue
from recordflow.plans.catalogue.update import build_catalogue
from recordflow.plans.learning.authors import disambiguate_authors
from recordflow.plans.works import BIOMED, REGISTRY, upkeep
from recordflow.plans.works.upkeep import (
    append_versions,
    read_stored_works,
    upsert_works,
)
from recordflow.sources.dealing import dealt_best, dealt_left_join
from recordflow.streaming.feeds import start_versions_stream
from recordflow.streaming.runner import Streams, await_stages
from tests.support import (
    assert_same_rows,
    bytes_shuffled,
    rows_read,
    rows_shuffled,
    rows_written,
)

ABSTRACT_BYTES = 20_000


@pytest.fixture(autouse=True)
def no_broadcasts(settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})


@pytest.fixture
def wide_records(spark, odd_tables):
    """Return a factory for synthetic registry records dominated by a large random hex abstract."""

    def make_records(record_ids, year=2020):
        records = [
            {
                "record_id": record_id,
                "doi": f"10.1000/{record_id}",
                "abstract": Random(record_id).randbytes(ABSTRACT_BYTES // 2).hex(),
                "indexed": {"date_time": datetime(year, 1, 1, tzinfo=UTC)},
            }
            for record_id in record_ids
        ]
        schema = odd_tables[REGISTRY.table("records")].schema
        return spark.createDataFrame(pa.Table.from_pylist(records, schema))

    return make_records


def test_build_shuffles_abstracts_once_for_works_and_once_for_catalogue(
    spark, warehouse, odd_tables, wide_records
):
    biomed_df = spark.createDataFrame(odd_tables[BIOMED.table("records")]).limit(0)
    records_by_feed = {BIOMED: biomed_df, REGISTRY: wide_records(range(200))}
    shuffle_bytes = bytes_shuffled(
        spark, lambda: build_catalogue(records_by_feed, warehouse)
    )
    assert shuffle_bytes < 2.5 * 200 * ABSTRACT_BYTES


@pytest.mark.parametrize(
    "few_beaten", [upkeep.FEW_BEATEN, 0], ids=["broadcast", "sieve"]
)
def test_upsert_shuffles_abstracts_once(
    spark, warehouse, wide_records, monkeypatch, few_beaten
):
    monkeypatch.setattr(upkeep, "FEW_BEATEN", few_beaten)
    stored_df = wide_records(range(200))
    batch_df = wide_records(range(50), 2019).union(wide_records(range(150, 300), 2021))
    upsert_works(REGISTRY, stored_df, warehouse)
    shuffle_bytes = bytes_shuffled(
        spark, lambda: upsert_works(REGISTRY, batch_df, warehouse)
    )
    assert shuffle_bytes < 1.5 * 200 * ABSTRACT_BYTES
    assert_same_rows(
        read_stored_works(REGISTRY, warehouse),
        REGISTRY.works(stored_df.union(batch_df)),
    )


def test_small_set_of_stale_works_is_filtered_in_one_scan(
    spark, warehouse, wide_records, monkeypatch, tmp_path
):
    stored_df = wide_records(range(20))
    incoming_df = wide_records(range(5), 2019).union(wide_records(range(15, 30), 2021))
    # Include each record twice, plus a third copy with a null key.
    batch_df = union_all([incoming_df, incoming_df, incoming_df.drop("doi")])
    upsert_works(REGISTRY, stored_df, warehouse)
    table = upkeep.works_table(REGISTRY, warehouse)

    upserts_df = upkeep.select_works_to_upsert(REGISTRY, batch_df, table, str(tmp_path))
    assert rows_read(spark, upserts_df.collect) == 20 + 5
    assert_same_rows(
        upserts_df, REGISTRY.traced_works(wide_records(range(15, 30), 2021))
    )
    monkeypatch.setattr(upkeep, "FEW_BEATEN", 4)
    assert_same_rows(
        upkeep.select_works_to_upsert(REGISTRY, batch_df, table, str(tmp_path)),
        upserts_df,
    )


def test_large_key_lookup_avoids_shuffling_unmatched_rows(spark, warehouse):
    table, rows = warehouse.table("large", "id"), []
    table.replace(spark.range(100_000))
    keys_df = spark.range(0, 100_000, 25)
    shuffle_rows = rows_shuffled(
        spark, lambda: rows.extend(table.matching(keys_df, ["id"]).collect())
    )
    assert sorted(rows) == keys_df.collect() and shuffle_rows < 20_000


def test_hot_key_is_reduced_before_shuffle(spark):
    df = spark.range(0, 100_000, 1, 4).selectExpr("nullif(id % 2, 0) AS key", "id")
    rows = []
    best_df = dealt_best(df, ["key"], [F.desc("id")], ["key"], "key")
    assert rows_shuffled(spark, lambda: rows.extend(best_df.collect())) < 50
    assert set(rows) == {(None, 99_998), (1, 99_999)} and len(rows) == 2


def test_partitioned_join_matches_left_join_with_null_and_duplicate_keys(spark):
    left_df = spark.createDataFrame(
        [("a", 1), ("a", 1), ("A", 2), (None, 3)], "key string, one int"
    )
    right_df = spark.createDataFrame(
        [("a", 4), ("a", None), ("b", 5), (None, 6)], ["key", "other"]
    )
    joined_df = dealt_left_join(
        left_df, right_df, "key", F.lower("key"), F.lower("key")
    )
    assert_same_rows(joined_df, left_df.join(right_df, "key", "left"))


@pytest.mark.parametrize("count", [0, 1, 20_000])
def test_prefilter_keeps_all_matches_with_few_false_positives(spark, count):
    df = spark.range(100_000)
    hash_col = F.xxhash64("id")
    prefilter = HashPrefilter(spark.range(count).select(hash_col))
    candidates_df = prefilter.suspects(df, hash_col)
    assert candidates_df.filter(F.col("id") < count).count() == count
    assert (
        100_000 - prefilter.cleared(df, hash_col).count()
        == candidates_df.count()
        < count + 2_000
    )


def test_author_disambiguation_does_not_shuffle_unused_features(spark):
    schema = """doi string, authors array<struct<
        given string, family string, orcid string, affiliations array<string>>>"""
    authors = [("Kim", f"member{i}", None, None) for i in range(500)]
    author_lists = [("large", authors), ("small", [("K.", "member7", None, None)])]
    works_df = spark.createDataFrame(author_lists, schema)
    rows = []
    shuffle_rows = rows_shuffled(
        spark, lambda: rows.extend(disambiguate_authors(works_df).collect())
    )
    assert shuffle_rows < 40 * len(authors)
    person_ids = {row[:2]: row.person_id for row in rows}
    assert person_ids["small", 1] == person_ids["large", 8] and len(
        set(person_ids.values())
    ) == len(authors)


def test_rebuild_from_upserted_works_shuffles_abstracts_about_once(
    spark, warehouse, odd_tables, wide_records
):
    biomed_df = spark.createDataFrame(odd_tables[BIOMED.table("records")]).limit(0)
    stored_df = wide_records(range(500))
    batch_df = wide_records(range(450, 1000), 2021)
    for feed, records_df in [
        (BIOMED, biomed_df),
        (REGISTRY, stored_df),
        (REGISTRY, batch_df),
    ]:
        upsert_works(feed, records_df, warehouse)
    tables = []
    shuffle_bytes = bytes_shuffled(
        spark, lambda: tables.append(rebuild_catalogue(warehouse.root, warehouse))
    )
    assert shuffle_bytes < 1.5 * 1000 * ABSTRACT_BYTES
    expected = merge_works(
        BIOMED.works(biomed_df), REGISTRY.works(stored_df.union(batch_df))
    )
    assert_same_rows(tables[0].read(), expected)


def test_large_merges_apply_upserts_and_deletes_in_order(spark, warehouse, monkeypatch):
    def make_df(start, end, value):
        return spark.range(start, end).selectExpr(
            "nullif(id, 0) AS key", f"{value} AS value"
        )

    monkeypatch.setattr("recordflow.sources.store.SIEVE_FROM_BYTES", 0)
    table = warehouse.table("merged", "key")
    table.replace(make_df(0, 1000, 1))
    table.merge(make_df(0, 300, 2), ["key"], delete=make_df(900, 1000, 0))
    table.merge(make_df(200, 400, 3), ["key"], delete=make_df(100, 200, 0))
    expected = (
        make_df(0, 100, 2).union(make_df(200, 400, 3)).union(make_df(400, 900, 1))
    )
    assert_same_rows(table.read(), expected)


def test_initial_versions_are_shuffled_once(spark, warehouse, wide_records):
    records_df = wide_records(range(200))
    assert (
        rows_shuffled(spark, lambda: append_versions(REGISTRY, records_df, warehouse))
        == 200
    )


def test_watermarked_stream_writes_backlog_once(
    spark, warehouse, wide_records, tmp_path
):
    records_df = wide_records([*range(200), *range(50)])
    input_dir = str(tmp_path / "records")
    records_df.write.parquet(input_dir)
    stream_df = spark.readStream.schema(records_df.schema).parquet(input_dir)

    def process_backlog():
        await_stages(
            start_versions_stream(
                REGISTRY, stream_df, Streams(warehouse), watermark=timedelta(days=7)
            )
        )

    assert rows_written(spark, process_backlog) < 250
    assert warehouse.table(REGISTRY.table("versions")).read().count() == 200
