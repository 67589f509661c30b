"""Tests for the generic operators, using small inputs and brute-force reference implementations."""

import math
from collections import Counter, defaultdict
from datetime import UTC, datetime, timedelta
from random import Random

import pytest
from pyspark.sql import functions as F

from recordflow.operators import (
    expectations,
    graphs,
    maps,
    similarity,
    sketches,
    timeline,
    upsert,
)
from recordflow.operators.enrich import assign_batches
from recordflow.operators.expectations import Expectation, OnFailure
from recordflow.operators.ranking import take_lowest_by_key

EDGES_SCHEMA = "source long, target long"


def test_expectations_warn_drop_and_fail(spark):
    df = spark.createDataFrame([(1,), (-1,), (None,)], "n int")
    warn, drop, fail = (
        Expectation(f"{mode} rule", F.col("n") > 0, mode) for mode in OnFailure
    )
    assert expectations.enforce_expectations(df, [warn]).count() == 3
    assert expectations.enforce_expectations(df, [warn, drop]).collect() == [(1,)]
    assert expectations.get_rejected_rows(df, [warn, drop]).collect() == [
        (-1, "drop rule"),
        (None, "drop rule"),
    ]
    assert expectations.build_expectation_report(df, [warn]).collect() == [
        ("warn rule", "warn", 3, 2)
    ]
    assert expectations.build_expectation_report(df.limit(0), [drop]).collect() == [
        ("drop rule", "drop", 0, 0)
    ]
    with pytest.raises(Exception, match="breaks fail rule"):
        expectations.enforce_expectations(df, [fail]).collect()


def test_map_to_columns_creates_unique_column_per_key(spark):
    entries = [(1, None), (2, {"b": "1"}), (3, {"B": "2", "id": "3", "a.b": None})]
    df = spark.createDataFrame(entries, "id int, entries map<string, string>")
    flattened_df = maps.map_to_columns(df, "entries")
    assert flattened_df.columns == ["id", "B", "a.b", "b_2", "id_2"]
    assert flattened_df.collect()[1:] == [
        (2, None, None, "1", None),
        (3, "2", None, None, "3"),
    ]
    assert maps.map_to_columns(df.limit(0), "entries").columns == ["id"]
    with pytest.raises(ValueError, match="too many"):
        maps.map_to_columns(df, "entries", most_columns=3)


def test_classify_changes_updates_only_on_higher_precedence(spark):
    schema = "key string, version int"
    target_df = spark.createDataFrame(
        [("new", 1), ("same", 1), ("old", 1), ("none", 1), ("any", None)], schema
    )
    changes = [
        ("new", 2),
        ("same", 1),
        ("old", 0),
        ("none", None),
        ("any", 0),
        ("first", None),
    ]
    classified_df = upsert.classify_changes(
        target_df, spark.createDataFrame(changes, schema), ["key"], ["version"]
    )
    outcomes = {row.key: row.outcome for row in classified_df.collect()}
    ignored = dict.fromkeys(["same", "old", "none"], "ignored")
    assert (
        outcomes == {"new": "updated", "any": "updated", "first": "inserted"} | ignored
    )


def test_watermark_filter_is_exclusive_by_default_and_keeps_all_rows_without_watermark(
    spark,
):
    def get_filtered_days(target_days, **options):
        source_df, target_df = (
            spark.createDataFrame([(day,) for day in days], "day int")
            for days in ([1, 2, 3, None], target_days)
        )
        return [
            row.day
            for row in upsert.filter_by_watermark(
                source_df, target_df, "day", **options
            ).collect()
        ]

    assert get_filtered_days([2, None]) == [3]
    assert get_filtered_days([2], inclusive=True) == [2, 3]
    assert get_filtered_days([None]) == get_filtered_days([]) == [1, 2, 3, None]


@pytest.mark.parametrize("count", [0, 7, 900, 4990, 6000])
def test_take_lowest_by_key(spark, count):
    keys_df = spark.range(5000).select(F.col("id").cast("string").alias("key"))
    assert (
        sorted(row.key for row in take_lowest_by_key(keys_df, "key", count).collect())
        == sorted(map(str, range(5000)))[:count]
    )


@pytest.mark.parametrize("size", [0, 1, 31, 7000])
def test_batches_are_bounded_nearly_full_and_independent_of_partitioning(spark, size):
    keys_df = spark.range(size).select(F.col("id").cast("string").alias("key"))
    rows = assign_batches(keys_df, "key", 30).collect()
    batch_sizes = Counter(row.batch_id for row in rows)
    assert len({row.key for row in rows}) == len(rows) == size
    assert all(row.batch_size == batch_sizes[row.batch_id] <= 30 for row in rows)
    assert len(batch_sizes) <= 1.02 * math.ceil(size / 30)
    assert sorted(
        assign_batches(keys_df.repartition(3), "key", 30).collect()
    ) == sorted(rows)


def test_lag_lead_and_running_max_span_partition_boundaries(spark, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rng = Random(5)
    start = datetime(2024, 1, 1, tzinfo=UTC)
    seconds = sorted(rng.sample(range(6000), 150))
    events = [(rng.choice("aaab"), second, rng.randrange(500)) for second in seconds]
    df = spark.createDataFrame(
        [
            (key, start + timedelta(seconds=second), value)
            for key, second, value in events
        ],
        "key string, time timestamp, value int",
    )
    lag_lead_rows = (
        timeline.add_lag_lead_columns(df, ["key"], "time", "value")
        .orderBy("time")
        .collect()
    )
    running_max_rows = (
        timeline.greatest_before(df, ["key"], "time", "value").orderBy("time").collect()
    )
    for (key, second, _), row, max_row in zip(
        events, lag_lead_rows, running_max_rows, strict=True
    ):
        prior_values = [
            value
            for other_key, offset, value in events
            if other_key == key and offset < second
        ]
        gaps = [
            offset - second
            for other_key, offset, _ in events
            if other_key == key and offset > second
        ]
        assert row.position == len(prior_values) + 1
        assert row.previous == (prior_values[-1] if prior_values else None)
        assert (row.next_time and (row.next_time - row.time).seconds) == min(
            gaps, default=None
        )
        assert max_row.greatest_before == max(prior_values, default=None)


def test_connected_components_of_chain_star_cycle_and_pair(spark):
    chain = range(60)
    star = range(100, 1100)
    cycle = range(2000, 2006)
    edges = [*zip(chain, chain[1:]), *((star[500], leaf) for leaf in star)]
    edges += [
        *zip(cycle, [*cycle[1:], cycle[0]]),
        (-1, -2),
        (-2, -1),
        (-3, -3),
        (-4, None),
    ]
    nodes_by_component = defaultdict(set)
    for node, component in graphs.connected_components(
        spark.createDataFrame(edges, EDGES_SCHEMA)
    ).collect():
        nodes_by_component[component].add(node)
    assert sorted(nodes_by_component.values(), key=min) == [
        {-1, -2},
        set(chain),
        set(star),
        set(cycle),
    ]
    assert graphs.connected_components(
        spark.createDataFrame([], EDGES_SCHEMA)
    ).isEmpty()


def test_transitive_closure_matches_breadth_first_search(spark):
    edges = [(node, node + 1) for node in range(40)] + [(3, 9), (12, 5), (7, 7), (0, 1)]
    expected = set()
    for source in range(41):
        visited, frontier, depth = {source}, {source}, 0
        while (
            frontier := {target for node, target in edges if node in frontier} - visited
        ):
            visited, depth = visited | frontier, depth + 1
            expected |= {(source, target, depth) for target in frontier}
    assert sorted(
        graphs.compute_transitive_closure(
            spark.createDataFrame(edges, EDGES_SCHEMA)
        ).collect()
    ) == sorted(expected)


@pytest.mark.parametrize("crowd", [similarity.CROWD, 1, 0])
def test_find_similar_texts_matches_brute_force_jaccard(spark, monkeypatch, crowd):
    def get_shingles(text):
        return {text[start : start + 4] for start in range(len(text) - 3)}

    monkeypatch.setattr(similarity, "CROWD", crowd)
    rng = Random(7)
    left = [
        "".join(rng.choices("abcdeé한𝐀", k=rng.randrange(25, 90))) for _ in range(200)
    ]
    left += [
        "replytothecommentsonourrecentpaperabout" + text[: len(text) % 9]
        for text in left
    ]
    right = [
        text[:pos] + "x" + text[pos + 1 :]
        for text in left
        for pos in rng.sample(range(25), 2)
    ]
    left_shingles, right_shingles = (
        {text: get_shingles(text) for text in texts} for texts in (left, right)
    )
    expected = {
        (left_text, right_text, jaccard)
        for left_text, left_set in left_shingles.items()
        for right_text, right_set in right_shingles.items()
        if (jaccard := len(left_set & right_set) / len(left_set | right_set)) >= 0.8
    }
    edge_cases = [None, "", "abc"]
    input_dfs = (
        spark.createDataFrame([(t,) for t in 2 * texts + edge_cases], "text string")
        for texts in (left, right)
    )
    assert len(expected) > 100
    assert sorted(similarity.find_similar_texts(*input_dfs, 0.8).collect()) == sorted(
        expected
    )


def test_finds_heavy_hitters_when_long_tail_exceeds_sketch_capacity(spark):
    counts = {"hot": 100_000, "at the share": 400, "under half of it": 199}
    total = 400_000
    df = spark.range(400_000 - sum(counts.values())).select(F.col("id").cast("string"))
    for item, count in counts.items():
        df = df.union(spark.range(count).select(F.lit(item)))
    heavy_hitters = sketches.find_heavy_hitters(df.repartition(4), 1 / 1000).collect()
    assert {row.item for row in heavy_hitters} == {"hot", "at the share"}
    assert all(
        row.total == total and abs(row.estimate - counts[row.item]) <= 200
        for row in heavy_hitters
    )
    assert sketches.find_heavy_hitters(df.limit(0), 1 / 1000).isEmpty()


def test_estimate_overlaps_approximates_high_cardinality_sets(spark):
    sets = {
        "b": spark.range(200_000, 500_000),
        "a": spark.range(300_000),
        "c": spark.range(0),
    }
    overlaps = {row[:2]: row[2:] for row in sketches.estimate_overlaps(sets).collect()}
    assert overlaps.keys() == {("a", "b"), ("a", "c"), ("b", "c")}
    assert overlaps["a", "b"] == pytest.approx(
        (300_000, 300_000, 500_000, 100_000), rel=0.05
    )
    assert overlaps["a", "c"] == pytest.approx((300_000, 0, 300_000, 0), rel=0.05)
