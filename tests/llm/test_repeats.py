import hashlib
import math
import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from recordflow.llm.anchors import anchor_length, find_anchor_starts
from recordflow.llm.parcels import RelayRouter
from recordflow.llm.queries import repeated_passages
from recordflow.llm.repeat_steps import REPORT_SCHEMA, RepeatSearch, Shard
from recordflow.llm.repeats import remove_repeated_passages
from recordflow.llm.suffix_arrays import (
    compute_lcp_array,
    merge_sorted_runs,
    build_suffix_array,
)
from tests.llm.support import documents, generate_text
from tests.support import assert_same_rows, final_plan, input_rows

BYTE_FRAGMENTS = [b"\0", b"a", b"ab" * 9, b"\xff", b"a" * 40]


def brute_force_repeats(rows: list[tuple], window: int) -> list[dict]:
    texts = [
        (math.inf if doc_id is None else doc_id, doc_id, (text or "").encode())
        for doc_id, text in rows
    ]
    min_rank_by_window = {}
    for rank, _, text in sorted(texts, key=lambda row: row[0]):
        for start in range(len(text) - window + 1):
            min_rank_by_window.setdefault(text[start : start + window], rank)
    results = []
    for rank, doc_id, text in texts:
        removed_mask = bytearray(len(text))
        for start in range(len(text) - window + 1):
            if min_rank_by_window[text[start : start + window]] < rank:
                removed_mask[start : start + window] = b"\1" * window
        spans = [
            {"start": run.start(), "end": run.end()}
            for run in re.finditer(b"\1+", removed_mask)
        ]
        kept_bytes = bytes(
            byte for byte, is_removed in zip(text, removed_mask) if not is_removed
        )
        results.append(
            {"doc_id": doc_id, "n_bytes": len(text), "spans": spans, "kept": kept_bytes}
        )
    return results


def build_overlapping_documents() -> list[tuple]:
    rng = random.Random(1)
    source = generate_text(1, 300, "bb")
    rows = []
    for doc_id in rng.sample(range(-50, 500), 90):
        starts = (rng.randrange(len(source)) for _ in range(rng.randint(0, 4)))
        parts = [source[start : start + rng.randint(5, 120)] for start in starts]
        rows.append(
            (doc_id, generate_text(doc_id, rng.randint(0, 2), "cc").join(parts))
        )
    short_text = generate_text(2, 20)
    long_text = generate_text(3, 25_000)
    rows += [
        (600, short_text * 3),
        (600, short_text * 3),
        (600, "other"),
        (601, short_text),
        (None, short_text),
        (599, short_text[:70]),
    ]
    rows += [
        (602, None),
        (603, ""),
        (604, "x" * 49),
        (605, "x" * 49),
        (606, "x" * 50),
        (607, "x" * 900),
    ]
    rows += [
        (608, "\0" * 70),
        (609, "a" + "\0" * 60),
        (610, long_text),
        (611, long_text),
        (612, long_text[9:-9]),
    ]
    return [*rows, (611, generate_text(4, 30))]


@pytest.mark.parametrize(
    ("window", "shard_bytes", "crowd"),
    [(50, 2**22, 2**14), (50, 40_000, 2**14), (13, 70_000, 3)],
)
def test_sharded_search_matches_brute_force(spark, window, shard_bytes, crowd):
    rows = build_overlapping_documents()
    result_df = remove_repeated_passages(
        documents(spark, rows), window, shard_bytes, crowd
    )
    assert_same_rows(result_df, brute_force_repeats(rows, window))


def test_relay_routing_does_not_change_results(spark):
    rows = build_overlapping_documents()
    result_df = remove_repeated_passages(
        documents(spark, rows), shard_bytes=20_000, direct_shards=1
    )
    assert_same_rows(result_df, brute_force_repeats(rows, 50))


def test_shuffle_size_per_shard_stays_bounded_with_100x_more_shards():
    text = random.Random(0).randbytes(2**22)
    rows = pa.table({"doc_id": [1], "text": [text], "shard": [0]})
    shard = Shard(rows, pa.table({"copy": pa.array([], "int64"), "digest": []}), 50)
    shuffle_sizes = []
    for num_shards in (2**14, 100 * 2**14):
        reports = RepeatSearch(50, num_shards, 2**14).report_anchors(shard, None)
        router = RelayRouter(REPORT_SCHEMA, "bucket", num_shards)
        batches = router.post(reports)
        assert (
            router.open(batches).equals(reports) and len(batches) < len(reports) / 100
        )
        shuffle_sizes.append(batches.nbytes + 64 * len(batches))
    assert shuffle_sizes[1] < 1.6 * shuffle_sizes[0] < len(text)


def test_sample_digests_match_brute_force(spark, sample_dir):
    rows = [(row["doc_id"], row["text"]) for row in input_rows(sample_dir, "documents")]
    expected = [
        (
            doc_id,
            size,
            size - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for doc_id, size, spans, kept_bytes in map(
            dict.values, brute_force_repeats(rows, 50)
        )
    ]
    result_df = repeated_passages(spark, sample_dir)
    assert sorted(result_df.collect()) == sorted(expected)
    assert final_plan(result_df).count("ReusedExchange") == 2


@pytest.mark.parametrize("hot_id", [7, None])
def test_skewed_doc_id_is_distributed_across_shards(spark, settings, hot_id):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    prefix = generate_text("own", 12)
    suffix = generate_text("earlier", 12)
    rows = [
        (hot_id, f"{prefix} {generate_text(seed, 20, 'bb')} {suffix}")
        for seed in range(300)
    ]
    rows += [(1, suffix), (9, prefix + "!")]
    result_df = remove_repeated_passages(documents(spark, rows), shard_bytes=6_000)
    with_partition_ids = result_df.withColumn("task", F.spark_partition_id()).toArrow()
    assert_same_rows(
        with_partition_ids.drop_columns("task"), brute_force_repeats(rows, 50)
    )
    assert np.bincount(with_partition_ids["task"]).max() < len(rows) / 2


def test_duplicate_rows_exceeding_shard_size_are_searched_once(spark):
    text = generate_text(1, 30)
    rows = [(5, text), (8, text), (None, f"{text}?")] * 200 + [
        (2, text[:80]),
        (None, None),
    ]
    result_df = remove_repeated_passages(documents(spark, rows), shard_bytes=20_000)
    assert_same_rows(result_df, brute_force_repeats(rows, 50))
    stored_df = spark.read.schema("text binary").parquet(*result_df.inputFiles())
    assert stored_df.dropna().count() == len(set(rows))


def test_handles_empty_table_and_null_text(spark):
    assert remove_repeated_passages(documents(spark, [])).isEmpty()
    assert remove_repeated_passages(documents(spark, [None])).collect() == [
        (0, 0, [], b"")
    ]


@given(st.lists(st.sampled_from(BYTE_FRAGMENTS), max_size=30).map(b"".join))
def test_suffix_and_lcp_arrays_match_brute_force(text):
    content = np.frombuffer(text, np.uint8)
    suffix_array = build_suffix_array(content)
    assert suffix_array.tolist() == sorted(
        range(len(text)), key=lambda start: text[start:]
    )
    prefixes = [text[start : start + 20] for start in suffix_array]
    expected_lcp = [
        len(os.path.commonprefix(pair)) for pair in zip([b"", *prefixes], prefixes)
    ]
    assert compute_lcp_array(content, suffix_array, 20).tolist() == expected_lcp


@pytest.mark.parametrize(("count", "length"), [(700, 3), (5, 900)])
def test_merge_keeps_only_lowest_owner_per_key(count, length):
    rng = random.Random(count)
    runs = [
        sorted(b"%04d" % key for key in rng.sample(range(1500), length))
        for _ in range(count)
    ]
    keys = np.concatenate(runs)
    owners = np.repeat(rng.sample(range(count), count), length)
    is_duplicate = merge_sorted_runs(keys, np.arange(count + 1) * length, owners)
    assert is_duplicate.tolist() == [
        owner > owners[keys == key].min() for key, owner in zip(keys, owners)
    ]


@pytest.mark.parametrize(("count", "length"), [(700, 3), (9, 900)])
def test_merge_keeps_all_ties_for_lowest_owner(count, length):
    rng = random.Random(count)
    runs = [
        sorted(b"%04d" % key for key in rng.sample(range(999), length))
        for _ in range(count)
    ]
    keys = np.concatenate(runs)
    owners = np.repeat(rng.choices(range(3), k=count), length)
    is_duplicate = merge_sorted_runs(keys, np.arange(count + 1) * length, owners)
    assert is_duplicate.tolist() == [
        owner > owners[keys == key].min() for key, owner in zip(keys, owners)
    ]


def test_anchor_offsets_are_independent_of_window_position():
    text = np.frombuffer(generate_text(1, 30_000).encode(), np.uint8)
    offsets = [
        find_anchor_starts(text[skip:], 50) - np.arange(len(text) - skip)
        for skip in (0, 777)
    ]
    assert (offsets[0][777:] == offsets[1]).all()
    assert 0 <= offsets[0].min() and offsets[0].max() <= 50 - anchor_length(50)
