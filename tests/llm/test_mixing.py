import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from recordflow.llm import presets
from recordflow.llm.mixing import plan_mix
from recordflow.llm.queries import source_mix
from tests.llm.support import documents, generate_text
from tests.support import assert_same_rows, to_dicts, input_rows


def reference_mixing_targets(source_sizes: dict) -> dict:
    sources = sorted(source_sizes, key=lambda source: (source is None, source))
    weights = {source: (5, 2, 1)[rank % 3] for rank, source in enumerate(sources)}
    capped = {}
    while True:
        remaining_budget = 1.5 * sum(source_sizes.values()) - sum(capped.values())
        uncapped = [source for source in sources if source not in capped]
        shares = {
            source: remaining_budget * weights[source] / sum(map(weights.get, uncapped))
            for source in uncapped
        }
        newly_capped = {
            source: 2 * source_sizes[source]
            for source in uncapped
            if shares[source] > 2 * source_sizes[source]
        }
        if not newly_capped:
            return capped | shares
        capped |= newly_capped


def assert_fair_allocation(shares: list[dict], docs: list[dict]) -> None:
    sizes_by_source = defaultdict(list)
    for doc in docs:
        sizes_by_source[doc["source"]].append(
            len(re.findall(r"[^\x20\x09-\x0D]+", doc["text"] or ""))
        )
    targets = reference_mixing_targets(
        {source: sum(sizes) for source, sizes in sizes_by_source.items()}
    )
    for source, sizes in sizes_by_source.items():
        rows = [row for row in shares if row["source"] == source]
        assert sorted(row["size"] for row in rows) == sorted(sizes)
        assert {row["source_size"] for row in rows} == {sum(sizes)}
        assert all(row["target"] == pytest.approx(targets[source]) for row in rows)
        assert all(row["taken"] in (0, row["size"], 2 * row["size"]) for row in rows)
        assert abs(sum(row["taken"] for row in rows) - targets[source]) <= max(sizes)
    assert sum(row["taken"] for row in shares) <= 1.5 * sum(
        map(sum, sizes_by_source.values())
    )


def test_sample_data_meets_source_targets(spark, sample_dir):
    assert_fair_allocation(
        to_dicts(source_mix(spark, sample_dir)), input_rows(sample_dir, "documents")
    )


def test_edge_case_rows_meet_targets_regardless_of_partitioning(spark, settings):
    sources = ["hot", "hot", "hot", "Z", "é", "￿", "😀", None, ""]
    rows = [
        (doc_id, generate_text(doc_id, 1 + doc_id % 7), None, sources[doc_id % 9])
        for doc_id in range(300)
    ]
    rows += [
        (300, None, None, "hot"),
        (301, " \t", None, "void"),
        (None, "a\xa0b", None, "Z"),
    ]
    docs = documents(
        spark, [*rows, rows[0], (302, generate_text(0, 900), None, "long")]
    )
    shares = to_dicts(presets.plan_standard_mix(docs).shares())
    assert_fair_allocation(shares, to_dicts(docs))

    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    repartitioned_mix = presets.plan_standard_mix(docs.repartition(5))
    assert_same_rows(repartitioned_mix.shares(), shares)
    sampled_df = repartitioned_mix.take(docs)
    expected_counts = Counter()
    for row in shares:
        expected_counts[row["doc_id"]] += row["taken"] // max(row["size"], 1)
    assert sampled_df.columns == docs.columns
    assert Counter(row["doc_id"] for row in to_dicts(sampled_df)) == expected_counts


def test_schedule_matches_sequential_weighted_fair_queuing(spark):
    rows = [
        (doc_id, "w " * (1 + doc_id * doc_id % 13), None, "abcd"[doc_id % 7 % 4])
        for doc_id in range(200)
    ]
    docs = documents(spark, rows)
    mix = presets.plan_standard_mix(docs)
    targets = {row["source"]: row["target"] for row in to_dicts(mix.targets)}
    queues = defaultdict(list)
    allocated = Counter()
    expected = []
    shuffled = to_dicts(mix.sizes.select("document.*", "size").orderBy("draw"))
    for row in shuffled * 2:
        queues[row["source"]].append(row)

    def finish_time_key(source):
        return (allocated[source] + queues[source][0]["size"]) / targets[
            source
        ], queues[source][0]["draw"]

    budget = 1.5 * sum(len(row[1].split()) for row in rows)
    while below_target := [
        source for source in queues if allocated[source] < targets[source]
    ]:
        row = queues[min(below_target, key=finish_time_key)].pop(0)
        if allocated.total() + row["size"] > budget:
            break
        allocated[row["source"]] += row["size"]
        expected.append(row["doc_id"])
    assert [row["doc_id"] for row in to_dicts(mix.take_in_order(docs))] == expected
    shares = to_dicts(mix.shares())
    assert all(
        row["taken"] == row["size"] * expected.count(row["doc_id"]) for row in shares
    )


def test_each_output_window_has_target_proportions(spark):
    docs = documents(
        spark,
        [(doc_id, f"w{doc_id}", None, "abc"[doc_id % 3]) for doc_id in range(600)],
    )
    weight = F.when(F.col("source") == "a", 0.75).when(F.col("source") == "b", 0.25)
    mixed = to_dicts(
        plan_mix(docs, weight, budget_share=1 / 3)
        .take(docs, "position")
        .orderBy("position")
    )
    assert [row["position"] for row in mixed] == list(range(200))
    for start in range(0, 200, 20):
        assert Counter(row["source"] for row in mixed[start : start + 20]) == {
            "a": 15,
            "b": 5,
        }
    source_a_ids = [row["doc_id"] for row in mixed if row["source"] == "a"]
    assert source_a_ids != sorted(source_a_ids)


def test_empty_input_returns_empty_mix(spark):
    docs = documents(spark, [])
    mix = presets.plan_standard_mix(docs)
    assert mix.shares().isEmpty() and mix.take(docs).isEmpty()
