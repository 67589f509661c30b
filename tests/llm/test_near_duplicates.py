import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from recordflow.llm.alignment import banded_edit_distance
from recordflow.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    find_duplicate_clusters,
)
from recordflow.llm.queries import near_duplicates
from tests.llm.support import documents, edit_distance, generate_text, split_words
from tests.support import to_dicts, input_rows


def brute_force_clusters(texts: dict) -> dict:
    """Cluster by pairwise edit similarity; length and bag-of-words checks only prune non-matches."""
    words = {
        doc_id: np.array(list(map(hash, split_words(text))))
        for doc_id, text in texts.items()
    }
    bags = {
        doc_id: {
            hash((word, occurrence))
            for word, count in Counter(doc_words).items()
            for occurrence in range(count)
        }
        for doc_id, doc_words in words.items()
    }

    def is_similar(left, right) -> bool:
        if (texts[left] or "") == (texts[right] or ""):
            return True
        min_len, max_len = sorted((len(words[left]), len(words[right])))
        if (
            not min_len
            or 5 * min_len < 4 * max_len
            or 5 * len(bags[left] & bags[right]) < 4 * max_len
        ):
            return False
        return 5 * edit_distance(words[left], words[right]) <= max_len

    clusters = {doc_id: {doc_id} for doc_id in texts}
    for left, right in combinations(texts, 2):
        if right not in clusters[left] and is_similar(left, right):
            merged = clusters[left] | clusters[right]
            clusters.update(dict.fromkeys(merged, merged))
    return {doc_id: min(members) for doc_id, members in clusters.items()}


def edited(text: str, num_edits: int, seed) -> str:
    rng, words = random.Random(seed), text.split()
    for _ in range(num_edits):
        pos = rng.randrange(len(words))
        words[pos : pos + rng.randint(0, 1)] = [f"x{rng.randrange(99)}"] * rng.randint(
            0, 1
        )
    return " ".join(words)


@pytest.fixture(scope="module")
def corpus() -> dict:
    variants = [edited(generate_text(1, 120), seed % 9, seed) for seed in range(120)]
    edit_chain = [generate_text(2, 100)]
    for seed in range(15):
        edit_chain.append(edited(edit_chain[-1], 2, seed))
    shared_prefix_texts = [
        f"{generate_text(3, 60)} {generate_text(100 + seed, 5 + seed)}"
        for seed in range(50)
    ]
    long_text = generate_text(4, 30_000)
    edge_cases = [
        None,
        "",
        None,
        "!!",
        "?",
        "One.",
        "one",
        "ka " * 40,
        "ka " * 41,
        "ka " * 90,
        long_text,
        long_text,
    ]
    texts = (
        variants
        + edit_chain
        + shared_prefix_texts
        + edge_cases
        + [generate_text(1, 120)] * 30
    )
    random.Random(0).shuffle(texts)
    return dict(enumerate(texts, start=-5))


@pytest.mark.parametrize("tile", [1024, 7])
def test_clusters_match_brute_force(spark, corpus, tile):
    clusters_df = find_duplicate_clusters(
        documents(spark, list(corpus.items())), tile=tile
    )
    assert dict(clusters_df.collect()) == brute_force_clusters(corpus)


def test_sample_data_clusters_match_brute_force(spark, sample_dir):
    texts = {row["doc_id"]: row["text"] for row in input_rows(sample_dir, "documents")}
    clusters_df = near_duplicates(spark, sample_dir).select("doc_id", "class_id")
    assert dict(clusters_df.collect()) == brute_force_clusters(texts)


def test_recall_by_edit_rate(spark):
    rng = random.Random(0)
    rows = []
    edit_percents = (3, 10, 15, 18, 21)
    for pair_id in range(1000):
        words = generate_text(pair_id, 100 * rng.randint(1, 4), "bb").split()
        rows.append((2 * pair_id, " ".join(words)))
        for pos in rng.sample(
            range(len(words)), edit_percents[pair_id % 5] * len(words) // 100
        ):
            words[pos] = f"x{pos}"
        rows.append((2 * pair_id + 1, " ".join(words)))
    duplicates = (
        find_duplicate_clusters(documents(spark, rows))
        .filter("doc_id != class_id")
        .collect()
    )
    assert all(
        row.class_id % 2 == 0 and row.doc_id == row.class_id + 1 for row in duplicates
    )
    detected_counts = Counter(
        edit_percents[doc_id // 2 % 5] for doc_id, _ in duplicates
    )
    recall = {percent: count / 200 for percent, count in detected_counts.items()}
    assert recall[3] == recall[10] == 1 and recall[15] >= 0.98 and recall[18] >= 0.9
    assert 21 not in recall


def test_deduplication_keeps_one_row_per_cluster(spark):
    first = generate_text(1, 200)
    second = generate_text(2, 200)
    long_text = generate_text(3, 100_000)
    rows = [
        (1, f"{first} {second}"),
        (2, f"{second} {first}"),
        (3, f"{first}, {second}!".upper()),
    ]
    rows += [(4, "same"), (4, "same"), (5, "this"), (5, "that"), (None, "same")]
    docs = documents(spark, [*rows, (6, long_text), (7, edited(long_text, 300, 0))])
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert Counter(row["doc_id"] for row in to_dicts(deduplicated_df)) == Counter(
        [1, 2, 4, 5, None, 6]
    )


def test_handles_empty_input(spark):
    assert drop_near_duplicates(documents(spark, [])).isEmpty()


def test_sketches_are_case_insensitive_and_order_sensitive():
    words = [f"w{i}" for i in range(50)]
    texts = pa.array(
        [" ".join(words), " ".join(words).upper(), " ".join(reversed(words))]
    )
    original_buckets, uppercase_buckets, reversed_buckets = (
        SimilarityConfig(width=1).buckets(texts).to_pylist()
    )
    assert original_buckets == uppercase_buckets and not set(original_buckets) & set(
        reversed_buckets
    )


@given(
    st.lists(st.integers(0, 2), max_size=14),
    st.lists(st.integers(0, 2), max_size=14),
    st.integers(0, 9),
)
def test_banded_edit_distance_matches_reference(left, right, max_distance):
    distance = edit_distance(left, right)
    actual = banded_edit_distance(np.array(left), np.array(right), max_distance)
    assert actual == (distance if distance <= max_distance else None)


@pytest.mark.parametrize("seed", range(12))
def test_banded_edit_distance_handles_block_edits_in_long_sequences(seed):
    rng = np.random.default_rng(seed)
    mutated = original = rng.integers(2 + seed**2, size=1500)
    for length in rng.integers(1, 30 * seed + 3, size=6):
        mutated = np.delete(
            mutated, np.arange(length) + rng.integers(len(mutated) - length)
        )
        inserted = rng.integers(9, size=length - seed % 2)
        mutated = np.insert(mutated, rng.integers(len(mutated)), inserted)
    distance = edit_distance(original, mutated)
    assert [
        banded_edit_distance(original, mutated, int(distance) + slack)
        for slack in (-1, 0, 500)
    ] == [
        None,
        distance,
        distance,
    ]
