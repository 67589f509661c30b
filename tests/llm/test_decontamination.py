import random
from hashlib import sha256

import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from recordflow.llm.decontamination import decontaminate, find_overlap
from recordflow.llm.queries import benchmark_overlap
from recordflow.llm.suffix_automaton import SuffixAutomaton
from recordflow.llm.window_filter import WindowBloomFilter
from tests.llm.support import (
    index_by_id,
    documents,
    write_data_dir,
    create_df,
    generate_text,
    split_words,
)
from tests.support import assert_same_rows, to_dicts, final_plan, run_sql_spec

ITEMS_SCHEMA = "item_id long, text string"


def generate_repetitive_text(seed: int, num_words: int) -> str:
    return "".join(
        random.Random(seed).choices(
            ["a ", "A, ", "é ", "É\n"], [3, 3, 5, 1], k=num_words
        )
    )


def build_edge_case_corpus(spark):
    items = [
        (seed, generate_repetitive_text(seed, 7 + 3 * (seed % 6))) for seed in range(14)
    ]
    items += [
        (3, "Short one!"),
        (20, None),
        (21, "..."),
        (None, "no id"),
        (22, "one"),
        (22, "one"),
    ]
    texts = [generate_repetitive_text(100 + seed, seed) for seed in range(60)]
    texts += [
        None,
        "",
        "short ONE",
        "it has no_id",
        "someone",
        generate_repetitive_text(0, 20_000),
        "one",
        "one",
    ]
    return documents(spark, texts), create_df(spark, items, ITEMS_SCHEMA)


def test_sample_data_matches_sql_spec(spark, sample_dir):
    expected = run_sql_spec("benchmark_overlap", sample_dir)
    assert any(expected["contaminated"].to_pylist())
    assert_same_rows(benchmark_overlap(spark, sample_dir), expected)


def brute_force_contamination(doc: dict, items: list[dict]) -> dict:
    words = split_words(doc["text"])
    hit_positions = set()
    matched_ids = set()
    for item in items:
        item_words = split_words(item["text"])
        window_size = min(len(item_words), 10)
        windows = [
            item_words[start : start + window_size]
            for start in range(len(item_words) - window_size + 1)
            if item_words
        ]
        for start in range(len(words)):
            if words[start : start + window_size] in windows:
                hit_positions.update(range(start, start + window_size))
                matched_ids.add(item["item_id"])
    sorted_ids = sorted(map(str, matched_ids - {None}))
    counts = {
        "n_words": len(words),
        "n_hit": len(hit_positions),
        "n_items": len(sorted_ids),
    }
    digest = sha256(",".join(sorted_ids).encode()).hexdigest()
    return {
        "doc_id": doc["doc_id"],
        **counts,
        "items_sha256": digest,
        "contaminated": bool(hit_positions),
    }


def test_edge_cases_match_sql_spec_and_brute_force(spark, tmp_path):
    docs_df, items_df = build_edge_case_corpus(spark)
    input_dir = write_data_dir(tmp_path, documents=docs_df, benchmark=items_df)
    item_rows = to_dicts(items_df)
    actual = to_dicts(benchmark_overlap(spark, input_dir))
    assert_same_rows(actual, run_sql_spec("benchmark_overlap", input_dir))
    assert_same_rows(
        actual, [brute_force_contamination(doc, item_rows) for doc in to_dicts(docs_df)]
    )


def test_overlap_is_independent_of_block_size(spark):
    docs_df, items_df = build_edge_case_corpus(spark)
    assert_same_rows(
        find_overlap(docs_df, items_df, block_bytes=300),
        find_overlap(docs_df, items_df),
    )


def test_materializes_only_contaminated_documents_with_many_blocks(spark):
    items = [(seed, generate_text(seed, 30, "bb")) for seed in range(9)]
    contaminated_texts = [
        f"{generate_text(1, 20)} {items[0][1]}",
        f"{items[8][1]} and {items[4][1]}",
    ]
    docs_df = documents(
        spark,
        contaminated_texts
        + [generate_text(seed, 50, "bb") for seed in range(100, 400)],
    )
    overlap_df = find_overlap(
        docs_df, create_df(spark, items, ITEMS_SCHEMA), block_bytes=1200
    )
    item_ids_by_doc = {
        doc_id: row["overlap"]["item_ids"]
        for doc_id, row in index_by_id(overlap_df).items()
    }
    assert item_ids_by_doc == {0: ["0"], 1: ["4", "8"]} | dict.fromkeys(
        range(2, 302), []
    )
    assert spark.read.parquet(*overlap_df.inputFiles()).count() == len(
        contaminated_texts
    )


@given(
    st.lists(st.text("abc", max_size=6), max_size=4),
    st.lists(st.text("abc", max_size=9)),
)
def test_bloom_filter_flags_exactly_the_texts_with_a_matching_window(items, texts):
    bloom_filter = WindowBloomFilter(3, item_bytes=2**12)
    bloom_filter.add(pa.array(map(" ".join, items), pa.string()))
    word_counts, is_candidate = bloom_filter.screen(
        pa.array(map(" ".join, texts), pa.string())
    )
    windows = {
        item[start : start + 3]
        for item in items
        if item
        for start in range(max(len(item) - 2, 1))
    }
    assert word_counts.tolist() == list(map(len, texts))
    assert is_candidate.tolist() == [
        any(window in text for window in windows) for text in texts
    ]


def test_saturated_bloom_filter_has_no_false_negatives():
    items = pa.array(generate_text(seed, 12) for seed in range(200))
    bloom_filter = WindowBloomFilter(10, item_bytes=16)
    bloom_filter.add(items)
    assert bloom_filter.screen(items)[1].all()


def test_removes_contaminated_spans_and_drops_mostly_contaminated_documents(spark):
    benchmark_text = generate_text(1, 14, "bb")
    filler = generate_text(2, 30, "cc")
    rows = [
        (1, f"{filler} {benchmark_text}. End"),
        (2, f"{benchmark_text} too"),
        (3, filler),
        (3, filler),
        (None, None),
    ]
    docs_df = documents(spark, rows)
    cleaned_df = decontaminate(
        docs_df, create_df(spark, [(1, benchmark_text)], ITEMS_SCHEMA)
    )
    rows_by_id = index_by_id(cleaned_df)
    assert cleaned_df.columns == docs_df.columns and cleaned_df.count() == 4
    texts_by_id = {doc_id: row["text"] for doc_id, row in rows_by_id.items()}
    assert texts_by_id == {1: f"{filler} \n. End", 3: filler, None: None}
    assert (
        rows_by_id[1]["n_chars"] == len(rows_by_id[1]["text"])
        and rows_by_id[1]["overlap"] == 7
    )
    plan = final_plan(cleaned_df)
    assert plan.count("ArrowEvalPython") == 1 and "Exchange" not in plan


def test_handles_empty_tables(spark):
    assert (
        decontaminate(
            documents(spark, ["a b"]), create_df(spark, [], ITEMS_SCHEMA)
        ).count()
        == 1
    )
    assert decontaminate(
        documents(spark, []), create_df(spark, [(1, "a")], ITEMS_SCHEMA)
    ).isEmpty()


@given(st.lists(st.text("abc", max_size=8), max_size=4), st.text("abcd", max_size=12))
def test_suffix_automaton_tracks_longest_match(items, text):
    match_lengths = [
        length
        for _, length in SuffixAutomaton(map(str.encode, items)).stream(text.encode())
    ]
    assert match_lengths == [
        max(
            length
            for length in range(end + 1)
            if text[end - length : end] in "|".join(items)
        )
        for end in range(1, len(text) + 1)
    ]
