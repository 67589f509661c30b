from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from recordflow.llm import presets
from recordflow.llm.token_store import read_tokens
from recordflow.scratch import materialize_to_parquet
from tests.llm.support import documents, write_data_dir, create_df, generate_text
from tests.support import to_dicts

ITEMS_SCHEMA = "item_id long, text string"


def test_each_stage_processes_previous_stage_output(spark, tmp_path, settings):
    benchmark_text = generate_text("item", 15)
    clean_rows = [
        (doc_id, generate_text(doc_id, 60, lang), lang, f"s{doc_id % 4}")
        for doc_id, lang in enumerate(["aa", "bb"] * 20)
    ]
    clean_rows += [
        (40, generate_text(40, 60), None, None),
        (41, generate_text(41, 50_000), "aa", "s0"),
    ]
    wordless_rows = [
        (50, None, "aa", "s0"),
        (51, "", None, "s0"),
        (52, "1 2 3", "aa", "s1"),
    ]
    duplicate_rows = [
        clean_rows[0],
        (60, *clean_rows[1][1:]),
        (61, f"{clean_rows[2][1]} kalo", "aa", "s3"),
    ]
    contaminated_row = (70, f"{generate_text(70, 90)} {benchmark_text}", "aa", "s2")
    docs_df = documents(
        spark, [*clean_rows, *wordless_rows, *duplicate_rows, contaminated_row]
    )
    input_dir = write_data_dir(
        tmp_path, benchmark=create_df(spark, [(1, benchmark_text)], ITEMS_SCHEMA)
    )

    id_counts_by_stage = {}
    input_columns = docs_df.columns
    settings({presets.TOKEN_FOLDER_CONF_KEY: str(tmp_path / "corpus")})
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.columns == input_columns
        docs_df = materialize_to_parquet(stage(spark, docs_df, input_dir))
        id_counts_by_stage[name] = Counter(row["doc_id"] for row in to_dicts(docs_df))

    assert id_counts_by_stage["language_id"] == Counter([*range(42), 0, 60, 61, 70])
    assert id_counts_by_stage["near_dedup"] == Counter([*range(42), 70])
    assert id_counts_by_stage["decontamination"] == Counter(range(42))
    assert id_counts_by_stage["source_mixing"].keys() <= set(range(42))
    assert max(id_counts_by_stage["source_mixing"].values()) == 2
    assert id_counts_by_stage["token_output"] == id_counts_by_stage["source_mixing"]
    assert (
        read_tokens(spark, str(tmp_path / "corpus")).count()
        == id_counts_by_stage["source_mixing"].total()
    )


def test_token_files_preserve_source_proportions_in_every_window(
    spark, tmp_path, settings
):
    rows = [
        (doc_id, generate_text(doc_id, 30), "aa", "abc"[doc_id // 100])
        for doc_id in range(300)
    ]
    docs_df = documents(spark, rows)
    items_df = create_df(spark, [], ITEMS_SCHEMA)
    input_dir = write_data_dir(tmp_path, documents=docs_df, benchmark=items_df)
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    output_ids = [
        row["doc_id"]
        for row in to_dicts(corpus_pipeline.run(spark, input_dir).orderBy("start"))
    ]

    # Source a is capped at twice its size, and b and c split the rest of the 450 documents 2:1.
    assert len(output_ids) in (449, 450)
    for start in range(0, 420, 9):
        source_counts = Counter(
            doc_id // 100 for doc_id in output_ids[start : start + 27]
        )
        assert [source_counts[source] for source in range(3)] == pytest.approx(
            [12, 10, 5], abs=1
        )
    assert all(
        len(set(output_ids[start : start + 200])) == 200 for start in range(0, 250, 10)
    )


def test_language_filter_does_not_drop_unlabelled_corpus(spark, caplog):
    filtered_df = corpus_pipeline.filter_languages(
        spark, documents(spark, ["some words", "12", None]), ""
    )
    assert [row["text"] for row in to_dicts(filtered_df)] == [
        "some words"
    ] and "lang" in caplog.text


def test_failed_run_resumes_after_last_completed_stage(spark, tmp_path, monkeypatch):
    input_dir = write_data_dir(tmp_path, documents=documents(spark, ["a", "b", "c"]))
    calls, work_dir = [], str(tmp_path / "work")

    def first_stage(_spark, docs_df, _input_dir):
        calls.append("first")
        return docs_df.filter("doc_id > 0")

    def second_stage(_spark, docs_df, _input_dir):
        calls.append("second")
        is_retry = calls.count("second") > 1
        return (
            docs_df.filter("doc_id < 2")
            if is_retry
            else docs_df.filter(F.raise_error("text").isNull())
        )

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("first", first_stage), ("second", second_stage)]
    )
    with pytest.raises(Exception, match="USER_RAISED_EXCEPTION"):
        corpus_pipeline.run(spark, input_dir, work_dir)
    assert [
        row["text"] for row in to_dicts(corpus_pipeline.run(spark, input_dir, work_dir))
    ] == ["b"]
    assert calls == ["first", "second", "second"]


def test_empty_input_returns_no_rows(spark, tmp_path):
    input_dir = write_data_dir(
        tmp_path,
        documents=documents(spark, []),
        benchmark=create_df(spark, [], ITEMS_SCHEMA),
    )
    result_df = corpus_pipeline.run(spark, input_dir)
    assert (
        result_df.columns == ["doc_id", "start", "n_tokens", "ids_crc32"]
        and result_df.isEmpty()
    )
