"""Tests for the CLI jobs. All pages, email addresses, chats and benchmark items are synthetic."""

import os

import pytest

from recordflow.llm import presets
from recordflow.llm.cli import main
from recordflow.llm.token_store import read_tokens
from tests.llm.support import (
    index_by_id,
    documents,
    write_data_dir,
    create_df,
    generate_text,
)
from tests.support import to_dicts


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a job on a table in `tmp_path`, writing to a directory named after the job."""

    def run_job(job: str, table: str, *options: str) -> str:
        output_dir = str(tmp_path / job)
        main(
            [job, "--input", str(tmp_path / table), "--output", output_dir, *options],
            spark,
        )
        return output_dir

    return run_job


def test_jobs_chain_from_pages_to_token_files(spark, tmp_path, run):
    benchmark_text = generate_text("item", 12, "bb")
    texts = [generate_text(seed, 40) for seed in range(4)]
    bodies = [
        f"{texts[0]} ann@mail.example",
        f"{texts[1]} {benchmark_text}",
        texts[2],
        texts[2],
        texts[3],
    ]
    sources = ["web"] * 4 + ["spam"]
    pages = [
        (doc_id, sources[doc_id], f"<nav>Home</nav><p>{body}")
        for doc_id, body in enumerate(bodies)
    ]
    write_data_dir(
        tmp_path,
        pages=create_df(spark, pages, "doc_id long, source string, html string"),
        items=create_df(spark, [(1, benchmark_text)], "item_id long, text string"),
    )
    tokenizer_path = os.path.join(os.environ["TOKENIZER_DIR"], presets.TOKENIZER)

    run("extract", "pages.parquet")
    run("mask", "extract")
    run("deduplicate", "mask")
    run("decontaminate", "deduplicate", "--items", str(tmp_path / "items.parquet"))
    mixed_df = spark.read.parquet(run("mix", "decontaminate", "--weight", "spam=0"))
    corpus_dir = run(
        "tokens",
        "mix",
        "--tokenizer",
        tokenizer_path,
        "--end-id",
        "2",
        "--order",
        "position",
    )

    texts_by_id = {
        doc_id: row["text"]
        for doc_id, row in index_by_id(mixed_df.orderBy("position")).items()
    }
    assert texts_by_id == {0: f"{texts[0]} <EMAIL>", 1: f"{texts[1]} \n", 2: texts[2]}
    assert list(index_by_id(read_tokens(spark, corpus_dir).orderBy("start"))) == list(
        texts_by_id
    )
    with pytest.raises(FileExistsError):
        run("mask", "extract")


def test_saved_model_predicts_language_of_unseen_texts(spark, tmp_path, run):
    labelled = [(1, generate_text(1, 200, lang), lang) for lang in ("aa", "bb")]
    unlabelled = [generate_text(2, 20, "bb"), generate_text(2, 20, "aa"), None]
    write_data_dir(
        tmp_path, known=documents(spark, labelled), new=documents(spark, unlabelled)
    )
    output_dir = run(
        "languages", "new.parquet", "--model", run("learn-languages", "known.parquet")
    )
    predictions = to_dicts(spark.read.parquet(output_dir).orderBy("doc_id"))
    assert [row["lang_pred"] for row in predictions] == ["bb", "aa", "und"]


def test_licenses_repeats_and_search_jobs_write_results(spark, tmp_path, run):
    text = generate_text(1, 20)
    vectors = [(1, [1.0, 0.0]), (2, [0.5, 0.5]), (3, [0.0, 2.0])]
    write_data_dir(
        tmp_path,
        docs=documents(spark, [text, f"{text} CC BY-NC"]),
        vectors=create_df(spark, vectors, "vec_id long, embedding array<float>"),
    )
    licenses_by_id = index_by_id(spark.read.parquet(run("licenses", "docs.parquet")))
    assert [notice["label"] for notice in licenses_by_id[1]["notices"]] == ["cc-by-nc"]
    assert (
        index_by_id(spark.read.parquet(run("repeats", "docs.parquet")))[1]["kept"]
        == b" CC BY-NC"
    )
    options = (
        "--queries",
        str(tmp_path / "vectors.parquet"),
        "--matches",
        "1",
        "--scale",
        "2",
    )
    matches = index_by_id(
        spark.read.parquet(run("search", "vectors.parquet", *options)), "query_id"
    )
    assert {query_id: row["vec_id"] for query_id, row in matches.items()} == {
        1: 2,
        2: 3,
        3: 2,
    }


def test_audit_reports_differences_from_manifest(spark, tmp_path, run, capsys):
    before = [(1, "same"), (2, "true"), (3, "lost")]
    after = [(1, "same"), (2, "forged"), (4, "new")]
    write_data_dir(
        tmp_path, before=documents(spark, before), after=documents(spark, after)
    )
    audit_dir = run(
        "audit", "after.parquet", "--manifest", run("manifest", "before.parquet")
    )
    actual = {
        doc_id: row["fault"]
        for doc_id, row in index_by_id(spark.read.parquet(audit_dir)).items()
    }
    assert actual == {2: "changed", 3: "removed", 4: "added"}
    assert len(capsys.readouterr().out.strip()) == 64


def test_chats_and_whiten_jobs_write_results(spark, tmp_path, run):
    schema = "conv_id long, turn int, role string, text string"
    turns_df = create_df(spark, [(1, 0, "user", "Hi")], schema)
    vectors_df = create_df(
        spark, [(1, [3.0]), (2, [7.0])], "vec_id long, embedding array<float>"
    )
    write_data_dir(tmp_path, turns=turns_df, vectors=vectors_df)
    (chat,) = to_dicts(spark.read.parquet(run("chats", "turns.parquet")))
    assert (chat["text"], chat["valid"]) == ("<s>[INST]Hi[/INST]", False)
    whitened_df = spark.read.parquet(
        run("whiten", "vectors.parquet", "--model", f"{tmp_path}/model")
    )
    assert dict(whitened_df.select("vec_id", "whitened").collect()) == {
        1: [-1.0],
        2: [1.0],
    }
