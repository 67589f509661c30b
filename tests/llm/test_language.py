import math
import zlib

import numpy as np
import pyarrow as pa
import pytest

from recordflow.llm import language, presets, segmentation
from recordflow.llm.language import (
    fit_language_model,
    identify_language,
    filter_by_language_score,
)
from recordflow.llm.queries import languages
from recordflow.llm.segmentation import Lattice, Vocabulary
from recordflow.operators.ranking import best_per_key
from recordflow.scratch import materialize_to_parquet
from tests.llm.support import (
    SYLLABLES,
    index_by_id,
    documents,
    write_data_dir,
    generate_text,
    split_words,
)
from tests.support import to_dicts, input_rows

PIECES = [b"a", b"b", b"ab", b"ba", b"aba", b"abab"]


def is_held_out(doc_id: int) -> bool:
    return zlib.crc32(str(doc_id).encode()) % 4 == 2


def segmentations(word: bytes) -> list[list[int]]:
    if not word:
        return [[]]
    prefix_ids = [
        piece_id for piece_id, piece in enumerate(PIECES) if word.startswith(piece)
    ]
    return [
        [first, *rest]
        for first in prefix_ids
        for rest in segmentations(word[len(PIECES[first]) :])
    ]


@pytest.fixture(scope="module")
def vocabulary():
    return presets.language_vocabulary()


@pytest.fixture(scope="module")
def model(spark, vocabulary):
    rows = [
        (seed, generate_text(seed, 80, lang), lang)
        for lang in SYLLABLES
        for seed in range(12)
    ]
    rows += [(None, None, "dd"), (1, "123", "ee"), (2, "unlabelled", None), rows[0]]
    return fit_language_model(
        documents(spark, rows), vocabulary, documents_per_language=8
    )


def log_likelihood(word: bytes, piece_probs: dict[bytes, float]) -> float:
    forward = [0.0]
    for end in range(1, len(word) + 1):
        starts = (
            start
            for start in range(max(end - 40, 0), end)
            if word[start:end] in piece_probs
        )
        log_probs = [
            forward[start] + math.log(piece_probs[word[start:end]]) for start in starts
        ]
        forward.append(np.logaddexp.reduce(log_probs))
    return forward[-1]


def test_long_words_are_scored_without_truncation_or_underflow():
    vocabulary = Vocabulary(PIECES)
    words = [b"ab" * 16 + b"a", b"ab", b"aabab" * 400]
    probabilities = np.random.default_rng(0).random(vocabulary.size) * 1e-6
    expected = [
        log_likelihood(word, dict(zip(PIECES, probabilities))) for word in words
    ]
    lattice = Lattice(vocabulary, pa.array(words))
    assert lattice.log_likelihoods(probabilities) == pytest.approx(expected, rel=1e-12)
    piece_counts = lattice.expected_counts(probabilities, np.ones(3))[: len(PIECES)]
    assert piece_counts @ list(map(len, PIECES)) == pytest.approx(sum(map(len, words)))


def test_query_predictions_match_per_word_reference_scoring(
    spark, tmp_path, monkeypatch
):
    pieces = [
        *PIECES,
        b" a",
        *(bytes([byte]) for byte in range(256) if byte not in b"ab"),
    ]
    vocabulary = Vocabulary(pieces)
    monkeypatch.setattr(presets, "language_vocabulary", lambda: vocabulary)
    rows = [
        (doc_id, *[("abab aba ab", "xx"), ("ba bba a", "yy")][doc_id % 2])
        for doc_id in range(8)
    ]
    texts = ["ab", "A b, BA", "a7b", "z", "ab" * 40 + " " + "ba" * 30]
    docs = documents(spark, [*rows, *enumerate(texts, start=8)])
    predictions = index_by_id(
        languages(spark, write_data_dir(tmp_path, documents=docs))
    )
    uniform_probs = np.full(len(pieces), 1 / len(pieces))
    distributions = [*fit_language_model(docs, vocabulary).probabilities, uniform_probs]
    for doc_id, text in enumerate(texts, start=8):
        words = [
            f" {''.join(filter(str.isalpha, word))}".encode()
            for word in split_words(text)
        ]
        log_probs = [
            sum(log_likelihood(word, dict(zip(pieces, probs))) for word in words)
            for probs in distributions
        ]
        assert predictions[doc_id]["lang_pred"] == (
            "xx" if log_probs[0] >= log_probs[1] else "yy"
        )
        posterior = math.exp(max(log_probs[:2]) - np.logaddexp.reduce(log_probs))
        assert predictions[doc_id]["score"] == pytest.approx(posterior)


@pytest.mark.parametrize("short_word", [32, 1])
def test_lattice_sums_over_all_segmentations(monkeypatch, short_word):
    monkeypatch.setattr(segmentation, "SHORT_WORD", short_word)
    vocabulary = Vocabulary(PIECES)
    words = [b"ababab", b"b", b"aabba"]
    probabilities = np.random.default_rng(0).random(vocabulary.size)
    likelihoods = []
    counts = np.zeros(vocabulary.size)
    for frequency, word in enumerate(words, start=1):
        paths = segmentations(word)
        path_probs = [math.prod(probabilities[path]) for path in paths]
        likelihoods.append(sum(path_probs))
        for path, path_prob in zip(paths, path_probs):
            np.add.at(counts, path, frequency * path_prob / likelihoods[-1])
    lattice = Lattice(vocabulary, pa.array(words))
    assert lattice.log_likelihoods(probabilities) == pytest.approx(np.log(likelihoods))
    assert lattice.expected_counts(probabilities, np.array([1, 2, 3])) == pytest.approx(
        counts
    )


def test_held_out_accuracy_on_sample_data(spark, sample_dir):
    predictions = index_by_id(languages(spark, sample_dir))
    docs = input_rows(sample_dir, "documents")
    assert all(
        row["held_out"] == is_held_out(doc_id) for doc_id, row in predictions.items()
    )
    held_out = [doc for doc in docs if is_held_out(doc["doc_id"])]
    num_correct = sum(
        predictions[doc["doc_id"]]["lang_pred"] == doc["lang"] for doc in held_out
    )
    assert num_correct >= 0.98 * len(held_out)


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    rows = [
        (doc_id, generate_text(doc_id, 20), "secret" if is_held_out(doc_id) else "open")
        for doc_id in range(20)
    ]
    predictions_df = languages(
        spark, write_data_dir(tmp_path, documents=documents(spark, rows))
    )
    assert {row["lang_pred"] for row in to_dicts(predictions_df)} == {"open"}


def test_large_language_is_sampled_without_ranking_all_rows(spark, monkeypatch):
    ranked_row_counts = []

    def best_per_key_spy(df, *args):
        ranked_row_counts.append(df.count())
        return best_per_key(df, *args)

    monkeypatch.setattr(language, "best_per_key", best_per_key_spy)
    hashes_df = spark.range(60_000).selectExpr(
        "if(id < 7, 'aa', 'bb') lang", "xxhash64(id) draw"
    )
    hashes_by_lang = {"aa": [], "bb": []}
    for row in to_dicts(hashes_df):
        hashes_by_lang[row["lang"]].append(row["draw"])
    cutoffs = language.compute_sample_cutoffs(
        hashes_df.union(hashes_df), size=1500, max_languages=2
    )
    assert cutoffs == {
        lang: sorted(hashes)[:1500][-1] for lang, hashes in hashes_by_lang.items()
    }
    assert sum(ranked_row_counts) < 3300


def test_handles_edge_case_texts(spark, model):
    mixed_language_text = (
        f"{generate_text(1, 2_000, 'aa')} {generate_text(1, 400_000, 'cc')}"
    )
    texts = [
        generate_text(99, 3, "bb").upper(),
        "kalomi" * 50_000,
        mixed_language_text,
        "这是中文句子",
        None,
        "",
        "1 – ½",
    ]
    docs = documents(spark, texts)
    predictions = to_dicts(identify_language(docs, model).orderBy("doc_id"))
    assert model.languages == ("aa", "bb", "cc")
    assert [row["lang_pred"] for row in predictions[:3]] == ["bb", "aa", "cc"]
    assert (
        predictions[3]["lang_pred"] in model.languages
        and predictions[3]["score"] < 0.01
    )
    assert {(row["lang_pred"], row["score"]) for row in predictions[4:]} == {
        ("und", 0.0)
    }
    assert to_dicts(filter_by_language_score(docs, model)) == to_dicts(docs)[:3]


def test_model_round_trips_and_rejects_mismatched_vocabulary(spark, vocabulary, model):
    model_df = materialize_to_parquet(model.as_rows(spark))
    restored = language.LanguageModel.from_rows(model_df, vocabulary)
    assert restored.languages == model.languages
    assert np.array_equal(restored.probabilities, model.probabilities)
    assert (
        language.LanguageModel.from_rows(model_df.limit(0), vocabulary).languages == ()
    )
    with pytest.raises(ValueError, match="another vocabulary"):
        language.LanguageModel.from_rows(model_df, Vocabulary(PIECES))


def test_ties_break_alphabetically_and_max_languages_is_enforced(spark, vocabulary):
    docs = documents(spark, [(1, "same words", "yy"), (2, "same words", "xx")])
    predictions_df = identify_language(
        docs, fit_language_model(docs, vocabulary, iterations=1)
    )
    assert {row["lang_pred"] for row in to_dicts(predictions_df)} == {"xx"}
    with pytest.raises(ValueError, match="more than 1 languages"):
        fit_language_model(docs, vocabulary, max_languages=1)


def test_handles_empty_input(spark, vocabulary, model):
    empty_model = fit_language_model(documents(spark, []), vocabulary)
    assert (
        identify_language(documents(spark, ["word"]), empty_model).first()["lang_pred"]
        == "und"
    )
    assert identify_language(documents(spark, []), model).isEmpty()
