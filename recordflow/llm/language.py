"""Language identification with unigram models that marginalise over all segmentations.

Each language has its own token probabilities over one fixed, public vocabulary. They are fitted
by expectation maximisation (EM), and texts are scored with the forward algorithm, so the result
does not depend on a single tokenisation tuned for another language. Tokens never cross word
boundaries, so each distinct word in a batch is scored only once.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from recordflow.llm.segmentation import LEAST_PROBABILITY, Lattice, Vocabulary
from recordflow.llm.texts import (
    Words,
    broadcast_with_code,
    iter_slices,
    make_text_udf,
    unique_column_name,
    sanitise_text,
)
from recordflow.operators.ranking import best_per_key
from recordflow.scratch import temporary_folder, materialize_to_parquet

UNDETERMINED = "und"
DOCUMENTS_PER_LANGUAGE = 5_000
# Limits the model size, which is 8 bytes per (language, token) pair.
MAX_LANGUAGES = 500
EM_ITERATIONS = 3
# Fraction of each language's probability mass spread uniformly over all tokens, seen or unseen.
SMOOTHING = 0.01
MIN_SCORE = 0.5

_SLICE_BYTES = 2**22
_PREDICTION_TYPE = pa.struct({"lang_pred": pa.string(), "score": pa.float64()})
_MODEL_SCHEMA = pa.schema(
    {"lang": "str", "vocabulary": "str", "probabilities": pa.list_(pa.float64())}
)


@dataclass(frozen=True)
class LanguageModel:
    """Unigram model whose `probabilities` has one row per language (sorted) and one column per token."""

    vocabulary: Vocabulary
    languages: tuple[str, ...]
    probabilities: np.ndarray

    @classmethod
    def from_rows(cls, model_df: DataFrame, vocabulary: Vocabulary) -> "LanguageModel":
        """The reverse of `as_rows`. A model that was fitted on another vocabulary is refused."""
        table = model_df.toArrow().sort_by("lang")
        if set(table["vocabulary"].to_pylist()) - {vocabulary.digest}:
            raise ValueError("The model was fitted on another vocabulary.")
        flat_probs = pc.list_flatten(table["probabilities"]).to_numpy()
        languages = tuple(table["lang"].to_pylist())
        return cls(
            vocabulary, languages, flat_probs.reshape(len(languages), vocabulary.size)
        )

    def as_rows(self, spark: SparkSession) -> DataFrame:
        """Serialise the model to a DataFrame with one row per language."""
        digests = [self.vocabulary.digest] * len(self.languages)
        columns = [list(self.languages), digests, list(self.probabilities)]
        return spark.createDataFrame(pa.table(columns, schema=_MODEL_SCHEMA))

    def predict(self, texts: pa.Array) -> pa.Array:
        labels = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        if self.languages:
            log_likelihoods = self._log_likelihoods(texts)
            odds = np.exp(log_likelihoods - log_likelihoods.max(axis=0))
            has_letter = pc.match_substring_regex(texts, r"\pL").to_numpy(
                zero_copy_only=False
            )
            top_languages = np.array(self.languages, object)[
                log_likelihoods[:-1].argmax(axis=0)
            ]
            labels = np.where(has_letter, top_languages, labels)
            scores = np.where(
                has_letter, odds[:-1].max(axis=0) / odds.sum(axis=0), scores
            )
        return pa.StructArray.from_arrays(
            [pa.array(labels, "str"), scores], type=_PREDICTION_TYPE
        )

    def _log_likelihoods(self, texts: pa.Array) -> np.ndarray:
        """Return one row of log-likelihoods per language, then one for a uniform "unknown" language."""
        words = Words(texts)
        encoded = words.values.dictionary_encode()
        normalised_words, source_indices = _normalise_words(encoded.dictionary)
        lattice = Lattice(self.vocabulary, normalised_words)
        word_ids = encoded.indices.to_numpy()
        text_indices = np.repeat(np.arange(len(texts)), words.counts)
        rows = []
        for token_probs in (
            *self.probabilities,
            np.full(self.vocabulary.size, 1 / self.vocabulary.size),
        ):
            lattice_log_probs = lattice.log_likelihoods(token_probs)
            word_log_probs = np.bincount(
                source_indices, lattice_log_probs, len(encoded.dictionary)
            )
            rows.append(
                np.bincount(text_indices, word_log_probs.take(word_ids), len(texts))
            )
        return np.array(rows)


def fit_language_model(
    labelled_df: DataFrame,
    vocabulary: Vocabulary,
    documents_per_language: int = DOCUMENTS_PER_LANGUAGE,
    iterations: int = EM_ITERATIONS,
    max_languages: int = MAX_LANGUAGES,
) -> LanguageModel:
    """Fit a model on the rows with a non-null `lang` and a `text` containing at least one letter.

    Each language is fitted on at most `documents_per_language` distinct, untruncated texts.
    Sampling is hash-based, so duplicates count once and the sample is deterministic. If no rows
    qualify, the model has no languages. More than `max_languages` distinct labels is treated as
    bad input and raises ValueError.
    """
    spark = labelled_df.sparkSession
    valid_df = labelled_df.filter(
        F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")
    )
    hashed_df = valid_df.select(
        F.col("lang").cast("string"),
        sanitise_text().alias("text"),
        F.xxhash64("text").alias("draw"),
    )
    cutoffs = compute_sample_cutoffs(hashed_df, documents_per_language, max_languages)
    shape = (len(cutoffs), vocabulary.size)
    model = LanguageModel(
        vocabulary, tuple(sorted(cutoffs)), np.full(shape, 1 / vocabulary.size)
    )
    if not cutoffs:
        return model
    sample_df = hashed_df.filter(
        F.col("draw") <= _lookup_by_language(cutoffs)
    ).dropDuplicates(["lang", "draw"])
    partial_counts_df = sample_df.mapInArrow(
        _count_words, "lang string, word binary, frequency long"
    )
    with temporary_folder(spark, "language") as folder:
        word_counts_df = partial_counts_df.groupBy("lang", "word").agg(
            F.sum("frequency").alias("frequency")
        )
        word_counts_df = materialize_to_parquet(
            word_counts_df.sortWithinPartitions("lang"), folder
        )
        for _ in range(iterations):
            model = _run_em_step(model, word_counts_df)
    return model


def compute_sample_cutoffs(
    hashed_df: DataFrame, size: int, max_languages: int
) -> dict[str, int]:
    """Return the largest of the `size` smallest distinct hashes (`draw`) for each `lang`.

    A corpus may be heavily skewed towards one language, so this avoids ranking all of its hashes.
    Hashes are counted in buckets (`level`) that double in width, and only the buckets needed to
    fill the sample are ranked: at most about twice `size` rows per language.
    """
    bucket = F.length(F.bin(F.col("draw").bitwiseXOR(-(2**63)))).alias("level")
    with temporary_folder(hashed_df.sparkSession, "draws") as folder:
        bucketed_df = materialize_to_parquet(
            hashed_df.select("lang", "draw").distinct().select("*", bucket), folder
        )
        counts_df = bucketed_df.groupBy("lang", "level").count()
        preceding_count = F.sum("count").over(
            Window.partitionBy("lang").orderBy("level")
        ) - F.col("count")
        required_buckets_df = counts_df.withColumn("below", preceding_count).filter(
            F.col("below") < size
        )
        max_buckets = dict(
            required_buckets_df.groupBy("lang")
            .agg(F.max("level"))
            .take(max_languages + 1)
        )
        if len(max_buckets) > max_languages:
            raise ValueError(f"The rows have more than {max_languages} languages.")
        if not max_buckets:
            return {}
        candidates_df = bucketed_df.filter(
            F.col("level") <= _lookup_by_language(max_buckets)
        )
        smallest_hashes_df = best_per_key(candidates_df, ["lang"], ["draw"], size)
        return dict(
            smallest_hashes_df.groupBy("lang").agg(F.max("draw")).take(max_languages)
        )


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add the most likely language of each full `text` as `lang_pred` and its probability as `score`.

    The prior is uniform over the model's languages plus an "unknown" language, so text that
    resembles none of them scores near 0. Ties are broken by language name, ascending. The result
    is `und` with score 0 if the text is null or has no letters, or if the model has no languages.
    Duplicate rows get identical results. Existing `lang_pred` and `score` columns are overwritten;
    all other columns are preserved.
    """
    temp_col = unique_column_name(docs, "prediction")
    predictions_df = docs.withColumn(
        temp_col, _predict_language(docs.sparkSession, model)
    )
    return predictions_df.withColumns(
        {key: F.col(temp_col)[key] for key in _PREDICTION_TYPE.names}
    ).drop(temp_col)


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score: float = MIN_SCORE
) -> DataFrame:
    """Return the rows whose `identify_language` score exceeds `min_score`, without adding columns."""
    return docs.filter(_predict_language(docs.sparkSession, model).score > min_score)


def _lookup_by_language(values: dict[str, int]) -> Column:
    return F.create_map(*(F.lit(item) for pair in values.items() for item in pair))[
        F.col("lang")
    ]


def _predict_language(spark: SparkSession, model: LanguageModel) -> Column:
    broadcast_model = broadcast_with_code(spark, model)
    predict_udf = make_text_udf(
        lambda texts: broadcast_model.value.predict(texts),
        _PREDICTION_TYPE,
        _SLICE_BYTES,
    )
    return predict_udf(sanitise_text())


def _normalise_words(words: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Lowercase each word, keep only letters and combining marks, and prefix it with a space.

    Words left empty are dropped. Return the normalised words and their indices in `words`.
    """
    letters = pc.utf8_lower(words)
    has_non_alpha = pc.invert(pc.utf8_is_alpha(letters))
    cleaned = pc.replace_substring_regex(
        letters.filter(has_non_alpha), r"[^\pL\pM]+", ""
    )
    letters = pc.replace_with_mask(letters, has_non_alpha, cleaned)
    non_empty_indices = (
        pc.indices_nonzero(pc.binary_length(letters)).to_numpy().astype(np.int64)
    )
    prefixed = pc.binary_join_element_wise("", letters.take(non_empty_indices), " ")
    return prefixed.cast(pa.binary()), non_empty_indices


def _group_by_language(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[str, pa.RecordBatch]]:
    for batch in batches:
        for language in batch["lang"].unique():
            yield language.as_py(), batch.filter(pc.equal(batch["lang"], language))


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for language, batch in _group_by_language(batches):
        for row_slice in iter_slices(batch["text"], _SLICE_BYTES):
            distinct_words, frequencies = (
                Words(batch["text"][row_slice]).values.value_counts().flatten()
            )
            words, source_indices = _normalise_words(distinct_words)
            columns = {"word": words, "frequency": frequencies.take(source_indices)}
            yield pa.record_batch({"lang": pa.repeat(language, len(words)), **columns})


def _run_em_step(model: LanguageModel, word_counts_df: DataFrame) -> LanguageModel:
    """Run one EM iteration over each language's distinct words and return the updated model."""
    broadcast_model = broadcast_with_code(word_counts_df.sparkSession, model)

    def compute_expected_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        current_model = broadcast_model.value
        for language, batch in _group_by_language(batches):
            lang_index = current_model.languages.index(language)
            lattice = Lattice(current_model.vocabulary, batch["word"])
            token_counts = lattice.expected_counts(
                current_model.probabilities[lang_index], batch["frequency"].to_numpy()
            )
            token_ids = np.flatnonzero(token_counts)
            yield pa.record_batch(
                {
                    "cell": lang_index * len(token_counts) + token_ids,
                    "uses": token_counts[token_ids],
                }
            )

    expected_counts_df = word_counts_df.mapInArrow(
        compute_expected_counts, "cell long, uses double"
    )
    totals = (
        expected_counts_df.groupBy("cell").agg(F.sum("uses").alias("uses")).toArrow()
    )
    broadcast_model.unpersist()
    counts = np.zeros(model.probabilities.shape)
    counts.flat[totals["cell"].to_numpy()] = totals["uses"].to_numpy()
    discounted_probs = (
        (1 - SMOOTHING) * counts / counts.sum(axis=1, keepdims=True).clip(min=1)
    )
    probabilities = discounted_probs + max(
        SMOOTHING / model.vocabulary.size, LEAST_PROBABILITY
    )
    return LanguageModel(model.vocabulary, model.languages, probabilities)
