"""Queries that run each operator on a full table in a source directory and report per-row results."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from recordflow.llm import presets
from recordflow.llm.decontamination import find_overlap
from recordflow.llm.language import fit_language_model, identify_language
from recordflow.llm.licenses import find_license_notices
from recordflow.llm.main_text import extract_main_text
from recordflow.llm.near_duplicates import find_duplicate_clusters
from recordflow.llm.personal_data import PII_TYPES, detect_pii
from recordflow.llm.repeats import remove_repeated_passages
from recordflow.llm.vector_search import quantise, top_k
from recordflow.session import spread
from recordflow.sources.tables import read_table

VECTOR_SCALE, QUERY_STRIDE, MATCHES = 64, 20, 20
FOLDS, HELD_OUT_FOLD = 4, 2
# License phrases whose exact matches and positions are reported separately from other notices.
BASE_PHRASES = ("under the mit license", "apache license version 2", "cc by nc")


def near_duplicates(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's near-duplicate cluster and whether it is the one to keep."""
    clusters = find_duplicate_clusters(spread(read_table(spark, source, "documents")))
    return clusters.withColumn("keep", F.col("doc_id") == F.col("class_id"))


def top_matches(spark: SparkSession, source: str) -> DataFrame:
    """Return the 20 nearest neighbours of every 20th embedding by quantised inner product."""
    vector = quantise(F.col("embedding"), VECTOR_SCALE).alias("vector")
    vectors = read_table(spark, source, "embeddings").select("vec_id", vector)
    return top_k(vectors.filter(F.col("vec_id") % QUERY_STRIDE == 0), vectors, MATCHES)


def benchmark_overlap(spark: SparkSession, source: str) -> DataFrame:
    """Report how many of each document's words overlap benchmark items, and which items match."""
    docs, items = (
        read_table(spark, source, name) for name in ("documents", "benchmark")
    )
    return find_overlap(docs, items).select(
        "doc_id",
        "overlap.n_words",
        "overlap.n_hit",
        _count(F.col("overlap.item_ids")).alias("n_items"),
        F.sha2(F.array_join("overlap.item_ids", ","), 256).alias("items_sha256"),
        (F.col("overlap.n_hit") > 0).alias("contaminated"),
    )


def personal_data(spark: SparkSession, source: str) -> DataFrame:
    """Return counts and a digest of each document's unobfuscated PII, plus all detected spans."""

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(formatted, ",")

    def filter_by_kind(kind: str) -> Column:
        return F.filter(plain_spans, lambda span: span.kind == kind)

    plain_spans = F.filter("spans", lambda span: ~span.disguised)
    return detect_pii(spread(read_table(spark, source, "documents"))).select(
        "doc_id",
        *(_count(filter_by_kind(kind)).alias(f"n_{kind}") for kind in PII_TYPES),
        F.sha2(format_spans(plain_spans), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def token_files(spark: SparkSession, source: str) -> DataFrame:
    """Write all documents to token files and read back each one's location, length and checksum."""
    return presets.write_and_read_back_tokens(read_table(spark, source, "documents"))


def source_mix(spark: SparkSession, source: str) -> DataFrame:
    """Return the number of words the standard mix takes per document, with its source's target."""
    return presets.plan_standard_mix(read_table(spark, source, "documents")).shares()


def repeated_passages(spark: SparkSession, source: str) -> DataFrame:
    """Summarise each document after removing 50-byte passages that occur in an earlier document."""
    return remove_repeated_passages(read_table(spark, source, "documents")).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        _count(F.col("spans")).alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def languages(spark: SparkSession, source: str) -> DataFrame:
    """Predict each document's language, holding out one of four folds from training."""
    docs = read_table(spark, source, "documents")
    is_held_out = (F.crc32(F.col("doc_id").cast("string")) % FOLDS).eqNullSafe(
        HELD_OUT_FOLD
    )
    model = fit_language_model(docs.filter(~is_held_out), presets.language_vocabulary())
    predictions = identify_language(spread(docs), model)
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def license_notices(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's license labels, base phrase positions and highest similarity score."""

    def format_labels(notices: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(notices.label)), ",")

    base_matches = F.filter(
        "notices", lambda match: (match.edits == 0) & match.phrase.isin(*BASE_PHRASES)
    )
    return find_license_notices(spread(read_table(spark, source, "documents"))).select(
        "doc_id",
        "n_words",
        _count(base_matches).alias("n_base"),
        F.array_min(base_matches.first_word).alias("first_word"),
        F.array_max(base_matches.first_word).alias("last_word"),
        format_labels(base_matches).alias("base_labels"),
        format_labels(F.col("notices")).alias("labels"),
        F.coalesce(F.array_max("notices.similarity"), F.lit(0.0)).alias("score"),
    )


def page_texts(spark: SparkSession, source: str) -> DataFrame:
    """Extract the main content of each web page as plain text."""
    pages = extract_main_text(spread(read_table(spark, source, "pages")))
    return pages.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def _count(values: Column) -> Column:
    return F.size(values).cast("long")
