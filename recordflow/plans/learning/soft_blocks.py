"""Detect soft blocks: bot checks returned in place of a work's page."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recordflow.functions.text import words
from recordflow.plans.learning.models import (
    fit_and_predict,
    hash_term_features,
    is_held_out,
)
from recordflow.scratch import checkpointed

NUM_TERM_FEATURES = 2**15
PENALTY, ITERATIONS = 1e-3, 20


def score_pages(pages: DataFrame, results: DataFrame) -> DataFrame:
    """Score every page that has HTML, training on the majority label of each DOI's past fetches."""
    majority_label = 2 * F.count_if("is_soft_block") > F.count("*")
    labels = (
        results.dropna(subset="is_soft_block")
        .groupBy(F.lower("doi").alias("doi"))
        .agg(majority_label.alias("label"))
    )
    featurized = hash_term_features(
        pages.dropna(subset="html"),
        _extract_page_terms(),
        NUM_TERM_FEATURES,
        binary=True,
    )
    dataset = featurized.select(
        "doi", is_held_out(F.col("doi")).alias("held_out"), "features"
    )
    dataset = checkpointed(dataset.join(labels, "doi", "left"))
    train_df = dataset.filter(F.col("label").isNotNull() & ~F.col("held_out"))
    scored = fit_and_predict(train_df, dataset, PENALTY, ITERATIONS)
    return scored.select("doi", "held_out", "score", "predicted")


def _extract_page_terms() -> Column:
    """Return terms for the page's words, status, header names and log2-bucketed size and latency."""

    def prefixed_term(prefix: str, value: Column) -> Column:
        return F.concat_ws("=", F.lit(prefix), value.cast("string"))

    header_terms = F.transform(
        F.map_keys("headers"), lambda name: prefixed_term("header", F.lower(name))
    )
    response_terms = F.array(
        prefixed_term("status", F.col("status")),
        prefixed_term("size", F.floor(F.log2(F.octet_length("html")))),
        prefixed_term("time", F.floor(F.log2("elapsed_ms"))),
    )
    return F.concat(
        words(F.col("html")), F.coalesce(header_terms, F.array()), response_terms
    )
