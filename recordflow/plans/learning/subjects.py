"""Predict a main subject heading for every work, training on the works labelled by indexers.

The model is a table of term-heading weights. A term is associated with a heading if the heading's
share of the works containing that term is well above its overall share, and at least `MIN_SHARE`.
As a result, no term has more than twenty headings regardless of how many exist, common words have
none, and joining on the term never pairs a work with every heading.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordflow.functions.text import MARKUP_PATTERN, words
from recordflow.operators.joins import skew_join
from recordflow.operators.unions import union_with_label
from recordflow.plans.works import BIOMED
from recordflow.scratch import materialize_to_parquet

HOLDOUT_MODULUS = 5
MIN_SHARE = 0.05
# A term must multiply the odds of a heading by more than this.
MIN_ODDS = 1.5
# Pseudo-count that smooths each term toward the heading prior, so rare terms carry little weight.
PRIOR_WORKS = 10

_WORK_KEYS = ["source", "work_id"]


def tag_subjects(biomed_records: DataFrame, registry_works: DataFrame) -> DataFrame:
    """Predict the heading of each work from both sources, using only its title and abstract."""
    text = F.regexp_replace(F.concat_ws(" ", "title", "abstract"), MARKUP_PATTERN, " ")
    terms = F.array_distinct(words(text)).alias("terms")
    biomed_works = BIOMED.latest_records(biomed_records).select(
        *BIOMED.work_columns(), BIOMED.main_subject().alias("heading")
    )
    held_out = F.col("pmid") % HOLDOUT_MODULUS == 0
    biomed = biomed_works.select(
        F.col("pmid").cast("string").alias("work_id"),
        held_out.alias("held_out"),
        F.when(~held_out, F.col("heading")).alias("heading"),
        terms,
    )
    registry = registry_works.select(
        F.col("doi").alias("work_id"), F.lit(False).alias("held_out"), terms
    )
    tagged = predict_headings(
        materialize_to_parquet(
            union_with_label({"biomed": biomed, "registry": registry}, "source")
        )
    )
    return tagged.select(*_WORK_KEYS, "held_out", "subject_ui", "confidence")


def predict_headings(works: DataFrame) -> DataFrame:
    """Train on the works that have a `heading`, and add `subject_ui` and `confidence` to all works.

    If none of a work's distinct `terms` is associated with a heading, use the most frequent heading.
    """
    train_df = works.dropna(subset="heading")
    heading_counts = materialize_to_parquet(
        train_df.groupBy("heading").agg(F.count("*").alias("of_heading"))
    )
    most_frequent = F.min(F.struct(-F.col("of_heading"), "heading"))["heading"]
    summary = heading_counts.agg(
        F.sum("of_heading"), F.max("of_heading"), most_frequent
    )
    total, max_count, fallback = summary.first()

    work_terms = works.select(*_WORK_KEYS, F.explode("terms").alias("term"))
    scores = (
        skew_join(
            work_terms,
            _compute_term_weights(train_df, heading_counts, total or 1),
            ["term"],
        )
        .groupBy(*_WORK_KEYS, "heading")
        .agg(F.sum("weight").alias("score"))
    )
    predictions = scores.groupBy(*_WORK_KEYS).agg(
        F.min(F.struct(-F.col("score"), "heading"))["heading"].alias("subject_ui"),
        F.try_divide(F.max("score"), F.sum("score")).cast("double").alias("confidence"),
    )
    return works.join(predictions, _WORK_KEYS, "left").withColumns(
        {
            "subject_ui": F.coalesce("subject_ui", F.lit(fallback)),
            "confidence": F.coalesce(
                "confidence", F.lit(max_count / total if total else 0.0)
            ),
        }
    )


def _compute_term_weights(
    train_df: DataFrame, heading_counts: DataFrame, total: int
) -> DataFrame:
    """Weight each `term` and `heading` pair above the threshold by log(share / threshold)."""
    heading_terms = train_df.select("heading", F.explode("terms").alias("term"))
    pair_counts = materialize_to_parquet(
        heading_terms.groupBy("term", "heading").count()
    )
    term_counts = pair_counts.groupBy("term").agg(F.sum("count").alias("of_term"))
    prior = F.col("of_heading") / total
    share = (F.col("count") + PRIOR_WORKS * prior) / (F.col("of_term") + PRIOR_WORKS)
    threshold = F.greatest(
        F.lit(MIN_SHARE), MIN_ODDS * prior / (MIN_ODDS * prior + 1 - prior)
    )
    # Decimal sums are order-independent, so identical texts get identical scores.
    weight = F.log(share / threshold).cast("decimal(8, 6)").alias("weight")
    pair_stats = skew_join(
        skew_join(pair_counts, term_counts, ["term"]), heading_counts, ["heading"]
    )
    return materialize_to_parquet(
        pair_stats.filter(share > threshold).select("term", "heading", weight)
    )
