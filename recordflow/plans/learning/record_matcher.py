"""Predict whether a biomedical and a registry record match, without using their identifiers."""

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recordflow.functions.arrays import first_item
from recordflow.functions.dates import utc_day
from recordflow.functions.text import null_if_empty, squeeze, words
from recordflow.operators.joins import skew_join
from recordflow.operators.similarity import jaccard_similarity, pieces
from recordflow.plans.learning.models import fit_and_predict
from recordflow.plans.works import BIOMED, REGISTRY, Feed
from recordflow.scratch import checkpointed

PENALTY, ITERATIONS = 1e-3, 20


def score_reviews(
    reviews: DataFrame, biomed: DataFrame, registry: DataFrame
) -> DataFrame:
    """Train on the curators' labels, and score the reviews that are held out or undecided."""
    sources = [
        (BIOMED, biomed, "source_title", F.col("publication_date")),
        (REGISTRY, registry, "source_name", utc_day(F.col("created_date"))),
    ]
    pairs = reviews
    for feed, records, journal_column, day in sources:
        join_key = f"{feed.name}_record_id"
        reviewed_ids = reviews.select(join_key).distinct()
        reviewed = records.join(reviewed_ids, F.col("record_id") == F.col(join_key))
        pairs = skew_join(
            pairs,
            _extract_match_fields(feed, reviewed, join_key, journal_column, day),
            [join_key],
            "left",
        )

    features = array_to_vector(
        F.array(*_similarity_features(F.col("biomed"), F.col("registry")))
    )
    label = F.when(~F.col("held_out"), F.col("same_work")).alias("label")
    pairs = checkpointed(pairs.select("review_id", features.alias("features"), label))
    is_labelled = F.col("label").isNotNull()
    scored = fit_and_predict(
        pairs.filter(is_labelled), pairs.filter(~is_labelled), PENALTY, ITERATIONS
    )
    return scored.select("review_id", "score", "predicted")


def _extract_match_fields(
    feed: Feed, records: DataFrame, join_key: str, journal_column: str, day: Column
) -> DataFrame:
    match_fields = F.struct(
        null_if_empty(F.col("normalized_title")).alias("title"),
        words(F.col("title")).alias("title_words"),
        F.array_compact(F.transform("authors.family", squeeze)).alias("authors"),
        squeeze(F.col(journal_column)).alias("journal"),
        *(null_if_empty(F.trim(name)).alias(name) for name in ("volume", "issue")),
        day.alias("day"),
    )
    return records.select(join_key, *feed.work_columns()).select(
        join_key, match_fields.alias(feed.name)
    )


def _similarity_features(left: Column, right: Column) -> list[Column]:
    """Return per-field similarities scaled from -1 to 1, or 0 where either value is missing."""

    def field_jaccard(field: str) -> Column:
        both_non_empty = (F.array_size(left[field]) > 0) & (
            F.array_size(right[field]) > 0
        )
        return F.when(both_non_empty, jaccard_similarity(left[field], right[field]))

    lengths = F.length(left["title"]), F.length(right["title"])
    similarities = [
        *(
            left[field] == right[field]
            for field in ("title", "journal", "volume", "issue")
        ),
        jaccard_similarity(pieces(left["title"]), pieces(right["title"])),
        1 - F.abs(lengths[0] - lengths[1]) / F.greatest(*lengths),
        field_jaccard("title_words"),
        field_jaccard("authors"),
        first_item(left["authors"]) == first_item(right["authors"]),
        F.year(left["day"]) == F.year(right["day"]),
        F.exp(-F.abs(F.datediff(left["day"], right["day"])) / 365),
    ]
    return [
        F.coalesce(2 * similarity.cast("double") - 1, F.lit(0.0))
        for similarity in similarities
    ]
