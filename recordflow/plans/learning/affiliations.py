"""Match free-text affiliations to organisations using registered names and asserted ids."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recordflow.functions.arrays import evaluate_once, first_item, flat_map
from recordflow.functions.text import words
from recordflow.operators.joins import skew_join
from recordflow.operators.unions import union_all
from recordflow.plans.learning.models import (
    is_held_out,
    fit_decision_list,
    predict_by_vote,
)
from recordflow.scratch import checkpointed

# Training weight of a registered name, relative to one publisher-labelled text.
NAME_WEIGHT = 3.0
MIN_CONFIDENCE = 0.25


def match_affiliations(registry_records: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Predict the organisation of each distinct affiliation text, or null if confidence is low.

    The features of a text are its unigrams, its bigrams, and each word paired with the last word.
    The last word is usually the country, which disambiguates organisations with the same name.
    """
    texts = checkpointed(_build_labelled_texts(registry_records))
    registered_ids = snapshots.select(F.col("id").alias("label")).distinct()
    training_texts = skew_join(
        texts.filter(~F.col("held_out")), registered_ids, ["label"], "left_semi"
    )
    examples = union_all(
        [
            training_texts.withColumn("weight", F.lit(1.0)),
            _build_registered_names(snapshots),
        ]
    )

    feature = F.explode(
        evaluate_once(words(F.col("affiliation")), _extract_features)
    ).alias("cue")
    model = fit_decision_list(examples.select(feature, "label", "weight"))
    predictions = predict_by_vote(
        texts.select("affiliation", feature), ["affiliation"], model
    )
    confident_predictions = predictions.filter(F.col("confidence") >= MIN_CONFIDENCE)
    matched = texts.select("affiliation", "held_out").join(
        confident_predictions, "affiliation", "left"
    )
    return matched.withColumnRenamed("label", "organisation_id")


def _build_labelled_texts(records: DataFrame) -> DataFrame:
    """Label each text with its most frequently asserted id, breaking ties by the lowest id."""
    affiliations = records.select(
        F.inline(flat_map("author", lambda author: author["affiliation"]))
    )
    label_counts = (
        affiliations.dropna(subset="name")
        .select(
            F.col("name").alias("affiliation"), F.explode_outer("id.id").alias("label")
        )
        .groupBy("affiliation", "label")
        .count()
    )
    sort_key = F.when(F.col("label").isNotNull(), F.struct(-F.col("count"), "label"))
    return label_counts.groupBy("affiliation").agg(
        is_held_out(F.col("affiliation")).alias("held_out"),
        F.min(sort_key)["label"].alias("label"),
    )


def _build_registered_names(snapshots: DataFrame) -> DataFrame:
    """Format every current and former organisation name, with its location, as an affiliation."""
    location = first_item("locations")["geonames_details"]
    names = snapshots.select(
        "id", location.alias("place"), F.explode("names.value").alias("name")
    )
    return names.select(
        F.concat_ws(", ", "name", "place.name", "place.country_name").alias(
            "affiliation"
        ),
        F.col("id").alias("label"),
        F.lit(NAME_WEIGHT).alias("weight"),
    ).distinct()


def _extract_features(terms: Column) -> Column:
    def build_word_features(word: Column, index: Column) -> Column:
        next_word = F.get(terms, index + 1)
        last_word = F.try_element_at(terms, F.lit(-1))
        last_word_pair = F.when(
            next_word != last_word, F.concat(word, F.lit(" "), last_word)
        )
        return F.array(word, F.concat(word, F.lit(" "), next_word), last_word_pair)

    return F.array_distinct(
        F.array_compact(F.flatten(F.transform(terms, build_word_features)))
    )
