"""Models shared by the machine learning jobs."""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recordflow.operators.joins import skew_join
from recordflow.scratch import temporary_folder

HELD_OUT_DIGITS = ("0", "1", "2")
DECISION_THRESHOLD = 0.5
# Added to each cue's total weight, so that rare cues get lower confidence than frequent ones.
CONFIDENCE_SMOOTHING = 1.0


def is_held_out(key: Column) -> Column:
    """Hold out 3 in 16 keys by MD5 hash, so the split stays stable as new data arrives."""
    return F.substring(F.md5(key), 1, 1).isin(*HELD_OUT_DIGITS)


def hash_term_features(
    df: DataFrame, terms: Column, num_features: int, binary: bool = False
) -> DataFrame:
    """Add `features`: term counts hashed into `num_features` buckets, without a vocabulary."""
    hashing_tf = HashingTF(
        inputCol="_terms", outputCol="features", numFeatures=num_features, binary=binary
    )
    return hashing_tf.transform(df.withColumn("_terms", terms)).drop("_terms")


def fit_and_predict(
    train_df: DataFrame, predict_df: DataFrame, reg_param: float, max_iter: int
) -> DataFrame:
    """Fit a logistic regression on `train_df` and add `score` and `predicted` to `predict_df`.

    Both DataFrames need `features`, and `train_df` also a boolean `label`. If either class is
    missing from the training data, no model is fitted and every row gets the smoothed positive rate.
    """
    total, positives = train_df.agg(F.count("*"), F.count_if("label")).first()
    if 0 < positives < total:
        regression = LogisticRegression(
            regParam=reg_param, maxIter=max_iter, standardization=False
        )
        fitted = regression.fit(
            train_df.select("features", F.col("label").cast("double"))
        )
        # Save and reload the model to drop its training summary. The summary references the
        # session, which can't be serialized for tasks once it has been used with an Observation.
        with temporary_folder(predict_df.sparkSession, "model") as temp_dir:
            fitted.save(f"{temp_dir}/regression")
            model = LogisticRegressionModel.load(f"{temp_dir}/regression")
        scored = model.transform(predict_df).withColumn(
            "score", vector_to_array("probability")[1]
        )
    else:
        scored = predict_df.withColumn("score", F.lit((positives + 1) / (total + 2)))
    return scored.select(*predict_df.columns, "score").withColumn(
        "predicted", F.col("score") >= DECISION_THRESHOLD
    )


def fit_decision_list(train_df: DataFrame) -> DataFrame:
    """Learn each cue's top label and confidence (`trust`) from `cue`, `label` and `weight` rows.

    This is a decision list (Yarowsky 1994) stored as a table, for when there are too many labels
    for a matrix. Each cue maps to a single label, so a frequent cue does not fan out in joins.
    """
    support = train_df.groupBy("cue", "label").agg(F.sum("weight").alias("weight"))
    best = F.min(F.struct((-F.col("weight")).alias("lack"), "label"))
    confidence = -best["lack"] / (F.sum("weight") + CONFIDENCE_SMOOTHING)
    return support.groupBy("cue").agg(
        best["label"].alias("label"), confidence.alias("trust")
    )


def predict_by_vote(
    df: DataFrame, id_columns: Sequence[str], decision_list: DataFrame
) -> DataFrame:
    """Predict a `label` and `confidence` per id by a weighted vote over its `cue` rows.

    Cues for the same label are combined as independent evidence. The confidence is the probability
    that at least one of them is correct, times the label's share of the total evidence. Ids with
    no known cue are omitted.
    """
    # Decimal sums are order-independent, so ties do not depend on partitioning or row order.
    evidence = (
        skew_join(df, decision_list, ["cue"])
        .groupBy(*id_columns, "label")
        .agg(F.sum((-F.log1p(-F.col("trust"))).cast("decimal(8, 6)")).alias("evidence"))
    )
    max_evidence = F.max("evidence").cast("double")
    share = F.coalesce(F.try_divide(max_evidence, F.sum("evidence")), F.lit(0.0))
    return evidence.groupBy(*id_columns).agg(
        F.min(F.struct(-F.col("evidence"), "label"))["label"].alias("label"),
        (-F.expm1(-max_evidence) * share).alias("confidence"),
    )
