"""Validate landed records against data quality rules and measure late-arriving data."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordflow.functions.dates import MICROS_PER_SECOND, utc_day
from recordflow.functions.titles import normalize_title
from recordflow.operators.expectations import (
    Expectation,
    enforce_and_report,
    get_rejected_rows,
)
from recordflow.operators.joins import skew_join
from recordflow.operators.timeline import greatest_before
from recordflow.operators.unions import union_with_label, union_all
from recordflow.plans.works import Feed
from recordflow.session import run_concurrently
from recordflow.sources.store import Warehouse


def get_feed_expectations(feed: Feed) -> list[Expectation]:
    return [
        feed.key_rule(),
        Expectation("has_version", feed.version().isNotNull()),
        Expectation("has_title", normalize_title(feed.title()) != ""),
    ]


def screen(records: Mapping[Feed, DataFrame], warehouse: Warehouse) -> DataFrame:
    """Write each feed's accepted and quarantined records, and return the counts per rule."""

    def validate_feed(feed: Feed) -> tuple[str, DataFrame]:
        rules = get_feed_expectations(feed)
        accepted_table = warehouse.table(feed.table("accepted"))
        warehouse.table(feed.table("quarantine")).replace(
            get_rejected_rows(records[feed], rules)
        )
        return feed.name, enforce_and_report(
            records[feed], rules, accepted_table.replace
        )

    return union_with_label(
        dict(run_concurrently(warehouse.spark, validate_feed, list(records))), "source"
    )


def arrivals(feed: Feed, records: DataFrame) -> DataFrame:
    """Project batch or streaming records to `source`, `key`, `version` and `landed_at`."""
    return records.select(
        F.lit(feed.name).alias("source"),
        feed.key().cast("string").alias("key"),
        feed.version_time().alias("version"),
        "landed_at",
    )


def summarise_late_arrivals(arrivals_df: DataFrame) -> DataFrame:
    """Compare `arrivals` with the latest version already seen for their key, per source and day."""
    is_valid = F.col("key").isNotNull() & F.col("version").isNotNull()
    prior_versions = greatest_before(
        arrivals_df.filter(is_valid), ["source", "key"], "landed_at", "version"
    )
    joined_df = skew_join(
        arrivals_df.filter(is_valid), prior_versions, ["source", "key", "landed_at"]
    )

    lag_micros = F.unix_micros("greatest_before") - F.unix_micros("version")
    max_lag_micros = F.max(F.when(lag_micros > 0, lag_micros))
    return (
        union_all([joined_df, arrivals_df.filter(~is_valid)])
        .groupBy("source", utc_day(F.col("landed_at")).alias("landed_day"))
        .agg(
            F.count("*").alias("records"),
            F.count_if(~is_valid).alias("unusable"),
            F.count_if(is_valid & lag_micros.isNull()).alias("first_seen"),
            F.count_if(lag_micros < 0).alias("newer"),
            F.count_if(lag_micros == 0).alias("repeated"),
            F.count_if(lag_micros > 0).alias("late"),
            F.call_function("div", max_lag_micros, F.lit(MICROS_PER_SECOND)).alias(
                "max_late_seconds"
            ),
        )
    )
