"""Reports on the fetch log. Exact duplicate rows are counted once."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recordflow.functions.dates import seconds_between
from recordflow.functions.identifiers import host_of
from recordflow.operators.joins import skew_join
from recordflow.operators.timeline import sessions
from recordflow.plans.harvest.frontier import (
    format_error_message,
    is_successful_fetch,
    result_key,
)

# A gap longer than this separates two runs, or two episodes of rejected requests.
RUN_GAP_SECONDS = 30 * 60
MIN_ERROR_STATUS = 400
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
RANK_ERROR = 0.001


def host() -> Column:
    """Return the host of the resolved URL, after any redirects."""
    return host_of(F.col("resolved_url")).alias("host")


def summarise_runs(results: DataFrame) -> DataFrame:
    """Sessionize fetches into runs and return each run's size, rate, errors and last error."""
    has_error = F.col("error").isNotNull()
    timestamped = results.filter(F.col("last_harvested").isNotNull()).distinct()
    fetches = timestamped.select(
        "last_harvested",
        F.lit(1).alias("processed"),
        has_error.cast("int").alias("errors"),
        F.when(
            has_error, F.struct("last_harvested", format_error_message().alias("text"))
        ).alias("failure"),
    )
    aggregations = {"processed": F.sum, "errors": F.sum, "failure": F.max}
    elapsed = seconds_between(F.col("start"), F.col("end"))
    return sessions(
        fetches, [], "last_harvested", RUN_GAP_SECONDS, aggregations
    ).select(
        F.col("start").alias("run_start"),
        F.col("end").alias("run_end"),
        "processed",
        "errors",
        (100 * F.col("errors") / F.col("processed")).alias("error_pct"),
        elapsed.alias("elapsed_seconds"),
        F.coalesce(F.try_divide("processed", elapsed / 3600), F.lit(0.0)).alias(
            "dois_per_hour"
        ),
        F.coalesce("failure.text", F.lit("")).alias("last_error"),
    )


def summarise_host_health(results: DataFrame) -> DataFrame:
    """Aggregate successes, soft blocks, HTTP errors and mean latency per host, including null."""
    return (
        results.distinct()
        .groupBy(host())
        .agg(
            F.count("*").alias("results"),
            F.count_if(is_successful_fetch()).alias("good"),
            F.count_if("is_soft_block").alias("soft_blocks"),
            F.count_if(F.col("code") >= MIN_ERROR_STATUS).alias("http_errors"),
            F.avg(_valid_elapsed_time()).alias("mean_elapsed"),
        )
    )


def estimate_time_quantiles(results: DataFrame) -> DataFrame:
    """Estimate the median and tail fetch latency per host from per-task quantile sketches."""
    latencies = (
        results.distinct()
        .select(host(), _valid_elapsed_time().alias("elapsed"))
        .dropna()
    )
    estimates = F.percentile_approx(
        "elapsed", list(QUANTILES.values()), round(1 / RANK_ERROR)
    )
    return latencies.groupBy("host").agg(
        F.count("*").alias("fetches"),
        *(estimates[index].alias(name) for index, name in enumerate(QUANTILES)),
    )


def compute_coverage(works: DataFrame, results: DataFrame) -> DataFrame:
    """Count each publisher's works by fetch state. A page becomes stale after a new deposit."""
    outcomes = results.groupBy(result_key().alias("key")).agg(
        F.max(is_successful_fetch()).alias("succeeded"),
        F.max(F.when(is_successful_fetch(), F.col("last_harvested"))).alias(
            "last_success"
        ),
    )
    keyed_works = works.select(
        F.lower("doi").alias("key"), "publisher", "deposited_date"
    )
    state = (
        F.when(F.col("succeeded").isNull(), "never_tried")
        .when(~F.col("succeeded"), "failed")
        .when(F.col("deposited_date") > F.col("last_success"), "stale")
        .otherwise("fresh")
    )
    states = ("never_tried", "failed", "stale", "fresh")
    return (
        skew_join(keyed_works, outcomes, ["key"], "left")
        .groupBy("publisher")
        .agg(
            F.count("*").alias("works"),
            *(F.count_if(state == s).alias(s) for s in states),
        )
    )


def _valid_elapsed_time() -> Column:
    return F.when(~F.isnan("elapsed"), F.col("elapsed"))
