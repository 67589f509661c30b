"""Queries over the append-only fetch log: pending DOIs, retry candidates and latest results."""

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from recordflow.functions.identifiers import RESOLVER_URL_PATTERN

HTTP_OK = 200
# A DOI's latest result is the maximum by these columns, compared in order.
LATEST_ORDER_COLUMNS = (
    "last_harvested",
    "code",
    "s3_path",
    "resolved_url",
    "is_soft_block",
    "error",
)
# The lowercased DOI of a result. Falls back to the URL, since some results only have it there.
RESULT_KEY = f"""lower(coalesce(doi, CASE WHEN url RLIKE r'{RESOLVER_URL_PATTERN}'
    THEN regexp_replace(url, r'{RESOLVER_URL_PATTERN}', '') END))"""


def result_key() -> Column:
    return F.expr(RESULT_KEY)


def is_successful_fetch() -> Column:
    """Return whether a result is an HTTP 200 with no error or soft block. Never null."""
    is_ok = F.col("code").eqNullSafe(HTTP_OK) & F.col("error").isNull()
    return is_ok & ~F.col("is_soft_block").eqNullSafe(True)


def latest_error(message: Column) -> Column:
    """Aggregate to the `message` of the latest result with an error, taking the maximum on ties."""
    failure = F.when(
        F.col("error").isNotNull(), F.struct("last_harvested", message.alias("text"))
    )
    return F.max(failure)["text"]


def format_error_message() -> Column:
    return F.concat(F.lit("DOI "), F.coalesce("doi", F.lit("")), F.lit(": "), "error")


def get_target_dois(works: DataFrame) -> DataFrame:
    """Return the distinct lowercased DOIs of registry records or works."""
    return works.select(F.lower("doi").alias("doi")).dropna().distinct()


def get_attempted_dois(results: DataFrame) -> DataFrame:
    return results.select(result_key().alias("doi"))


def frontier(
    works: DataFrame, results: DataFrame, retry_failed: bool = False
) -> DataFrame:
    """Return DOIs with no result or, if `retry_failed` is set, no successful result."""
    completed_dois = get_attempted_dois(
        results.filter(is_successful_fetch()) if retry_failed else results
    )
    return get_target_dois(works).join(completed_dois.distinct(), "doi", "left_anti")


def build_retry_frontier(works: DataFrame, results: DataFrame) -> DataFrame:
    """Return attempted DOIs that never succeeded, with their attempt count and last error."""
    attempt_stats = _group_by_doi(results).agg(
        F.count("*").alias("attempts"),
        F.max("last_harvested").alias("last_attempt"),
        latest_error(F.col("error")).alias("last_error"),
        F.max(is_successful_fetch()).alias("succeeded"),
    )
    failed_dois = attempt_stats.filter(~F.col("succeeded")).drop("succeeded")
    return failed_dois.join(get_target_dois(works), "doi", "left_semi")


def get_latest_results(results: DataFrame) -> DataFrame:
    """Return the latest result for each DOI, successful or not, with its `attempts` count."""
    latest = F.max(F.struct(*LATEST_ORDER_COLUMNS)).alias("latest")
    compacted = _group_by_doi(results).agg(F.count("*").alias("attempts"), latest)
    return compacted.select("doi", "attempts", "latest.*")


def _group_by_doi(results: DataFrame) -> GroupedData:
    return (
        results.filter(result_key().isNotNull())
        .distinct()
        .groupBy(result_key().alias("doi"))
    )
