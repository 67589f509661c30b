"""Metrics for works, authors and funders. Works are deduplicated by case-insensitive DOI."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from recordflow.functions.dates import utc_year
from recordflow.functions.identifiers import bare_orcid
from recordflow.functions.text import null_if_empty
from recordflow.operators.joins import skew_join
from recordflow.scratch import checkpointed


def citation_percentiles(works: DataFrame, citation_counts: DataFrame) -> DataFrame:
    """Compute each work's citation percentile rank within its year, with ties counting half.

    Older works have had more time to be cited, so counts are only comparable within a year. A null
    year forms its own group. Percentiles are computed per distinct citation count, which avoids
    sorting all the works of a year.
    """
    work_years = works.groupBy(F.lower("doi").alias("work_key")).agg(
        F.min(utc_year(F.col("created_date"))).alias("created_year")
    )
    work_citations = checkpointed(
        work_years.join(citation_counts.drop("cites"), "work_key")
    )
    year_window = Window.partitionBy("created_year")
    works_below = (
        F.sum("count").over(year_window.orderBy("cited_by")) - F.col("count") / 2
    )
    # A struct key makes the join null-safe: null fields compare equal.
    join_key = F.struct("created_year", "cited_by").alias("level")
    percentiles = (
        work_citations.groupBy("created_year", "cited_by")
        .count()
        .select(
            join_key,
            (works_below / F.sum("count").over(year_window)).alias("percentile"),
        )
    )
    work_percentiles = skew_join(
        work_citations.select("work_key", join_key), percentiles, ["level"]
    )
    return work_percentiles.select("work_key", "level.*", "percentile")


def author_profiles(works: DataFrame, citation_counts: DataFrame) -> DataFrame:
    """Compute the work count, first and last year, citations and h-index per ORCID.

    The h-index is derived from a histogram of citation counts, which avoids ranking every work of
    a prolific author.
    """
    orcids = F.array_distinct(F.array_compact(F.transform("authors.orcid", bare_orcid)))
    year = utc_year(F.col("created_date"))
    author_works = (
        works.select(F.explode(orcids).alias("orcid"), "doi", "created_date")
        .groupBy("orcid", F.lower("doi").alias("work_key"))
        .agg(F.min(year).alias("first_year"), F.max(year).alias("last_year"))
    )
    year_aggs = [
        F.min("first_year").alias("first_year"),
        F.max("last_year").alias("last_year"),
    ]
    histogram = (
        skew_join(author_works, citation_counts, ["work_key"])
        .groupBy("orcid", "cited_by")
        .agg(F.count("*").alias("works"), *year_aggs)
    )
    cumulative_works = F.sum("works").over(
        Window.partitionBy("orcid").orderBy(F.desc("cited_by"))
    )
    return (
        histogram.withColumn("h_index", F.least("cited_by", cumulative_works))
        .groupBy("orcid")
        .agg(
            F.sum("works").alias("works"),
            *year_aggs,
            F.sum(F.col("works") * F.col("cited_by")).alias("citations"),
            F.max("h_index").cast("int").alias("h_index"),
        )
    )


def build_funder_profiles(works: DataFrame) -> DataFrame:
    """Count distinct works and awards per funder and year. Funders are keyed by DOI, else name."""
    work_funders = works.select(
        F.lower("doi").alias("work"),
        utc_year(F.col("created_date")).alias("created_year"),
        F.explode("funder").alias("entry"),
    )
    funder_key = null_if_empty(F.lower(F.trim(F.coalesce("entry.doi", "entry.name"))))
    return (
        work_funders.withColumn("funder_key", funder_key)
        .filter(F.col("funder_key").isNotNull())
        .withColumn("award", F.explode_outer("entry.award"))
        .groupBy("funder_key", "created_year")
        .agg(
            F.count_distinct("work").alias("works"),
            F.count_distinct("award").alias("awards"),
        )
    )
