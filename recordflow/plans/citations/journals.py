"""Journal impact: how often each journal's recent works are cited."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordflow.functions.arrays import first_item
from recordflow.operators.joins import skew_join
from recordflow.operators.unions import union_all
from recordflow.plans.catalogue.clusters import clean_issns
from recordflow.plans.catalogue.merge import merged_work_key
from recordflow.scratch import materialize_to_parquet

PRIOR_YEARS = 2

_GROUP_KEYS = ["journal_id", "publication_year"]
_COUNT_COLUMNS = ("works", "prior_works", "citations")


def impact(catalogue: DataFrame, journals: DataFrame, edges: DataFrame) -> DataFrame:
    """Compute the work count and impact of each journal per year.

    Impact is that year's citations per work published in the previous two years. A null journal or
    year forms its own group. The three counts are unioned and summed rather than joined, so null
    keys need no special handling.
    """
    issn = first_item(clean_issns()).alias("issn")
    year = F.year("publication_date").alias("publication_year")
    work_issns = catalogue.select(merged_work_key(), issn, year)
    works = materialize_to_parquet(
        skew_join(work_issns, journals.select("issn", "journal_id"), ["issn"], "left")
    )

    work_counts = works.groupBy(*_GROUP_KEYS).agg(F.count("*").alias("works"))
    year = F.col("publication_year")
    later_years = F.explode(F.sequence(year + 1, year + PRIOR_YEARS)).alias(
        "publication_year"
    )
    prior_counts = work_counts.select(
        "journal_id", later_years, F.col("works").alias("prior_works")
    )

    citing_works = works.select(F.col("work_key").alias("citing_key"), year)
    cited_works = works.select(
        F.col("work_key").alias("cited_key"), "journal_id", year.alias("cited_year")
    )
    citation_counts = (
        skew_join(
            skew_join(edges, citing_works, ["citing_key"]), cited_works, ["cited_key"]
        )
        .filter((year - F.col("cited_year")).between(1, PRIOR_YEARS))
        .groupBy(*_GROUP_KEYS)
        .agg(F.count("*").alias("citations"))
    )
    sums = (F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in _COUNT_COLUMNS)
    totals = (
        union_all([work_counts, prior_counts, citation_counts])
        .groupBy(*_GROUP_KEYS)
        .agg(*sums)
        .filter("works > 0")
    )
    return totals.withColumn("impact", F.try_divide("citations", "prior_works"))
