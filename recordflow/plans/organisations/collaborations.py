"""Build the co-authorship network between organisations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordflow.operators.joins import skew_join
from recordflow.plans.organisations.hierarchy import extract_asserted_organisations
from recordflow.plans.organisations.register import organisations


def compute_collaborations(
    snapshot: DataFrame, registry_records: DataFrame
) -> DataFrame:
    """Return each collaborating organisation pair with its work count and weight (Newman 2001).

    A work with n organisations adds 1 / (n - 1) to the weight of each of its pairs. Works are
    pre-aggregated by organisation set, so a consortium's pairs are generated once, not per work.
    """
    countries = organisations(snapshot).select("id", "country_code")
    team_counts = (
        skew_join(extract_asserted_organisations(registry_records), countries, ["id"])
        .groupBy("work")
        .agg(F.sort_array(F.collect_set(F.struct("id", "country_code"))).alias("team"))
        .filter(F.array_size("team") > 1)
        .groupBy("team")
        .count()
    )
    team_size = F.array_size("team")
    pairs = team_counts.select("*", F.posexplode("team").alias("place", "a")).select(
        "a",
        F.explode(F.slice("team", F.col("place") + 2, team_size)).alias("b"),
        "count",
        (F.col("count") / (team_size - 1)).alias("weight"),
    )
    return (
        pairs.groupBy("a", "b")
        .agg(F.sum("count").alias("works"), F.sum("weight").alias("weight"))
        .select(
            F.col("a.id").alias("organisation_a"),
            F.col("b.id").alias("organisation_b"),
            "works",
            "weight",
            (F.col("a.country_code") != F.col("b.country_code")).alias("international"),
        )
    )
