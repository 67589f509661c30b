"""Catalogue reports for curators: field conflicts, completeness, authors and a review sample."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from recordflow.functions.dates import utc_year
from recordflow.functions.text import full_name, null_if_empty
from recordflow.operators.joins import skew_join
from recordflow.operators.ranking import best_per_key
from recordflow.plans.catalogue.merge import merged_work_key
from recordflow.scratch import checkpointed

SAMPLE_SIZE = 200


def find_field_conflicts(
    biomed_works: DataFrame, registry_works: DataFrame
) -> DataFrame:
    """Return one row per pair of works with the same DOI and field whose non-null values differ."""

    def build_field_map(year: Column) -> Column:
        fields = {
            "title": null_if_empty(F.col("normalized_title")),
            "volume": F.col("volume"),
            "issue": F.col("issue"),
            "year": year.cast("string"),
            "author_count": F.array_size("authors").cast("string"),
        }
        return F.map_from_arrays(F.lit(list(fields)), F.array(*fields.values()))

    biomed = biomed_works.select(
        F.lower("ids.doi").alias("key"),
        "pmid",
        build_field_map(F.year("publication_date")).alias("ours"),
    )
    registry = registry_works.select(
        F.lower("doi").alias("key"),
        F.col("doi").alias("registry_doi"),
        build_field_map(utc_year(F.col("created_date"))).alias("theirs"),
    )
    # A plain explode would make Spark build the map twice, first to check that it is non-empty.
    return (
        skew_join(biomed, registry, ["key"])
        .select("*", F.explode_outer("ours").alias("field_name", "biomed_value"))
        .withColumn("registry_value", F.col("theirs")[F.col("field_name")])
        .filter(F.col("biomed_value") != F.col("registry_value"))
        .drop("key", "ours", "theirs")
    )


def build_quality_report(catalogue: DataFrame) -> DataFrame:
    """Aggregate catalogue size and completeness by year, primary source and match type."""
    year = F.year("publication_date").alias("publication_year")
    group_stats = catalogue.groupBy(year, "primary_source", "match_type").agg(
        F.count("*").alias("works"),
        *(
            F.count(name).alias(f"with_{name}")
            for name in ("doi", "abstract", "authors")
        ),
        F.avg("quality_score").alias("mean_score"),
    )
    year_total = F.sum("works").over(Window.partitionBy("publication_year"))
    return group_stats.withColumn("share_of_year", F.col("works") / year_total)


def explode_authors(catalogue: DataFrame) -> DataFrame:
    """Return one row per author of each work, with their position, role and affiliations."""
    authors = catalogue.select(
        merged_work_key(),
        F.array_size("authors").alias("author_count"),
        F.posexplode("authors").alias("index", "author"),
    )
    position = F.col("index") + 1
    role = F.when(position == 1, "first").when(
        position == F.col("author_count"), "last"
    )
    return authors.select(
        "work_key",
        position.alias("author_no"),
        role.otherwise("middle").alias("author_role"),
        F.coalesce("author.name", full_name(F.col("author"))).alias("display_name"),
        "author.orcid",
        "author.affiliations",
    )


def draw_review_sample(
    catalogue: DataFrame, sample_size: int = SAMPLE_SIZE
) -> DataFrame:
    """Draw a stratified sample of up to `sample_size` works per match type.

    Each row's `weight` scales it back to the full catalogue. Works are ordered by the MD5 hash of
    their key, so the sample is deterministic and stays mostly the same as the catalogue grows.
    """
    works = checkpointed(
        catalogue.select(merged_work_key(), "match_type", "pmid", "title")
    )
    sampled_works = best_per_key(
        works, ["match_type"], [F.md5("work_key"), "work_key"], sample_size
    )
    stratum_sizes = works.groupBy("match_type").agg(F.count("*").alias("stratum_size"))
    weight = F.col("stratum_size") / F.least("stratum_size", F.lit(sample_size))
    sample = sampled_works.join(stratum_sizes, "match_type")
    return sample.select(*works.columns, "stratum_size", weight.alias("weight"))
