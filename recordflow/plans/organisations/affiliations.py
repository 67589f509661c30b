"""Link author affiliation texts to organisations by exact name match."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recordflow.functions.arrays import first_item, flat_map
from recordflow.functions.text import null_if_empty
from recordflow.operators.joins import skew_join
from recordflow.operators.unions import union_all

SEGMENT_SEPARATORS = "[,;]"


def link_by_name(snapshot: DataFrame, *works: DataFrame) -> DataFrame:
    """Return each distinct affiliation text in the works with its matching organisation, if any.

    The text is split on commas and semicolons, and the first segment that matches a name of exactly
    one organisation is used.
    """
    affiliation = F.explode(flat_map("authors", lambda author: author["affiliations"]))
    texts = (
        union_all(df.select(affiliation.alias("affiliation")) for df in works)
        .groupBy("affiliation")
        .agg(F.count("*").alias("mentions"))
    )
    segments = texts.select(
        "*",
        F.posexplode(F.split("affiliation", SEGMENT_SEPARATORS)).alias(
            "position", "name"
        ),
    ).withColumn("name", _normalize_name(F.col("name")))

    candidate = F.when(
        F.col("id").isNotNull(), F.struct("position", "id", "country_code")
    )
    return (
        skew_join(segments, _get_unambiguous_names(snapshot), ["name"], "left")
        .groupBy("affiliation", "mentions")
        .agg(
            F.min(candidate)["id"].alias("organisation_id"),
            F.min(candidate)["country_code"].alias("country_code"),
        )
    )


def _get_unambiguous_names(snapshot: DataFrame) -> DataFrame:
    country = first_item("locations")["geonames_details"]["country_code"].alias(
        "country_code"
    )
    organisation = F.struct("id", country).alias("bearer")
    return (
        snapshot.select(organisation, F.explode("names.value").alias("name"))
        .groupBy(_normalize_name(F.col("name")).alias("name"))
        .agg(F.min("bearer").alias("bearer"), F.max("bearer.id").alias("last_id"))
        .filter(F.col("bearer.id") == F.col("last_id"))
        .select("name", "bearer.*")
    )


def _normalize_name(name: Column) -> Column:
    return null_if_empty(F.lower(F.trim(name)))
