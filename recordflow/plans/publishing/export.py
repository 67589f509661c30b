"""Export the catalogue as gzipped JSON Lines, one document per work, partitioned by update month.

    <target>/0000000001/works/updated_month=2024-05/part-....json.gz
    <target>/0000000001/manifest/part-....json

Each export supersedes the previous one by taking the next version number. It is committed by its
manifest, which is written only after the files have been read back and the row count validated.
The highest version with a manifest is therefore always a complete snapshot, and downloads in
progress are never affected.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from recordflow.functions.dates import utc_day
from recordflow.plans.catalogue.merge import MERGED_COLUMNS, merged_work_key
from recordflow.scratch import temporary_folder, materialize_to_parquet
from recordflow.sources.filesystem import Location

MONTH, UNKNOWN_MONTH = "updated_month", "unknown"

_LOSSLESS_JSON_OPTIONS = {
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}


def documents(
    catalogue: DataFrame, edges: DataFrame, locations: DataFrame
) -> DataFrame:
    """Build one document per work, with its citation count, referenced works and locations."""
    citation_counts = edges.groupBy(F.col("cited_key").alias("work_key")).agg(
        F.count("*").alias("cited_by")
    )
    references = edges.groupBy(F.col("citing_key").alias("work_key")).agg(
        F.sort_array(F.collect_list("cited_key")).alias("referenced_works")
    )
    location_array = F.sort_array(
        F.collect_set(F.struct("source", "location_id"))
    ).alias("locations")
    work_locations = (
        locations.dropna(subset="work_key").groupBy("work_key").agg(location_array)
    )

    works = catalogue.select(merged_work_key(), *MERGED_COLUMNS)
    for aggregate_df in (citation_counts, references, work_locations):
        works = works.join(aggregate_df, "work_key", "left")
    month = F.substring(
        utc_day(F.col("last_updated_date")).cast("string"), 1, len("yyyy-MM")
    )
    return works.withColumns(
        {
            "cited_by": F.coalesce("cited_by", F.lit(0)),
            "referenced_works": F.coalesce("referenced_works", F.array()),
            "locations": F.coalesce("locations", F.array()),
            MONTH: F.coalesce(month, F.lit(UNKNOWN_MONTH)),
        }
    )


def export(works: DataFrame, expected_count: int, target: str) -> DataFrame:
    """Write the output of `documents`, validate the row count, and return the data read back."""
    spark = works.sparkSession
    versions = (
        path.rpartition("/")[2] for path in Location(spark, target).glob("[0-9]*")
    )
    export_dir = (
        f"{target}/{max(map(int, filter(str.isdecimal, versions)), default=0) + 1:010d}"
    )
    writer = (
        works.hint("rebalance", MONTH)
        .write.partitionBy(MONTH)
        .options(**_LOSSLESS_JSON_OPTIONS)
    )
    writer.json(f"{export_dir}/works", compression="gzip", ignoreNullFields=False)

    exported = _read(spark, export_dir, works.schema)
    file_path = F.concat(
        F.lit(f"works/{MONTH}="), MONTH, F.lit("/"), "_metadata.file_name"
    )
    by_file = exported.groupBy(
        file_path.alias("file"), F.col("_metadata.file_size").alias("bytes")
    )
    with temporary_folder(spark, "manifest") as temp_dir:
        manifest = materialize_to_parquet(
            by_file.agg(F.count("*").alias("documents")), temp_dir
        )
        actual_count = manifest.agg(F.sum("documents")).first()[0] or 0
        if actual_count != expected_count:
            raise RuntimeError(
                f"{export_dir} holds {actual_count} documents, but there are {expected_count} works."
            )
        manifest.write.json(f"{export_dir}/manifest")
    Location(spark, f"{export_dir}/manifest/_SUCCESS").touch()
    return exported


def get_latest_export_path(spark: SparkSession, target: str) -> str:
    """Return the directory of the latest complete export."""
    success_markers = Location(spark, target).glob("[0-9]*/manifest/_SUCCESS")
    if not success_markers:
        raise FileNotFoundError(f"Nothing has been exported to {target}.")
    return success_markers[-1].removesuffix("/manifest/_SUCCESS")


def _read(spark: SparkSession, export_dir: str, schema: StructType) -> DataFrame:
    return (
        spark.read.schema(schema)
        .options(**_LOSSLESS_JSON_OPTIONS)
        .json(f"{export_dir}/works", mode="FAILFAST")
    )
