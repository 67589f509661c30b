"""Profile raw source files using the same splitting and parsing logic as ingestion."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recordflow.operators.joins import skew_join
from recordflow.scratch import checkpointed
from recordflow.sources.formats import FileFormat, JsonEnvelope, is_record


def profile_files(files: DataFrame, file_format: FileFormat, key: Column) -> DataFrame:
    """Return each file's status, record count, null-`key` count, size and checksum."""
    body = F.col("body")
    files_with_stats = files.select(
        "file_id",
        F.octet_length(body).cast("bigint").alias("bytes"),
        F.sha2(body, 256).alias("digest"),
        body,
    )
    record_count = F.count_if(is_record())
    status = (
        F.when(F.count("damage") > 0, "broken")
        .when(record_count == 0, "empty")
        .otherwise("ok")
    )
    return (
        file_format.parsed(file_format.cut(files_with_stats))
        .groupBy("file_id", "bytes", "digest")
        .agg(
            status.alias("status"),
            record_count.alias("records"),
            (record_count - F.count(key)).alias("records_without_key"),
        )
    )


def mark_duplicate_files(profiles: DataFrame) -> DataFrame:
    """Set `copy_of` on each duplicate to the first file in its `feed` with the same checksum."""
    profiles = checkpointed(profiles)
    originals = profiles.groupBy("feed", "digest").agg(
        F.min("file_id").alias("original")
    )
    return skew_join(profiles, originals, ["feed", "digest"]).select(
        "feed",
        "file_id",
        "status",
        "records",
        "records_without_key",
        "bytes",
        F.nullif("original", "file_id").alias("copy_of"),
    )


def profile_fields(files: DataFrame, envelope: JsonEnvelope) -> DataFrame:
    """Profile each top-level field in the raw records and flag whether the schema declares it."""
    records = envelope.cut(files.select("file_id", "arrived_at", "body"))
    field_names = F.array_distinct(F.json_object_keys("raw_record"))
    return (
        records.withColumn("field_name", F.explode(field_names))
        .groupBy("field_name")
        .agg(
            F.col("field_name")
            .isin(envelope.declared_schema().names)
            .alias("declared"),
            F.count("*").alias("records"),
            F.count_distinct("file_id").alias("files"),
            F.min("arrived_at").alias("first_seen"),
        )
    )
