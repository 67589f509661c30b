"""Batch and streaming readers for named input tables."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from recordflow.sources.filesystem import Location
from recordflow.sources.store import Table

CATALOG_PREFIX = "catalog:"


@dataclass(frozen=True)
class Pace:
    """Trigger and rate limit settings for a stream.

    A micro-batch holds up to `files` files or, if that is not set, up to `size` bytes. With an
    `interval` such as '5 minutes' the stream keeps running; otherwise it stops once caught up.
    """

    files: int | None = None
    size: int = 512 * 2**30
    interval: str | None = None

    def source_options(self) -> dict[str, str]:
        # By default Spark ignores files more than a week older than the newest file it has seen.
        options = {"maxFileAge": "36500d"}
        if self.files:
            return {**options, "maxFilesPerTrigger": str(self.files)}
        return {**options, "maxBytesPerTrigger": str(self.size)}

    def trigger_options(self) -> dict[str, str | bool]:
        return (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )


def has_table(spark: SparkSession, source: str, name: str) -> bool:
    if source.startswith(CATALOG_PREFIX):
        return spark.catalog.tableExists(_qualify_table_name(source, name))
    return Location(spark, _resolve_table_path(spark, source, name)).exists()


def read_table(spark: SparkSession, source: str, name: str) -> DataFrame:
    """Read the table `name` from `source`.

    `source` is either `catalog:<database>`, for a table in Spark's catalog, or a directory holding
    `<name>.parquet` or a subdirectory `<name>` with a stored table, Parquet files or a Delta table.
    """
    if source.startswith(CATALOG_PREFIX):
        return spark.table(_qualify_table_name(source, name))
    path = _resolve_table_path(spark, source, name)
    table_format = _detect_table_format(spark, path)
    return (
        Table(spark, path).read()
        if table_format == "stored"
        else spark.read.load(path, table_format)
    )


def stream_table(
    spark: SparkSession,
    source: str,
    name: str,
    trigger_config: Pace = Pace(),
    bookmarks: str | None = None,
) -> DataFrame:
    """Stream the existing and new rows of an append-only table, resolved as in `read_table`.

    A stored table is replayed from its earliest fully retained version. That version changes once
    superseded directories are removed, so a stream that will be resumed should pass a `bookmarks`
    directory in which to persist its starting version.
    """
    reader = spark.readStream.options(**trigger_config.source_options())
    if source.startswith(CATALOG_PREFIX):
        return reader.table(_qualify_table_name(source, name))
    path = _resolve_table_path(spark, source, name)
    table_format = _detect_table_format(spark, path)
    if table_format == "delta":
        return reader.load(path, table_format)
    if table_format == "stored":
        table = Table(spark, path)
        return table.stream(
            reader, _get_starting_version(table, bookmarks and f"{bookmarks}/{name}")
        )
    if Location(spark, path).is_file():
        # The file source requires a directory or a glob, so match a single file with a glob.
        path = f"{source}/{{{name}.parquet}}"
    return reader.schema(read_table(spark, source, name).schema).parquet(path)


def _get_starting_version(table: Table, bookmark_dir: str | None) -> int:
    if not bookmark_dir:
        return table.first_write()
    if not Location(table.spark, bookmark_dir).glob("[0-9]*"):
        Location(table.spark, f"{bookmark_dir}/{table.first_write()}").touch()
    return int(Location(table.spark, bookmark_dir).glob("[0-9]*")[0].rpartition("/")[2])


def _qualify_table_name(source: str, name: str) -> str:
    return f"{source.removeprefix(CATALOG_PREFIX)}.{name}"


def _resolve_table_path(spark: SparkSession, source: str, name: str) -> str:
    path = f"{source}/{name}.parquet"
    return path if Location(spark, path).exists() else f"{source}/{name}"


def _detect_table_format(spark: SparkSession, path: str) -> str:
    if path.endswith(".parquet"):
        return "parquet"
    if Location(spark, f"{path}/_delta_log").exists():
        return "delta"
    return "stored" if Table(spark, path).exists() else "parquet"
