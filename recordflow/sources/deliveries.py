"""Load raw files as rows of `file_id`, `file_path` and `body`, from a folder or an archive table.

A file's ID is the last number in its name, as in `registry-2024-07-01-17.json`, unless it is in a
partition directory such as `file_id=17`. Feeds use the ID as a tiebreaker, so that results do not
depend on the order in which files are listed.

Files are bin-packed into tasks by size, according to `spark.sql.files.maxPartitionBytes` and
`spark.sql.files.openCostInBytes`.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from recordflow.session import get_target_parallelism
from recordflow.sources.filesystem import write_file
from recordflow.sources.tables import Pace

# With Spark's default file open cost, each task would combine only a few dozen small files into its
# output file. A stream reads this setting for every micro-batch, so it must stay set while running.
SMALL_FILE_SETTINGS = {"spark.sql.files.openCostInBytes": "1m"}

_FILE_ID_DIR_PATTERN = r"/file_id=(-?\d+)/[^/]*\z"
_LAST_NUMBER_PATTERN = r"((?:\A-)?\d+)\D*?(?:\.[A-Za-z]\w*)*\z"
_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
_LISTING_PARALLELISM_SETTING = (
    "spark.sql.sources.parallelPartitionDiscovery.parallelism"
)


def read_raw_files(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively read every file under `folder` as raw bytes."""
    return _load_binary_files(spark, spark.read, folder)


def stream_raw_files(
    spark: SparkSession, folder: str, trigger_config: Pace = Pace()
) -> DataFrame:
    """Stream files as they arrive in `folder`. Files deleted after being listed are skipped."""
    reader = spark.readStream.options(
        ignoreMissingFiles=True, **trigger_config.source_options()
    )
    return _load_binary_files(spark, reader, folder)


def file_id_from_path(path_column: str) -> Column:
    """Extract the `file_id` from the file path in `path_column`."""
    return F.coalesce(
        F.regexp_extract(path_column, _FILE_ID_DIR_PATTERN, 1).try_cast("bigint"),
        F.regexp_extract(
            F.substring_index(path_column, "/", -1), _LAST_NUMBER_PATTERN, 1
        ).try_cast("bigint"),
    ).alias("file_id")


def restore_raw_files(archive: DataFrame, folder: str, extension: str) -> None:
    """Write each archived file back to `folder` so that a feed can replay it.

    Spark's writer supports any file system but needs one directory per file. On a mounted file
    system the tasks write the files directly, which is several times faster.
    """
    files = archive.select("file_id", "body")
    if not folder.startswith("file:"):
        files.write.mode("append").partitionBy("file_id").text(folder)
        return

    def write_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file_id, body in zip(batch["file_id"], batch["body"]):
                write_file(f"{folder}/{file_id.as_py()}.{extension}", body.as_buffer())
            yield batch.select(["file_id"])

    files.mapInArrow(write_batches, "file_id bigint").write.format("noop").mode(
        "append"
    ).save()


def _load_binary_files(
    spark: SparkSession, reader: DataFrameReader | DataStreamReader, folder: str
) -> DataFrame:
    # Limit listing parallelism; by default, Spark would launch one listing task per file.
    if spark.conf.get(_LISTING_PARALLELISM_SETTING, None) is None:
        spark.conf.set(_LISTING_PARALLELISM_SETTING, get_target_parallelism(spark))
    files = reader.schema(_BINARY_FILE_SCHEMA).load(
        folder, format="binaryFile", recursiveFileLookup=True
    )
    return files.select(file_id_from_path("path"), "path", "content").toDF(
        "file_id", "file_path", "body"
    )
