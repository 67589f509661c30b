"""Store intermediate results on shared storage so that they survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from recordflow.sources.filesystem import Location

CHECKPOINT_SETTING = "spark.checkpoint.dir"
# The data is mostly text, which Zstandard compresses far better than Parquet's default codec.
COMPRESSION = "zstd"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a local session may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise ValueError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share."
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="recordflow-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def create_session_dir(spark: SparkSession, purpose: str) -> str:
    """Create a shared directory that is deleted when the application exits."""
    scratch_dir = _create_scratch_dir(spark, purpose)
    scratch_dir.filesystem.deleteOnExit(scratch_dir.path)
    return scratch_dir.uri


@contextmanager
def temporary_folder(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Create a shared directory that is deleted when the `with` block exits."""
    scratch_dir = _create_scratch_dir(spark, purpose)
    try:
        yield scratch_dir.uri
    finally:
        scratch_dir.filesystem.delete(scratch_dir.path, True)


def checkpointed(rows: DataFrame) -> DataFrame:
    """Checkpoint `rows` to compute them once for reuse and truncate their lineage."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def materialize_to_parquet(rows: DataFrame, folder: str | None = None) -> DataFrame:
    """Write `rows` as Parquet under `folder` or a new session directory, and read them back.

    The write costs more than `checkpointed`, but it enables column pruning and gives the planner
    accurate size statistics, so the result is broadcast exactly when it is small enough.
    """
    spark = rows.sparkSession
    path = f"{folder or create_session_dir(spark, 'rows')}/{uuid.uuid4().hex}"
    rows.write.parquet(path, compression=COMPRESSION)
    return spark.read.schema(rows.schema).parquet(path)


def _create_scratch_dir(spark: SparkSession, purpose: str) -> Location:
    scratch_dir = Location(
        spark, f"{get_checkpoint_dir(spark)}/{purpose}-{uuid.uuid4().hex}"
    )
    scratch_dir.filesystem.mkdirs(scratch_dir.path)
    return scratch_dir
