"""Distributed recursive file listing that never collects file names to the driver."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordflow.operators.enrich import map_partitions
from recordflow.operators.unions import union_all
from recordflow.scratch import materialize_to_parquet
from recordflow.session import get_target_parallelism
from recordflow.sources.deliveries import file_id_from_path
from recordflow.sources.filesystem import Location, is_task_accessible, list_folder

_LISTING_SCHEMA = pa.schema({"file_path": pa.string(), "size": pa.int64()})


def list_files(spark: SparkSession, root_dir: str, scratch_dir: str) -> DataFrame:
    """List the `file_id`, `file_path` and `size` of every file under `root_dir`.

    The tree is traversed breadth-first; each level is listed in parallel and materialized under
    `scratch_dir`. Each directory is listed by one task, so spread large file counts across
    subdirectories, e.g. by day. As in Spark's readers, names starting with `_` or `.` are skipped,
    so in-progress uploads can use them.
    """
    root = Location(spark, root_dir)
    if not root.exists():
        raise FileNotFoundError(f"{root_dir} does not exist.")
    if not is_task_accessible(root.uri):
        raise ValueError(
            f"Tasks can't open {root_dir}. Mount it, or read it as a stream."
        )
    size = F.lit(root.size() if root.is_file() else None).cast("bigint").alias("size")
    levels = [
        spark.range(1, numPartitions=1).select(F.lit(root.uri).alias("file_path"), size)
    ]
    dirs_df = levels[0].filter("size IS NULL")
    while True:
        levels.append(
            materialize_to_parquet(
                map_partitions(dirs_df, _list_folder_entries, _LISTING_SCHEMA),
                scratch_dir,
            )
        )
        dirs_df = levels[-1].filter("size IS NULL")
        if not (dir_count := dirs_df.count()):
            return (
                union_all(levels).dropna().select(file_id_from_path("file_path"), "*")
            )
        dirs_df = dirs_df.repartition(min(dir_count, get_target_parallelism(spark)))


def _list_folder_entries(folders: Iterator[dict]) -> Iterator[dict]:
    for folder in folders:
        for name, size in list_folder(folder["file_path"]):
            if not name.startswith(("_", ".")) and not name.endswith("._COPYING_"):
                yield {"file_path": f"{folder['file_path']}/{name}", "size": size}
