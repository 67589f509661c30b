"""Create a Spark session and share it between jobs."""

from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import SparkConf, SparkContext, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

T = TypeVar("T")
R = TypeVar("R")

DEFAULT_SETTINGS = {
    "spark.app.name": "recordflow",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    # Lets streaming and iterative jobs reuse generated code and Python workers from earlier steps.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
}


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Start a session. `settings` override spark-submit options, which override the defaults."""
    overrides = list((settings or {}).items())
    # SparkConf only picks up spark-submit options once the JVM is attached.
    SparkContext._ensure_initialized(conf=SparkConf().setAll(overrides))
    conf = SparkConf().setAll(overrides)
    for name, value in DEFAULT_SETTINGS.items():
        conf.setIfMissing(name, value)
    return SparkSession.builder.config(conf=conf).getOrCreate()


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply any `settings` that are unset. A streaming query copies them at startup."""
    unset_names = [name for name in settings if spark.conf.get(name, None) is None]
    for name in unset_names:
        spark.conf.set(name, settings[name])
    try:
        yield
    finally:
        for name in unset_names:
            spark.conf.unset(name)


def get_target_parallelism(spark: SparkSession) -> int:
    """Return a task count that saturates the cluster, even before most executors have started."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(spark.sparkContext.defaultParallelism, shuffle_partitions)


def spread(df: DataFrame) -> DataFrame:
    """Ensure at least one partition per core, for expensive work on a table with few files."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(num_cores) if df.rdd.getNumPartitions() < num_cores else df


def run_concurrently(
    spark: SparkSession, job: Callable[[T], R], inputs: Sequence[T]
) -> list[R]:
    """Run `job` with one thread per input, so that straggler tasks do not leave the cluster idle."""
    with ThreadPoolExecutor(len(inputs)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in inputs
        ]
        return [future.result() for future in futures]
