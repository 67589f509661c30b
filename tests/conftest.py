import os
from pathlib import Path

import pyarrow as pa
import pytest

from recordflow.cli import discover_queries
from recordflow.session import build_session
from recordflow.sources.store import Warehouse
from tests.odd_tables import build_edge_case_tables, write_tables
from tests.support import assert_same_rows

# On tiny tables, the JVM's optimising compiler, default garbage collector and large young generation
# cost more than they save.
FAST_STARTUP_JVM_OPTIONS = (
    "-XX:+IgnoreUnrecognizedVMOptions -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m "
    "-XX:+UseParallelGC -XX:+UseTransparentHugePages -Xmn512m"
)


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": FAST_STARTUP_JVM_OPTIONS,
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            # Results must not depend on the session time zone, so use one with an unusual UTC offset.
            "spark.sql.session.timeZone": "America/St_Johns",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.01 and sf0.1.",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def odd_tables(spark):
    return build_edge_case_tables(seed=1)


@pytest.fixture(scope="session")
def odd_dir(odd_tables, tmp_path_factory):
    return write_tables(odd_tables, tmp_path_factory.mktemp("odd"))


@pytest.fixture(params=["odd_dir", "sample_dir"])
def data_dir(request):
    """Parametrize a test over the generated edge-case tables and the sample tables."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def settings(spark):
    """Yield a function that overrides Spark session config for the duration of one test."""
    original_conf = {}

    def set_conf(overrides):
        for name, value in overrides.items():
            original_conf.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield set_conf
    for name, value in original_conf.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def given(spark, odd_tables, tmp_path):
    """Return a function that writes input tables and returns a helper to assert query results on them."""

    def write_inputs(**rows_by_table):
        input_tables = {}
        for name, table in odd_tables.items():
            rows = [
                {"record_id": n, **row}
                for n, row in enumerate(rows_by_table.get(name, []))
            ]
            input_tables[name] = pa.Table.from_pylist(rows, table.schema)
        input_dir = write_tables(input_tables, tmp_path)

        def assert_query_returns(query, *expected_rows, **options):
            result_df = discover_queries()[query](spark, input_dir, **options)
            assert_same_rows(
                result_df,
                [
                    dict(zip(result_df.columns, row, strict=True))
                    for row in expected_rows
                ],
            )

        return assert_query_returns

    return write_inputs
