import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from typing import NamedTuple

import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, Row

from foldwright.operators.joins import BROADCAST_SETTING
from foldwright.queries import get_query_catalogue
from foldwright.queries.modelling import ROUND_LIMIT_SETTING
from foldwright.runtime import build_session
from foldwright.settings import Settings
from foldwright.sources.storage import Location
from foldwright.sources.workspace import Workspace
from tests.awkward_tables import write_edge_case_tables

pytest.register_assert_rewrite("tests.support")

# The built-in queries must meet their accuracy targets with even fewer trees than the default.
ROUND_LIMIT = 10


class QueryRun(NamedTuple):
    """The input directory, result DataFrame and collected rows of a built-in query."""

    folder: str
    result: DataFrame
    table: pa.Table

    @property
    def rows(self) -> list[Row]:
        return [Row(**row) for row in self.table.to_pylist()]


def pytest_collection_modifyitems(items):
    """Schedule tests that await a background query late, and tests that need isolation last."""
    for marker in ("runs", "alone"):
        items.sort(key=lambda item: item.get_closest_marker(marker) is not None)


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.artifact.isolation.enabled": "false",
            ROUND_LIMIT_SETTING: str(ROUND_LIMIT),
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_dir() -> Path:
    """Return the directory containing the sample tables for each scale factor."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward(tmp_path_factory) -> str:
    """Return a directory of small tables covering the edge cases the queries must handle."""
    output_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(output_dir)
    return str(output_dir)


@pytest.fixture(scope="session", autouse=True)
def background_runs(request, spark, data_dir, awkward):
    """Run the selected tests' queries concurrently, since a single query leaves cores idle."""
    session = spark.newSession()
    queries = get_query_catalogue()

    def run_query(name: str, dataset: str) -> QueryRun:
        input_dir = awkward if dataset == "awkward" else str(data_dir / dataset)
        result_df = queries[name](session, input_dir)
        return QueryRun(input_dir, result_df, result_df.toArrow())

    marks = [
        mark for item in request.session.items for mark in item.iter_markers("runs")
    ]
    pool = ThreadPoolExecutor(3)
    yield {mark.args: pool.submit(run_query, *mark.args) for mark in marks}
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def run(request, background_runs) -> QueryRun:
    """Return the query run named by the test's ``runs`` marker, re-raising any error from it."""
    return background_runs[request.node.get_closest_marker("runs").args].result()


@pytest.fixture
def executed_plans(spark, monkeypatch) -> list[str]:
    """Capture the physical plan of each checkpoint, collect and write in the test's session."""
    plans, dataframe_cls = [], type(spark.range(0))

    def capture_plan(action):
        def wrapper(df, *args):
            if df.sparkSession is spark:
                plans.append(df._jdf.queryExecution().executedPlan().toString())
            return action(df, *args)

        return wrapper

    monkeypatch.setattr(
        dataframe_cls, "checkpoint", capture_plan(dataframe_cls.checkpoint)
    )
    monkeypatch.setattr(dataframe_cls, "collect", capture_plan(dataframe_cls.collect))
    monkeypatch.setattr(
        dataframe_cls, "write", property(capture_plan(dataframe_cls.write.fget))
    )
    return plans


@pytest.fixture
def no_broadcast(spark):
    """Disable broadcast joins to simulate tables that are too large to broadcast."""
    settings = {BROADCAST_SETTING: "0", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name in settings:
        spark.conf.unset(name)


@pytest.fixture
def many_partitions(spark):
    """Disable AQE partition coalescing so that small tables exercise partition offsets."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


@pytest.fixture
def small_tasks(monkeypatch):
    """Limit tasks to 1,000 rows so that small tables are partitioned like large ones."""
    monkeypatch.setattr("foldwright.runtime.SHUFFLED_ROWS_PER_TASK", 1000)


@pytest.fixture
def folder(spark, tmp_path) -> Location:
    return Location(spark, str(tmp_path))


@pytest.fixture
def workspace(spark, tmp_path) -> Workspace:
    return Workspace(spark, str(tmp_path / "workspace"), Settings().with_round_limit(2))
