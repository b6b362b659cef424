"""SparkSession setup and helpers for checkpointing, partitioning and concurrent jobs."""

from __future__ import annotations

import atexit
import math
import shutil
import tempfile
import threading
import uuid
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any, TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Item = TypeVar("Item")
Result = TypeVar("Result")
Record = dict[str, Any]

CHECKPOINT_SETTING = "spark.checkpoint.dir"
PARTITIONS_SETTING = "spark.sql.shuffle.partitions"
# A task can sort or group this many narrow rows in a few hundred megabytes of memory.
SHUFFLED_ROWS_PER_TASK = 750_000

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.codegen.cache.maxEntries": "2000",
    # The JVM does not JIT-compile larger methods, which codegen would emit for wide tables.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_settings_lock = threading.Lock()
_active_overrides: Counter[tuple] = Counter()
_previous_settings: dict[tuple, dict[str, str | None]] = {}


def build_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Build a SparkSession with the recommended settings. The library works with any session."""
    builder = SparkSession.builder.appName("foldwright")
    if master:
        builder = builder.master(master)
    spark = builder.config(map={**SESSION_DEFAULTS, **(conf or {})}).getOrCreate()
    if _is_local(spark) and spark.conf.get(PARTITIONS_SETTING, None) is None:
        spark.conf.set(PARTITIONS_SETTING, spark.sparkContext.defaultParallelism)
    return spark


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override session settings within a ``with`` block.

    Blocks in different threads may overlap. The last one to exit restores the previous values.
    """
    key = spark, *settings
    with _settings_lock:
        if not _active_overrides[key]:
            _previous_settings[key] = {
                name: spark.conf.get(name, None) for name in settings
            }
            for name, value in settings.items():
                spark.conf.set(name, value)
        _active_overrides[key] += 1
    try:
        yield
    finally:
        with _settings_lock:
            _active_overrides[key] -= 1
            if not _active_overrides[key]:
                del _active_overrides[key]
                _restore_settings(spark, _previous_settings.pop(key))


def get_shared_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors. Must be set except in local mode.

    Local sessions fall back to a temporary directory that is removed on process exit.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not shared_dir:
        if not _is_local(spark):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="foldwright-")
        atexit.register(shutil.rmtree, shared_dir, ignore_errors=True)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(shared_dir)
    return shared_dir


def new_shared_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_dir(spark).rstrip('/')}/foldwright/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to the shared directory so it survives executor loss."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


def get_parallelism(spark: SparkSession) -> int:
    """Return the larger of the shuffle partition count and the default parallelism."""
    shuffle_partitions = int(spark.conf.get(PARTITIONS_SETTING))
    return max(shuffle_partitions, spark.sparkContext.defaultParallelism)


def estimate_num_partitions(row_count: int) -> int:
    """Estimate the partitions needed to sort or group ``row_count`` rows in bounded memory."""
    return math.ceil(row_count / SHUFFLED_ROWS_PER_TASK)


def repartition_by_keys(df: DataFrame, min_partitions: int, *keys: str) -> DataFrame:
    """Repartition by key into at least ``min_partitions``, even if the session default is lower.

    AQE may coalesce small partitions only when a single partition would be enough.
    """
    if min_partitions <= 1:
        return df.repartition(*keys)
    return df.repartition(max(min_partitions, get_parallelism(df.sparkSession)), *keys)


def coalesce_to_parallelism(df: DataFrame) -> DataFrame:
    """Coalesce input partitions down to the session's parallelism without a shuffle.

    Each partition sends a full sketch to the task that merges them. Coalescing makes the
    number of sketches scale with cluster size rather than data size.
    """
    return df.coalesce(get_parallelism(df.sparkSession))


def map_concurrently(
    spark: SparkSession,
    func: Callable[[Item], Result],
    items: Iterable[Item],
    threads: int = 8,
) -> list[Result]:
    """Apply ``func`` to each item, running their Spark jobs concurrently. Results keep input order.

    After a failure, pending items are skipped and the error is raised once running items finish.
    """
    failed = threading.Event()

    def run_unless_failed(item: Item) -> Result | None:
        try:
            return None if failed.is_set() else func(item)
        except BaseException:
            failed.set()
            raise

    with ThreadPoolExecutor(threads) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(run_unless_failed), item)
            for item in items
        ]
    return [future.result() for future in futures]


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent steps concurrently and return their results in order."""
    return map_concurrently(spark, lambda step: step(), steps, len(steps))


def create_dataframe(
    spark: SparkSession, records: Iterable[Mapping[str, Any]], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from a small collection of records. Missing fields become null."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    return spark.createDataFrame(
        pa.Table.from_pylist(list(records), to_arrow_schema(schema)), schema
    )


def collect_records(summary_df: DataFrame) -> list[Record]:
    """Collect rows to the driver as dicts. The row count must be bounded by the schema or a limit."""
    return [row.asDict(recursive=True) for row in summary_df.collect()]


def _restore_settings(spark: SparkSession, settings: Mapping[str, str | None]) -> None:
    for name, value in settings.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"
