"""Throttle concurrent model fits to stay within executor and driver memory."""

from __future__ import annotations

import threading
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager

from pyspark import StorageLevel
from pyspark.ml import Estimator, Transformer
from pyspark.sql import DataFrame, SparkSession

from foldwright.models.heap import gc_on_heap_growth
from foldwright.settings import FOLD_COUNT

# An estimator caches a few hundred bytes per row, and scans all of them on every iteration.
CACHED_ROWS_PER_CORE = 1_500_000
# Each of an estimator's many jobs broadcasts three small values, and Spark allocates a whole block
# for each. With the default 4 MB blocks, the heap grows to its maximum even on small inputs.
BROADCAST_BLOCK_SIZE_KEY = "spark.broadcast.blockSize"
SMALL_BROADCAST_BLOCK_SIZE = "128k"
# Below this row count, re-encoding the input is cheaper than caching it.
ROWS_WORTH_CACHING = 100_000

_capacity_changed = threading.Condition()
_running_fits: list[int] = []
_active_contexts: list[SparkSession] = []
_shared_exit_stack = ExitStack()


def fit_throttled(
    estimator: Estimator, train_df: DataFrame, row_count: int
) -> Transformer:
    """Fit an estimator on ``row_count`` labelled vectors once capacity is available.

    Estimators scan their input two or three times before caching it in their own format. For those
    scans the vectors are persisted in memory only, where data cached later can evict them.
    """
    with room_to_fit(train_df.sparkSession, row_count), ExitStack() as stack:
        if row_count >= ROWS_WORTH_CACHING:
            stack.callback(train_df.persist(StorageLevel.MEMORY_ONLY).unpersist)
        return estimator.fit(train_df)


@contextmanager
def room_to_fit(spark: SparkSession, row_count: int) -> Iterator[None]:
    """Reserve cache capacity for ``row_count`` rows, blocking until it is free or no fit runs.

    Fits that evict each other's cached data would read their rows from disk on every iteration.
    Concurrency is also capped at the larger of the core count and the fold count, since additional
    fits would only hold memory while queued.
    """
    num_cores = spark.sparkContext.defaultParallelism

    def has_capacity() -> bool:
        can_cache = sum(_running_fits) + row_count <= CACHED_ROWS_PER_CORE * num_cores
        return not _running_fits or (
            can_cache and len(_running_fits) < max(num_cores, FOLD_COUNT)
        )

    with _capacity_changed:
        _capacity_changed.wait_for(has_capacity)
        _running_fits.append(row_count)
    try:
        with limit_heap_growth(spark):
            yield
    finally:
        with _capacity_changed:
            _running_fits.remove(row_count)
            _capacity_changed.notify_all()


@contextmanager
def limit_heap_growth(spark: SparkSession) -> Iterator[None]:
    """Keep the heap from growing with the number of jobs. Safe to enter from concurrent threads."""
    with _capacity_changed:
        if not _active_contexts:
            _shared_exit_stack.enter_context(_small_broadcast_blocks(spark))
            _shared_exit_stack.enter_context(gc_on_heap_growth(spark))
        _active_contexts.append(spark)
    try:
        yield
    finally:
        with _capacity_changed:
            _active_contexts.remove(spark)
            if not _active_contexts:
                _shared_exit_stack.close()


@contextmanager
def _small_broadcast_blocks(spark: SparkSession) -> Iterator[None]:
    """Temporarily reduce the broadcast block size, unless the application has configured one."""
    # Broadcasts read the context's live SparkConf, and ``getConf`` returns only a copy.
    conf = spark.sparkContext._jsc.sc().conf()
    with ExitStack() as stack:
        if not conf.contains(BROADCAST_BLOCK_SIZE_KEY):
            conf.set(BROADCAST_BLOCK_SIZE_KEY, SMALL_BROADCAST_BLOCK_SIZE)
            stack.callback(conf.remove, BROADCAST_BLOCK_SIZE_KEY)
        yield
