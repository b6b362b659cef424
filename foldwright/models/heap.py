"""Reclaim driver JVM heap during a long series of small jobs.

An estimator retains little memory on the driver, but each of its jobs creates garbage. When garbage
collections are slow, the JVM expands the heap, and routine collections never shrink it. Without a
full GC, the memory footprint of the process therefore grows with the duration of a fit.
"""

from __future__ import annotations

import threading
import time
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Trigger a GC only when the heap exceeds this fraction of its maximum size.
HEAP_THRESHOLD_FRACTION = 0.5
# The heap left after a GC is still needed, so wait for it to grow by this factor before the next.
HEAP_REGROWTH_FACTOR = 1.25
POLL_INTERVAL_SECONDS = 0.5
# Explicit GCs are spaced to take at most this fraction of wall-clock time.
MAX_GC_TIME_FRACTION = 0.1


@contextmanager
def gc_on_heap_growth(spark: SparkSession) -> Iterator[None]:
    """Trigger a full GC whenever the heap exceeds a threshold while this context is active.

    ``spark.cleaner.periodicGC.interval`` runs GCs on a timer, but cannot be changed at runtime.
    """
    runtime = spark.sparkContext._jvm.java.lang.Runtime.getRuntime()
    stop_event = threading.Event()

    def monitor_heap() -> None:
        threshold = min_threshold = HEAP_THRESHOLD_FRACTION * runtime.maxMemory()
        wait_seconds = POLL_INTERVAL_SECONDS
        while not stop_event.wait(wait_seconds):
            wait_seconds = POLL_INTERVAL_SECONDS
            if runtime.totalMemory() > threshold:
                start_time = time.monotonic()
                runtime.gc()
                wait_seconds = max(
                    wait_seconds, (time.monotonic() - start_time) / MAX_GC_TIME_FRACTION
                )
                threshold = max(
                    min_threshold, HEAP_REGROWTH_FACTOR * runtime.totalMemory()
                )

    thread = threading.Thread(
        target=monitor_heap, name="foldwright-memory", daemon=True
    )
    thread.start()
    try:
        yield
    finally:
        stop_event.set()
        thread.join()
