import subprocess
import sys
import threading
from pathlib import Path

import pytest

from foldwright.models.capacity import room_to_fit

pytestmark = pytest.mark.alone

# Runs in a separate session because the shared session's heap is too large and noisy to measure.
GC_DURING_FIT_SCRIPT = """
import time
from foldwright.models.capacity import room_to_fit
from foldwright.runtime import build_session

settings = {"spark.driver.memory": "750m", "spark.driver.extraJavaOptions": "-XX:+UseG1GC"}
spark = build_session("local[1]", settings)
runtime = spark._jvm.java.lang.Runtime.getRuntime()
garbage = spark._jvm.java.lang.StringBuilder(400 << 20)
print(runtime.totalMemory() >> 20)
garbage.trimToSize()
with room_to_fit(spark, 1000):
    deadline = time.monotonic() + 10
    while runtime.totalMemory() > 375 << 20 and time.monotonic() < deadline:
        time.sleep(0.2)
    print(runtime.totalMemory() >> 20)
"""


def test_garbage_collection_shrinks_heap_during_fit():
    command = [sys.executable, "-c", GC_DURING_FIT_SCRIPT]
    repo_root = Path(__file__).parents[1]
    before_mb, during_mb = map(
        int, subprocess.check_output(command, cwd=repo_root, timeout=180).split()
    )
    assert during_mb <= 375 < before_mb


def test_heap_monitor_stops_after_failed_fit(spark):
    def get_monitor_threads():
        return [
            thread
            for thread in threading.enumerate()
            if thread.name == "foldwright-memory"
        ]

    with pytest.raises(ValueError), room_to_fit(spark, 1000):
        assert get_monitor_threads()
        raise ValueError
    assert not get_monitor_threads()
