"""Base classes for streaming jobs that store their output and checkpoint in one directory."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Sequence
from typing import Any, ClassVar

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from foldwright.runtime import materialize, session_settings
from foldwright.sources.storage import Location
from foldwright.streaming.keyed_table import KeyedTable

# State grows with key cardinality, so store it in RocksDB rather than on the executor heap.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class StreamJob(ABC):
    """A streaming job that resumes from its checkpoint when restarted in the same directory."""

    def __init__(self, folder: Location):
        self.folder = folder

    def start(self, stream_df: DataFrame, **trigger: Any) -> StreamingQuery:
        """Start the query. It runs until stopped unless Spark ``trigger`` options say otherwise."""
        writer = self._writer(stream_df).option(
            "checkpointLocation", (self.folder / "progress").uri
        )
        with session_settings(stream_df.sparkSession, STATE_SETTINGS):
            return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        """Process all available data, then stop and return the output."""
        self.start(stream_df, availableNow=True).awaitTermination()
        return self.read()

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the output as of the last committed micro-batch."""

    @abstractmethod
    def _writer(self, stream_df: DataFrame) -> DataStreamWriter: ...


class Monitor(StreamJob):
    """A job that maintains aggregates in Spark's state store and upserts the updated rows."""

    keys: ClassVar[Sequence[str]]
    schema: ClassVar[str]

    def __init__(self, folder: Location):
        super().__init__(folder)
        self.table = KeyedTable(folder / "table", self.keys, self.schema)

    def read(self) -> DataFrame:
        return self.table.read()

    @abstractmethod
    def totals(self, stream_df: DataFrame) -> DataFrame:
        """Build the streaming aggregation."""

    def publish(self, updates_df: DataFrame, batch_id: int) -> None:
        """Upsert a micro-batch's updated aggregates into the output table."""
        self.table.upsert(updates_df, batch_id)

    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        # Materialize each batch so state is updated exactly once, even across multiple actions.
        writer = self.totals(stream_df).writeStream.outputMode("update")
        return writer.foreachBatch(
            lambda df, batch_id: self.publish(materialize(df), batch_id)
        )
