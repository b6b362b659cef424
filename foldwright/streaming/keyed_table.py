"""A Parquet table with one row per key that supports streaming upserts."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from foldwright.functions.sql import aliased_columns
from foldwright.operators.joins import lookup_join
from foldwright.runtime import create_dataframe
from foldwright.sources.storage import Location, ScratchDir

# Number of active layers that triggers compaction into a full snapshot.
MOST_LAYERS = 16

_COMMIT_MARKER = "_COMPLETE"


class _Layer(NamedTuple):
    batch_no: int
    is_whole: bool
    uri: str


class KeyedTable:
    """A merge-on-read table in which each micro-batch writes its changes as a delta layer.

    A layer is visible only once committed, so an interrupted write leaves the table unchanged.
    Upserts are idempotent: a batch replayed after a restart is detected by its ID and skipped.
    """

    def __init__(self, folder: Location, keys: Sequence[str], schema: str):
        self.folder = folder
        self.keys = list(keys)
        self.schema = schema
        self._own_layers: dict[int, ScratchDir] = {}

    def read(self, keys_df: DataFrame | None = None) -> DataFrame:
        """Return current rows, optionally filtered by ``keys_df`` (distinct full or partial keys)."""
        spark = self.folder.spark
        layers = self._live_layers()
        if not layers:
            return create_dataframe(spark, [], self.schema)
        reader = spark.read.schema(f"{self.schema}, _batch_no bigint")
        df = reader.parquet(*(layer.uri for layer in layers))
        if keys_df is not None:
            df = lookup_join(df, keys_df, keys_df.columns)
        if len(layers) == 1:
            return df.drop("_batch_no")
        value_cols = ", ".join(
            name for name in df.columns if name not in (*self.keys, "_batch_no")
        )
        latest_df = df.groupBy(*self.keys).agg(
            *aliased_columns(_row=f"max_by(struct({value_cols}), _batch_no)")
        )
        return latest_df.select(*self.keys, "_row.*")

    def upsert(self, updates_df: DataFrame, batch_id: int) -> None:
        """Update rows with matching keys and insert rows with new keys."""
        layers = self._live_layers()
        if layers and batch_id <= layers[-1].batch_no:
            return
        df = updates_df.to(StructType.fromDDL(self.schema))
        should_compact = len(layers) >= MOST_LAYERS
        if should_compact:
            join_condition = F.expr(
                " AND ".join(f"old.{key} <=> new.{key}" for key in self.keys)
            )
            df = df.union(
                self.read().alias("old").join(df.alias("new"), join_condition, "anti")
            )
        layer_dir = ScratchDir(
            self.folder, f"{batch_id:012d}-{'whole' if should_compact else 'changes'}"
        )
        layer_df = df.select("*", *aliased_columns(_batch_no=f"{batch_id}L"))
        layer_df.hint("rebalance").write.parquet(layer_dir.location.uri)
        (layer_dir.location / _COMMIT_MARKER).claim()
        self._own_layers[batch_id] = layer_dir
        if should_compact:
            # Readers may still be using the layers just compacted, so delete only older ones.
            for layer_id in [
                layer_id
                for layer_id in self._own_layers
                if layer_id < layers[0].batch_no
            ]:
                self._own_layers.pop(layer_id).remove()

    def _live_layers(self) -> list[_Layer]:
        """Return the committed layers, starting from the latest full snapshot if there is one."""
        layers: list[_Layer] = []
        for marker in self.folder.matching(f"*/{_COMMIT_MARKER}"):
            uri = marker.uri.rpartition("/")[0]
            batch_id, layer_type, _ = uri.rpartition("/")[2].split("-")
            layer = _Layer(int(batch_id), layer_type == "whole", uri)
            layers = [layer] if layer.is_whole else [*layers, layer]
        return layers
