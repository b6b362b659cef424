"""Streaming inference with a saved model."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from foldwright.models.validation import load_model
from foldwright.runtime import create_dataframe
from foldwright.sources.storage import Location, ScratchDir
from foldwright.streaming.base import StreamJob


class Scorer(StreamJob):
    """Appends ``id`` and ``prediction`` for every row exactly once.

    Micro-batches reuse the batch scoring code, which can join lookup tables of any size. Each is
    staged, then moved to its own partition. A replayed batch is skipped if its partition exists.
    """

    def __init__(self, folder: Location, model_location: Location):
        super().__init__(folder)
        self.model = load_model(model_location)
        self.output = folder / "predictions"

    def read(self) -> DataFrame:
        spark = self.folder.spark
        if not self.output.exists():
            return create_dataframe(spark, [], "id bigint, prediction double")
        return spark.read.parquet(self.output.uri).drop("batch")

    def append(self, batch_df: DataFrame, batch_id: int) -> None:
        """Score and write a micro-batch unless its output partition already exists."""
        partition_dir = self.output / f"batch={batch_id}"
        if not partition_dir.exists():
            with ScratchDir(self.folder, "staging") as staging_dir:
                self.model.score(batch_df).select("id", "prediction").write.parquet(
                    staging_dir.uri
                )
                staging_dir.move_to(partition_dir)

    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        return stream_df.writeStream.foreachBatch(self.append)
