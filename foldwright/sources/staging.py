"""Intermediate tables persisted to the shared directory so they survive executor loss."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from foldwright.runtime import materialize, session_settings, get_shared_dir
from foldwright.sources.storage import Location, ScratchDir

_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


class Staging:
    """Context manager that stages an operator's intermediate tables as Parquet until exit.

    Each step's shuffle files are cleaned up as soon as its table is written, so peak disk usage
    is that of the operator's largest step rather than the sum of all steps.
    """

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._folders: dict[DataFrame, ScratchDir] = {}

    def store(self, df: DataFrame) -> DataFrame:
        """Write a DataFrame to a scratch directory and read it back."""
        scratch_dir = ScratchDir(
            Location(self._spark, get_shared_dir(self._spark)), "step"
        )
        self._folders[df] = scratch_dir
        with session_settings(self._spark, _SHUFFLE_CLEANUP_SETTINGS):
            df.write.parquet(scratch_dir.location.uri, compression="zstd")
        staged_df = self._spark.read.schema(df.schema).parquet(scratch_dir.location.uri)
        self._folders[staged_df] = self._folders.pop(df)
        return staged_df

    def release(self, *dfs: DataFrame) -> None:
        """Delete staged tables that are no longer needed downstream."""
        for df in dfs:
            self._folders.pop(df).remove()

    def result(self, df: DataFrame) -> DataFrame:
        """Checkpoint a DataFrame so it remains usable after the staged tables are deleted."""
        with session_settings(self._spark, _SHUFFLE_CLEANUP_SETTINGS):
            return materialize(df.select("*"))

    def __enter__(self) -> Staging:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self.release(*self._folders)
