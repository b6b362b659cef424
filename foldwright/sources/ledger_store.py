"""The append-only experiment ledger, stored as a directory of immutable Parquet files."""

from __future__ import annotations

import threading
from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldwright.errors import InvalidDataError
from foldwright.operators.ledger import validate_incoming_entries, column_or_null
from foldwright.runtime import Record, create_dataframe, materialize
from foldwright.settings import FOLD_COUNT
from foldwright.sources.schemas import ledger_schema
from foldwright.sources.storage import Location

# Extra columns for directly recorded attempts. ``after_arrival_no`` orders them relative to
# worker-reported entries, which have no entry number.
_INTERNAL_COLUMNS = "round_limit int, reached_limit boolean, after_arrival_no bigint"

# One lock per ledger serializes threads. Separate applications must not append concurrently.
_LOCKS: dict[str, threading.Lock] = {}


class LedgerStore:
    """Parquet ledger store. Appends include all existing columns so schema merging keeps their order."""

    def __init__(self, folder: Location, fold_count: int = FOLD_COUNT):
        self.folder = folder
        self.schema = f"{ledger_schema(fold_count)}, {_INTERNAL_COLUMNS}"
        self._appending = _LOCKS.setdefault(folder.uri, threading.Lock())

    def read(self) -> DataFrame:
        """Return all attempts, or an empty DataFrame if the ledger does not exist."""
        spark = self.folder.spark
        if not self.folder.matching("*.parquet"):
            return create_dataframe(spark, [], self.schema)
        return spark.read.option("mergeSchema", True).parquet(self.folder.uri)

    def knows(self, experiment_id: str) -> bool:
        """Return whether the ledger contains an attempt with this experiment id."""
        return not self.read().filter(F.col("experiment_id") == experiment_id).isEmpty()

    def start_from(self, ledger_df: DataFrame) -> None:
        """Initialize this ledger with a copy of another. Fails if it already exists."""
        ledger_df.write.parquet(self.folder.uri, mode="errorifexists")

    def record(self, attempts: Sequence[Record]) -> None:
        """Append attempts with entry numbers and the current time. Raise on an existing experiment id."""
        with self._appending:
            ledger_df = self.read()
            is_new = ~F.col("experiment_id").isin(
                [entry["experiment_id"] for entry in attempts]
            )
            last_entry_no, last_arrival_no, all_new = ledger_df.agg(
                F.max("entry_no"),
                F.max(F.expr(column_or_null(ledger_df, "arrival_no"))),
                F.bool_and(is_new),
            ).first()
            if all_new is False:
                raise InvalidDataError(
                    "the ledger already has an attempt under that experiment id"
                )
            metadata = {
                "logged_at": datetime.now(UTC),
                "after_arrival_no": last_arrival_no,
            }
            entries = [
                {**attempt, "entry_no": entry_no, **metadata}
                for entry_no, attempt in enumerate(
                    attempts, start=(last_entry_no or 0) + 1
                )
            ]
            self._append(
                create_dataframe(self.folder.spark, entries, self.schema).coalesce(1),
                ledger_df,
            )

    def append_arrivals(self, incoming_df: DataFrame) -> DataFrame:
        """Append valid worker-reported attempts and return the rejected rows with their reasons."""
        with self._appending:
            ledger_df = self.read()
            validated_df = materialize(
                validate_incoming_entries(incoming_df, ledger_df)
            )
            accepted_df = validated_df.filter("refusal IS NULL").drop("refusal")
            has_new_columns = not set(accepted_df.columns) <= set(ledger_df.columns)
            if has_new_columns or not accepted_df.isEmpty():
                self._append(accepted_df, ledger_df)
        return validated_df.filter("refusal IS NOT NULL")

    def _append(self, entries_df: DataFrame, ledger_df: DataFrame) -> None:
        aligned_df = ledger_df.limit(0).unionByName(
            entries_df, allowMissingColumns=True
        )
        aligned_df.write.parquet(self.folder.uri, mode="append")
