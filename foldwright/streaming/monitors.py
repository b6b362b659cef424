"""Streaming monitors for the experiment ledger, prediction ingestion and out-of-fold AUC.

None uses a watermark, so late rows are always counted and late duplicates are always detected.
"""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame

from foldwright.functions.sql import aliased_columns
from foldwright.functions.values import is_probability, nan_to_null
from foldwright.operators.auc import auc_bounds, class_counts
from foldwright.operators.predictions import usable
from foldwright.runtime import materialize
from foldwright.sources.storage import Location
from foldwright.status import COMPLETE
from foldwright.streaming.base import Monitor
from foldwright.streaming.keyed_table import KeyedTable

AUC_LEVELS = 1024


class LedgerMonitor(Monitor):
    """Tracks attempts, failures and the latest completed run per model and feature version."""

    keys = ("model", "feature_version")
    schema = """model string, feature_version string, attempt_count bigint, failure_count bigint,
        experiment_id string, logged_at timestamp, full_oof_auc double"""

    def totals(self, stream_df: DataFrame) -> DataFrame:
        is_complete = f"status <=> '{COMPLETE}'"
        run_expr = f"struct(logged_at, arrival_no, experiment_id, {nan_to_null('full_oof_auc')} AS auc)"
        return (
            stream_df.select(
                *self.keys,
                "arrival_no",
                *aliased_columns(run=f"if({is_complete}, {run_expr}, NULL)"),
            )
            .dropDuplicates(["arrival_no"])
            .groupBy(*self.keys)
            .agg(
                *aliased_columns(
                    attempt_count="count(*)", runs="count(run)", latest="max(run)"
                )
            )
            .selectExpr(
                *self.keys,
                "attempt_count",
                "attempt_count - runs AS failure_count",
                "latest.experiment_id",
                "latest.logged_at",
                "latest.auc AS full_oof_auc",
            )
        )


class IntakeMonitor(Monitor):
    """Tracks each prediction file's row counts and whether it covers the template IDs exactly."""

    keys = ("file_name",)
    schema = """file_name string, row_count bigint, invalid_count bigint, covered_ids bigint,
        repeated_rows bigint, ready boolean"""

    def __init__(self, folder: Location, template: DataFrame):
        super().__init__(folder)
        self.template = template.select("id")
        self.expected_count = template.count()
        id_type = template.schema["id"].dataType.simpleString()
        self.repeats = KeyedTable(
            folder / "repeats",
            ["file_name", "id"],
            f"file_name string, id {id_type}, size bigint",
        )

    def totals(self, stream_df: DataFrame) -> DataFrame:
        """Count valid predictions per file and ID, with each file's total rows under a null ID.

        Duplicates are aggregated before the shuffle. An ID is new if all its rows are in one batch.
        """
        is_valid = f"id IS NOT NULL AND {is_probability('prediction')}"
        id_expr = f"explode(if({is_valid}, array(NULL, id), array(NULL)))"
        return (
            stream_df.select(
                "file_name",
                *aliased_columns(id=id_expr, batch_time="current_timestamp()"),
            )
            .groupBy("file_name", "id")
            .agg(
                *aliased_columns(
                    size="count(*)", is_new="min(batch_time) = max(batch_time)"
                )
            )
        )

    def publish(self, updates_df: DataFrame, batch_id: int) -> None:
        file_counts_df = updates_df.filter("id IS NULL").select(
            "file_name", *aliased_columns(arrived="size")
        )
        valid_df = materialize(updates_df.join(self.template, "id", "left_semi"))
        self.repeats.upsert(valid_df.filter("size > 1"), batch_id)
        updated_files_df = file_counts_df.select("file_name")
        count_dfs = (
            file_counts_df,
            self.table.read(updated_files_df).select(
                "file_name", *aliased_columns(covered="covered_ids")
            ),
            valid_df.filter("is_new").select(
                "file_name", *aliased_columns(covered="1L")
            ),
            self.repeats.read(updated_files_df).select(
                "file_name", *aliased_columns(repeated="size - 1")
            ),
        )
        sum_exprs = {
            name: f"coalesce(sum({name}), 0)"
            for name in ("arrived", "covered", "repeated")
        }
        totals_df = (
            reduce(partial(DataFrame.unionByName, allowMissingColumns=True), count_dfs)
            .groupBy("file_name")
            .agg(*aliased_columns(**sum_exprs))
            .selectExpr(
                "file_name",
                "arrived AS row_count",
                "arrived - covered - repeated AS invalid_count",
                "covered AS covered_ids",
                "repeated AS repeated_rows",
                f"covered = {self.expected_count} AND arrived = covered AS ready",
            )
        )
        self.table.upsert(totals_df, batch_id)


class AucMonitor(Monitor):
    """Tracks AUC bounds per experiment using class counts in 1,025 prediction bins."""

    keys = ("experiment_id",)
    schema = """experiment_id string, positive_count bigint, negative_count bigint,
        auc_low double, auc double, auc_high double"""

    def __init__(self, folder: Location):
        super().__init__(folder)
        self.levels = KeyedTable(
            folder / "levels",
            ["experiment_id", "level"],
            "experiment_id string, level int, positive_count bigint, negative_count bigint",
        )

    def totals(self, stream_df: DataFrame) -> DataFrame:
        binned_df = usable(stream_df).select(
            "*", *aliased_columns(level=f"int(prediction * {AUC_LEVELS})")
        )
        return class_counts(binned_df, self.levels.keys)

    def publish(self, updates_df: DataFrame, batch_id: int) -> None:
        """Recompute AUC bounds only for the experiments updated in this micro-batch."""
        self.levels.upsert(updates_df, batch_id)
        bin_counts_df = self.levels.read(updates_df.select(*self.keys).distinct())
        self.table.upsert(auc_bounds(bin_counts_df, self.keys), batch_id)
