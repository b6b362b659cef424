"""Streaming monitor for feature drift between incoming test rows and the training data."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.types import StructField

from foldwright.functions.sql import array, literal, aliased_columns
from foldwright.functions.values import is_missing, value_or_null, value_to_string
from foldwright.operators.kinds import get_categorical_fields
from foldwright.operators.layout import (
    column_name,
    get_feature_fields,
    unpivot_numeric,
    unpivot_text,
)
from foldwright.runtime import create_dataframe, materialize
from foldwright.sources.storage import Location
from foldwright.streaming.base import Monitor
from foldwright.streaming.keyed_table import KeyedTable

_COUNTS_SCHEMA = (
    "row_count bigint, missing_count bigint, below_count bigint, above_count bigint"
)


class DriftMonitor(Monitor):
    """Counts missing values, values outside the training range and unseen categories per feature.

    The stream only aggregates counts per category. Joining those counts, rather than raw rows,
    to the training categories prevents a frequent category from becoming a hot key.
    """

    keys = ("feature",)
    schema = f"feature string, {_COUNTS_SCHEMA}, unseen_count bigint"

    def __init__(self, folder: Location, train: DataFrame):
        super().__init__(folder)
        self.categories = KeyedTable(
            folder / "categories",
            ["feature", "text"],
            f"feature string, text string, {_COUNTS_SCHEMA}",
        )
        self.fields = get_feature_fields(train)
        categorical = get_categorical_fields(train)
        numerical = [field for field in self.fields if field not in categorical]

        min_max_aggs = aliased_columns(low="min(number)", high="max(number)")
        ranges_df = (
            unpivot_numeric(train, numerical).groupBy("column_no").agg(*min_max_aggs)
        )
        self.ranges = {
            numerical[idx].name: (low, high) for idx, low, high in ranges_df.collect()
        }
        categories_df = unpivot_text(train, categorical).distinct()
        self.known = materialize(
            categories_df.select(
                "text", *aliased_columns(feature=column_name(categorical), known="true")
            )
        )

    def totals(self, stream_df: DataFrame) -> DataFrame:
        return (
            stream_df.selectExpr(f"inline({array(map(self._cell, self.fields))})")
            .groupBy(*self.categories.keys)
            .agg(
                *aliased_columns(
                    row_count="count(*)",
                    missing_count="count_if(missing)",
                    below_count="sum(below)",
                    above_count="sum(above)",
                )
            )
        )

    def publish(self, updates_df: DataFrame, batch_id: int) -> None:
        self.categories.upsert(updates_df, batch_id)
        join_keys = self.categories.keys
        sum_exprs = {
            name: f"sum({name})" for name in updates_df.columns if name not in join_keys
        }
        unseen_expr = "sum(if(known, 0, row_count - missing_count)) FILTER (WHERE below_count IS NULL)"
        counts_df = self.categories.read().join(self.known, join_keys, "left")
        totals_df = counts_df.groupBy("feature").agg(
            *aliased_columns(**sum_exprs, unseen_count=unseen_expr)
        )
        self.table.upsert(totals_df, batch_id)

    def read(self) -> DataFrame:
        """Return the drift counts, or zeros for every feature if no rows have arrived yet."""
        totals_df = super().read()
        if not totals_df.isEmpty():
            return totals_df
        zero_rows = []
        for name in (field.name for field in self.fields):
            drift_cols = (
                ["below_count", "above_count"]
                if name in self.ranges
                else ["unseen_count"]
            )
            zero_rows.append(
                {"feature": name}
                | dict.fromkeys(["row_count", "missing_count", *drift_cols], 0)
            )
        return create_dataframe(self.folder.spark, zero_rows, self.schema)

    def _cell(self, field: StructField) -> str:
        """Build a SQL struct with a feature's missing flag and its category or range flags."""
        text = value_to_string(field)
        below = "NULL"
        above = "NULL"
        if field.name in self.ranges:
            low, high = map(literal, self.ranges[field.name])
            text, value = "NULL", value_or_null(field)
            below = f"({value} < {low}) IS TRUE"
            above = f"({value} > {high}) IS TRUE"
        return f"""struct({literal(field.name)} AS feature, {is_missing(field)} AS missing,
            string({text}) AS text, int({below}) AS below, int({above}) AS above)"""
