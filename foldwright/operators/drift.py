"""Differences between train and test in cardinality, range and category support."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldwright.functions.sql import aliased_columns
from foldwright.functions.values import nan_to_null
from foldwright.operators.kinds import get_categorical_fields
from foldwright.operators.layout import (
    HAS_VALUE,
    ROLE_COLUMNS,
    ValueCounts,
    union_train_test,
    column_dtype,
    column_is_numeric,
    column_name,
    unpivot_text,
)
from foldwright.operators.ordering import (
    MAX_RANGES,
    VALUE_RANGE,
    with_running_totals,
    with_value_range,
)
from foldwright.settings import CATEGORICAL_LIMIT

_SPLITS = ("train", "test")


def train_test_summary(
    counts: ValueCounts, categorical_limit: int = CATEGORICAL_LIMIT
) -> DataFrame:
    """Compare train and test statistics for each feature.

    Reports ranges and means for numerical features, and counts of train-only and test-only
    categories for the rest. Infinities count as values so that they are reported when they fall
    outside the training range.
    """
    fields = counts.fields
    values = counts.materialized().table
    train_value = "if(train_count > 0, number, NULL)"
    bound_columns = aliased_columns(
        low=f"min({train_value})", high=f"max({train_value})"
    )
    train_bounds = values.groupBy("column_no").agg(*bound_columns)

    def count_distinct(condition: str) -> str:
        return f"count_if({HAS_VALUE} AND {condition})"

    def missing_rate(count_column: str) -> str:
        return (
            f"try_divide(sum(if({HAS_VALUE}, 0, {count_column})), sum({count_column}))"
        )

    def weighted_mean(count_column: str) -> str:
        filter_clause = f"FILTER (WHERE {count_column} > 0 AND number IS NOT NULL)"
        return nan_to_null(
            f"sum(number * {count_column}) {filter_clause} / sum({count_column}) {filter_clause}"
        )

    is_numerical = f"{column_is_numeric(fields)} AND {count_distinct('train_count > 0')} > {categorical_limit}"
    numerical_stats = {
        "train_min": "min(low)",
        "test_min": "min(if(test_count > 0, number, NULL))",
        "train_max": "max(high)",
        "test_max": "max(if(test_count > 0, number, NULL))",
        "train_mean": weighted_mean("train_count"),
        "test_mean": weighted_mean("test_count"),
        "test_below_train_min": "sum(if(number < low, test_count, 0))",
        "test_above_train_max": "sum(if(number > high, test_count, 0))",
    }
    categorical_stats = {
        "train_only_category_count": count_distinct("test_count = 0"),
        "test_only_category_count": count_distinct("train_count = 0"),
    }
    return (
        values.join(F.broadcast(train_bounds), "column_no")
        .groupBy("column_no")
        .agg(
            *aliased_columns(
                feature=column_name(fields),
                dtype=column_dtype(fields),
                **{
                    f"{split}_unique": count_distinct(f"{split}_count > 0")
                    for split in _SPLITS
                },
                **{
                    f"{split}_missing_rate": missing_rate(f"{split}_count")
                    for split in _SPLITS
                },
                **{
                    name: f"if({is_numerical}, {sql}, NULL)"
                    for name, sql in numerical_stats.items()
                },
                **{
                    name: f"if({is_numerical}, NULL, {sql})"
                    for name, sql in categorical_stats.items()
                },
            )
        )
        .filter(~F.col("feature").isin(*ROLE_COLUMNS))
        .drop("column_no")
    )


def category_support_difference(
    train: DataFrame, test: DataFrame, categorical_limit: int = CATEGORICAL_LIMIT
) -> DataFrame:
    """Return the categories that occur only in train or only in test, with their row counts."""
    fields = get_categorical_fields(train, categorical_limit)
    return (
        unpivot_text(union_train_test(train, test), fields, keep=["side"])
        .filter("text IS NOT NULL")
        .groupBy("column_no", "text")
        .agg(
            *aliased_columns(row_count="count(*)", test_count="count_if(side = 'test')")
        )
        .filter("test_count IN (0, row_count)")
        .select(
            *aliased_columns(
                feature=column_name(fields),
                category="text",
                side="if(test_count = 0, 'train', 'test')",
            ),
            "row_count",
        )
    )


def drift_distance(
    counts: ValueCounts, categorical_limit: int = CATEGORICAL_LIMIT
) -> DataFrame:
    """Compute the distance, from 0 to 1, between each feature's train and test distributions.

    Numerical features use the Kolmogorov-Smirnov distance, with missing values sorted first.
    Categorical features use the total variation distance, with missing values as a category.
    """
    fields = counts.fields
    values = counts.materialized().table
    train_cardinality = f"count_if({HAS_VALUE} AND train_count > 0)"
    is_numerical = (
        f"{column_is_numeric(fields)} AND {train_cardinality} > {categorical_limit}"
    )
    column_stats = values.groupBy("column_no").agg(
        *aliased_columns(
            numerical=is_numerical,
            **{f"{split}_total": f"sum({split}_count)" for split in _SPLITS},
        )
    )

    def proportion_diff(measure: str) -> str:
        return f"abs({' - '.join(f'try_divide({split}_{measure}, {split}_total)' for split in _SPLITS)})"

    # Text values need no ordering, so distribute them across the ranges by hash.
    hash_bucket = f"int(pmod(xxhash64(text), {MAX_RANGES})) - {MAX_RANGES}"
    bucketed_values = with_value_range(values, "number").withColumn(
        VALUE_RANGE, F.expr(f"if(number IS NULL, {hash_bucket}, {VALUE_RANGE})")
    )
    running_totals = {f"{split}_so_far": f"{split}_count" for split in _SPLITS}
    return (
        with_running_totals(
            bucketed_values, ["column_no"], VALUE_RANGE, "number", **running_totals
        )
        .join(F.broadcast(column_stats), "column_no")
        .groupBy("column_no", "numerical")
        .agg(
            *aliased_columns(
                feature=column_name(fields),
                kind="if(numerical, 'numerical', 'categorical')",
                distance=f"if(numerical, max({proportion_diff('so_far')}), sum({proportion_diff('count')}) / 2)",
            )
        )
        .select("feature", "kind", "distance")
    )
