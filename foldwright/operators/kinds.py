"""Classify features as categorical or numerical.

Strings and booleans are always categorical, as are numeric columns with low cardinality. For a
model, the kind is inferred from its training rows only. Fit ``k`` trains on the rows whose fold
is not ``k``, so a fit index beyond the last fold uses all rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from foldwright.functions.sql import array, aliased_columns, literal_at, quoted
from foldwright.functions.values import is_missing, is_numeric
from foldwright.operators.layout import (
    HAS_VALUE,
    column_is_numeric,
    column_name,
    get_feature_fields,
    value_counts,
)
from foldwright.runtime import coalesce_to_parallelism
from foldwright.settings import CATEGORICAL_LIMIT, FOLD_COUNT


@dataclass(frozen=True)
class FitFeatureKinds:
    """The training row count and numerical feature names for one fit."""

    row_count: int
    numerical: list[str]


def infer_feature_kinds(train: DataFrame, limit: int = CATEGORICAL_LIMIT) -> DataFrame:
    """Return each feature's exact distinct count and inferred kind."""
    return infer_feature_kinds_by_fold(as_single_fit(train), 1, limit).drop("fold")


def infer_feature_kinds_by_fold(
    folds_df: DataFrame, fit_count: int = FOLD_COUNT, limit: int = CATEGORICAL_LIMIT
) -> DataFrame:
    """Compute :func:`infer_feature_kinds` for every fold's training rows in one shuffle."""
    fields = get_feature_fields(folds_df)
    conditions = {f"fit_{fit}": f"fold != {fit}" for fit in range(fit_count)}
    distinct_counts = array(
        f"count_if({name} > 0 AND {HAS_VALUE})" for name in conditions
    )
    is_numerical = f"{column_is_numeric(fields)} AND distinct_count > {limit}"
    return (
        value_counts(folds_df, fields, conditions)
        .groupBy("column_no")
        .agg(*aliased_columns(counts=distinct_counts))
        .selectExpr("column_no", "posexplode(counts) AS (fold, distinct_count)")
        .selectExpr(
            "fold",
            f"{column_name(fields)} AS feature",
            "distinct_count",
            f"if({is_numerical}, 'numerical', 'categorical') AS kind",
        )
    )


def classify_features(
    folds_df: DataFrame, fit_count: int = FOLD_COUNT, limit: int = CATEGORICAL_LIMIT
) -> list[FitFeatureKinds]:
    """Classify the features for every fit in one scan, without shuffling raw values.

    A theta sketch is exact until it reaches capacity. Sized well above ``limit``, it reliably
    shows whether a feature's distinct count exceeds the limit, regardless of cardinality.
    """
    fields = [field for field in get_feature_fields(folds_df) if is_numeric(field)]
    log2_capacity = max(limit.bit_length() + 2, 4)
    fold_aggs = {"row_count": "count(*)"}
    distinct_counts = []
    for index, field in enumerate(fields):
        name = quoted(field.name)
        hash_expr = f"if({is_missing(field)}, NULL, xxhash64({name}))"
        fold_aggs[f"sketch_{index}"] = f"theta_sketch_agg({hash_expr}, {log2_capacity})"
        distinct_counts.append(
            f"theta_sketch_estimate(theta_union_agg(sketch_{index}, {log2_capacity}))"
        )
    fold_sketches = (
        coalesce_to_parallelism(folds_df)
        .groupBy("fold")
        .agg(*aliased_columns(**fold_aggs))
    )
    fit_stats = (
        replicate_per_fit(fold_sketches, fit_count)
        .groupBy("fold")
        .agg(
            *aliased_columns(
                row_count="sum(row_count)", distinct=array(distinct_counts)
            )
        )
    )
    fit_kinds = [FitFeatureKinds(0, [])] * fit_count
    for fit in fit_stats.collect():
        counts = zip(fields, fit.distinct, strict=True)
        numerical = [field.name for field, count in counts if count > limit]
        fit_kinds[fit.fold] = FitFeatureKinds(fit.row_count, numerical)
    return fit_kinds


def get_categorical_fields(
    train: DataFrame, limit: int = CATEGORICAL_LIMIT
) -> list[StructField]:
    """Return the features that are categorical over the full training set."""
    (kinds,) = classify_features(as_single_fit(train), 1, limit)
    return [
        field
        for field in get_feature_fields(train)
        if field.name not in kinds.numerical
    ]


def is_numerical_in_fit(
    kinds: Sequence[FitFeatureKinds], fields: Sequence[StructField]
) -> str:
    """Build a SQL predicate for whether a long-format ``column_no`` is numerical in fit ``fold``."""
    flags = [field.name in fit.numerical for fit in kinds for field in fields]
    return f"boolean({literal_at(flags, f'fold * {len(fields)} + column_no')})"


def as_single_fit(train: DataFrame) -> DataFrame:
    """Assign all rows to a fold that is never held out, so that fit 0 trains on all of them."""
    return train.withColumn("fold", F.lit(-1))


def replicate_per_fit(df: DataFrame, fit_count: int) -> DataFrame:
    """Replicate each row for every fit that trains on it, replacing ``fold`` with the fit index."""
    fit_expr = f"explode(array_remove(sequence(0, {fit_count - 1}), fold))"
    return df.withColumn("fold", F.expr(fit_expr))
