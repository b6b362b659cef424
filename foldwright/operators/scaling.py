"""Median imputation and standard scaling of numerical features, fitted for all folds at once."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from foldwright.functions.sql import aliased_columns
from foldwright.functions.values import finite_or_null
from foldwright.operators.kinds import (
    FitFeatureKinds,
    replicate_per_fit,
    is_numerical_in_fit,
)
from foldwright.operators.layout import column_name, get_feature_fields, unpivot_numeric
from foldwright.operators.quantiles import quantiles_by_fit

_KEYS = ["fold", "column_no"]


def compute_numeric_statistics(
    train_with_folds: DataFrame, feature_kinds: Sequence[FitFeatureKinds]
) -> DataFrame:
    """Compute the exact median and post-imputation mean and scale per fit and numerical feature.

    Null, NaN and infinite values are all imputed. Scaling uses the population standard deviation.
    """
    fields = _get_numerical_fields_in_any_fit(train_with_folds, feature_kinds)
    return _compute_fit_statistics(train_with_folds, feature_kinds, fields).select(
        "fold",
        *aliased_columns(feature=column_name(fields)),
        "median_value",
        "filled_count",
        "mean_value",
        "scale_value",
    )


def impute_and_scale(
    train_with_folds: DataFrame, feature_kinds: Sequence[FitFeatureKinds]
) -> DataFrame:
    """Impute and scale each row's numerical features using statistics from the other folds."""
    fields = _get_numerical_fields_in_any_fit(train_with_folds, feature_kinds)
    return (
        _unpivot_finite_values(train_with_folds, fields, "id")
        .join(
            F.broadcast(
                _compute_fit_statistics(train_with_folds, feature_kinds, fields)
            ),
            _KEYS,
        )
        .selectExpr(
            "id",
            f"{column_name(fields)} AS feature",
            "fold",
            "number IS NULL AS imputed",
            "(coalesce(number, median_value) - mean_value) / scale_value AS scaled_value",
        )
    )


def _get_numerical_fields_in_any_fit(
    train_with_folds: DataFrame, feature_kinds: Sequence[FitFeatureKinds]
) -> list[StructField]:
    names = {name for fit in feature_kinds for name in fit.numerical}
    return [
        field for field in get_feature_fields(train_with_folds) if field.name in names
    ]


def _unpivot_finite_values(
    train_with_folds: DataFrame, fields: Sequence[StructField], *keep_cols: str
) -> DataFrame:
    values_df = unpivot_numeric(train_with_folds, fields, keep=["fold", *keep_cols])
    return values_df.withColumn("number", F.expr(finite_or_null("number")))


def _compute_fit_statistics(
    train_with_folds: DataFrame,
    feature_kinds: Sequence[FitFeatureKinds],
    fields: Sequence[StructField],
) -> DataFrame:
    """Compute moments once per fold and combine them into statistics for each fit.

    Moments are centered on the median, so imputed values contribute zero. The median is within
    one standard deviation of the mean, which avoids precision loss in the subtraction.
    """
    medians = quantiles_by_fit(
        train_with_folds, fields, {"median_value": 0.5}, len(feature_kinds)
    )
    moments = aliased_columns(
        size="count(*)",
        finite="count(number)",
        mean="avg(number)",
        var="var_pop(number)",
    )
    fold_moments = (
        _unpivot_finite_values(train_with_folds, fields).groupBy(*_KEYS).agg(*moments)
    )
    first_moment = "sum(finite * (mean - median_value)) / sum(size)"
    second_moment = "sum(finite * (var + pow(mean - median_value, 2))) / sum(size)"
    return (
        replicate_per_fit(fold_moments, len(feature_kinds))
        .join(F.broadcast(medians), _KEYS)
        .groupBy(*_KEYS, "median_value")
        .agg(
            *aliased_columns(
                filled_count="sum(size - finite)",
                mean_value=f"median_value + {first_moment}",
                scale_value=f"if({second_moment} > 0, sqrt({second_moment} - pow({first_moment}, 2)), 1)",
            )
        )
        .filter(is_numerical_in_fit(feature_kinds, fields))
    )
