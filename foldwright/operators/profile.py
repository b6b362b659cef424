"""Column profiles: completeness, cardinality, distribution and outliers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from foldwright.functions.sql import array, literal, aliased_columns, literal_at, quoted
from foldwright.functions.values import (
    finite_or_null,
    is_finite,
    is_missing,
    is_numeric,
)
from foldwright.operators.layout import (
    HAS_VALUE,
    ValueCounts,
    column_dtype,
    column_is_numeric,
    column_name,
    get_feature_fields,
    unpivot_numeric,
)
from foldwright.operators.quantiles import exact_quantiles, quantiles_from_counts
from foldwright.runtime import coalesce_to_parallelism

# The reported percentiles, the IQR multiplier for outlier bounds, and the cardinality
# thresholds for flagging a column as a likely id or categorical.
PERCENTILES = (1, 5, 25, 50, 75, 95, 99)
IQR_MULTIPLIER = 3
ID_UNIQUE_RATE = 0.98
CATEGORY_UNIQUE_COUNT = 50

QUANTILES = {f"q{percentile:02d}": percentile / 100 for percentile in PERCENTILES}
# A HyperLogLog sketch with 2^14 registers estimates cardinality with a standard error of 0.8%.
SKETCH_BITS = 14


def profile_value_counts(counts: ValueCounts) -> DataFrame:
    """Compute missing and distinct counts, the mode and warning flags for each train column.

    If several values tie for the mode, the smallest is reported.
    """
    fields = counts.fields
    present_in_train = f"{HAS_VALUE} AND train_count > 0"
    is_numeric_expr = column_is_numeric(fields)
    totals = counts.table.groupBy("column_no").agg(
        *aliased_columns(
            non_null_count=f"sum(if({HAS_VALUE}, train_count, 0))",
            missing_count=f"sum(if({HAS_VALUE}, 0, train_count))",
            unique_count=f"count_if({present_in_train})",
            top=f"min(struct(-train_count AS rarity, number, text)) FILTER (WHERE {present_in_train})",
        )
    )
    return totals.selectExpr(
        f"{column_name(fields)} AS column_name",
        f"{column_dtype(fields)} AS dtype",
        "non_null_count",
        "missing_count",
        "try_divide(missing_count, non_null_count + missing_count) AS missing_rate",
        "unique_count",
        "try_divide(unique_count, non_null_count) AS unique_rate",
        "top.number AS top_number",
        f"if({is_numeric_expr}, NULL, top.text) AS top_text",
        "coalesce(-top.rarity, 0) AS top_frequency",
        "unique_count <= 1 AS suspected_constant",
        f"coalesce(unique_rate >= {literal(ID_UNIQUE_RATE)}, false) AS suspected_id",
        f"NOT {is_numeric_expr} OR unique_count <= {CATEGORY_UNIQUE_COUNT} AS suspected_categorical",
    )


def profile_numeric_columns(table: DataFrame) -> DataFrame:
    """Compute exact quantiles, moments, and infinite, negative and outlier counts per column.

    Quantiles and moments use finite values only, with the sample standard deviation and skewness
    adjusted for sample size. Non-numeric columns are not read; they have null statistics and
    counts of 0.
    """
    numeric_fields = [field for field in table.schema if is_numeric(field)]
    fields = [
        *numeric_fields,
        *(field for field in table.schema if not is_numeric(field)),
    ]
    column_indices = table.sparkSession.range(len(fields), numPartitions=1)
    values_df = unpivot_numeric(table, numeric_fields, ["1L AS size"]).unionByName(
        column_indices.selectExpr("int(id) AS column_no", "0L AS size"),
        allowMissingColumns=True,
    )
    return _compute_distribution_stats(
        fields, values_df, exact_quantiles(table, numeric_fields, QUANTILES)
    )


def _compute_distribution_stats(
    fields: Sequence[StructField], values_df: DataFrame, quantiles: DataFrame
) -> DataFrame:
    """Compute distribution statistics per column, using moments centered on the median.

    The median is within one standard deviation of the mean, so centering on it avoids precision
    loss however far the values are from 0.
    """

    def weighted_count(condition: str) -> str:
        return f"sum(if({condition}, size, 0))"

    n = f"double({weighted_count('finite IS NOT NULL')})"
    moments = {
        f"d{k}": f"try_divide(sum(size * pow(finite - q50, {k})), {n})"
        for k in (1, 2, 3)
    }
    stats_df = (
        values_df.join(
            F.broadcast(_with_outlier_bounds(quantiles)), "column_no", "left"
        )
        .select("*", *aliased_columns(finite=finite_or_null("number")))
        .groupBy("column_no", *QUANTILES)
        .agg(
            *aliased_columns(
                n=n,
                min_value="min(finite)",
                max_value="max(finite)",
                **moments,
                infinite_count=weighted_count("number IS NOT NULL AND finite IS NULL"),
                negative_count=weighted_count("finite < 0"),
                iqr_outlier_count=weighted_count(
                    "finite < low_fence OR finite > high_fence"
                ),
            )
        )
    )
    m2 = "(d2 - d1 * d1)"
    m3 = "(d3 - 3 * d1 * d2 + 2 * pow(d1, 3))"
    skew = f"try_divide({m3}, pow({m2}, 1.5)) * sqrt(n * (n - 1)) / (n - 2)"
    return stats_df.selectExpr(
        f"{column_name(fields)} AS column_name",
        "min_value",
        *QUANTILES,
        "max_value",
        "q50 + d1 AS mean_value",
        f"if(n < 2, NULL, sqrt({m2} * n / (n - 1))) AS std_value",
        f"if(n < 3, NULL, if(min_value = max_value, 0, {skew})) AS skew_value",
        "infinite_count",
        "negative_count",
        "iqr_outlier_count",
    )


def column_summary(counts: ValueCounts) -> DataFrame:
    """Join the value-count and distribution profiles into one row per train column."""
    counts = counts.materialized()
    values_df = counts.table.selectExpr(
        "column_no",
        "if(train_count > 0, number, NULL) AS number",
        "train_count AS size",
    )
    quantiles = quantiles_from_counts(values_df.filter(is_finite("number")), QUANTILES)
    distributions = _compute_distribution_stats(counts.fields, values_df, quantiles)
    return profile_value_counts(counts).join(distributions, "column_name")


def find_outliers(train: DataFrame) -> DataFrame:
    """Return finite feature values outside the IQR bounds, with the row id and bound exceeded."""
    fields = _get_numeric_features(train)
    values_df = unpivot_numeric(train, fields, keep=["id"])
    bounds = _with_outlier_bounds(
        exact_quantiles(train, fields, {"q25": 0.25, "q75": 0.75})
    )
    return (
        values_df.join(F.broadcast(bounds), "column_no")
        .filter(
            f"{is_finite('number')} AND (number < low_fence OR number > high_fence)"
        )
        .select(
            "id",
            *aliased_columns(
                feature=column_name(fields),
                side="if(number < low_fence, 'low', 'high')",
                feature_value="number",
                fence="if(number < low_fence, low_fence, high_fence)",
            ),
        )
    )


def profile_approx_distinct(table: DataFrame) -> DataFrame:
    """Compute each column's exact non-missing count and approximate distinct count in one scan."""
    column_structs = []
    for field in table.schema.fields:
        # Hash first so the sketch accepts any type and does not skip empty strings.
        hashed = f"if({is_missing(field)}, NULL, xxhash64({quoted(field.name)}))"
        estimate = f"hll_sketch_estimate(hll_sketch_agg({hashed}, {SKETCH_BITS}))"
        non_null_count = f"count_if(NOT {is_missing(field)})"
        column_structs.append(
            f"""struct({literal(field.name)} AS column_name, {non_null_count} AS non_null_count,
                least({estimate}, {non_null_count}) AS unique_estimate)"""
        )
    stats_df = coalesce_to_parallelism(table).agg(
        *aliased_columns(columns=array(column_structs))
    )
    return stats_df.selectExpr("inline(columns)")


def profile_approx_quantiles(table: DataFrame, rank_error: float = 0.0002) -> DataFrame:
    """Approximate each numeric feature's quantiles with observed values within ``rank_error``."""
    fields = _get_numeric_features(table)
    probabilities = array(map(literal, QUANTILES.values()))
    estimates = f"percentile_approx(number, {probabilities}, {round(1 / rank_error)})"
    return (
        unpivot_numeric(coalesce_to_parallelism(table), fields)
        .filter(is_finite("number"))
        .groupBy("column_no")
        .agg(*aliased_columns(finite_count="count(*)", estimates=estimates))
        .selectExpr("*", "posexplode(estimates) AS (point_no, quantile_value)")
        .select(
            *aliased_columns(
                feature=column_name(fields),
                percent_point=literal_at(PERCENTILES, "point_no"),
            ),
            "finite_count",
            "quantile_value",
        )
    )


def _get_numeric_features(table: DataFrame) -> Sequence[StructField]:
    return [field for field in get_feature_fields(table) if is_numeric(field)]


def _with_outlier_bounds(quartiles: DataFrame) -> DataFrame:
    return quartiles.select(
        "*",
        *aliased_columns(
            low_fence=f"q25 - {IQR_MULTIPLIER} * (q75 - q25)",
            high_fence=f"q75 + {IQR_MULTIPLIER} * (q75 - q25)",
        ),
    )
