"""Compare and blend selected runs: prediction correlations and the AUC of their mean.

``runs`` maps each model to its selected experiment id. A model without an entry gets null
predictions; there is no fallback to another run.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import combinations_with_replacement, product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldwright.functions.aggregates import correlation
from foldwright.functions.sql import array, aliased_columns, literal_at
from foldwright.functions.values import is_probability
from foldwright.operators.auc import roc_auc
from foldwright.operators.predictions import TEST_FILE_ENDING
from foldwright.runtime import Record, materialize, collect_records

CORRELATION_SCHEMA = (
    "model_a string, model_b string, pair_count bigint, correlation double"
)


def pivot_oof_predictions(
    oof_df: DataFrame, runs: Mapping[str, str], models: Sequence[str]
) -> DataFrame:
    """Pivot to one row per id and one column per model, with its run's maximum valid prediction."""
    return _pivot_predictions(oof_df, "experiment_id", runs, models)


def pivot_test_predictions(
    predictions_df: DataFrame, runs: Mapping[str, str], models: Sequence[str]
) -> DataFrame:
    """Pivot the runs' test prediction files in the same way as :func:`pivot_oof_predictions`."""
    file_names = {model: run + TEST_FILE_ENDING for model, run in runs.items()}
    return _pivot_predictions(predictions_df, "file_name", file_names, models)


def prediction_correlation(
    pivoted_df: DataFrame, models: Sequence[str]
) -> list[Record]:
    """Compute Pearson correlation matrix entries for the models with predictions, in one pass."""
    pairs = list(combinations_with_replacement(models, 2))
    correlations_df = (
        pivoted_df.selectExpr(
            f"posexplode({array(f'array({a}, {b})' for a, b in pairs)})"
        )
        .selectExpr("pos AS pair_no", "col[0] AS x", "col[1] AS y")
        .dropna()
        .groupBy("pair_no")
        .agg(*aliased_columns(pair_count="count(*)", correlation=correlation("x", "y")))
    )
    stats_by_pair = {
        frozenset(pairs[row.pop("pair_no")]): row
        for row in collect_records(correlations_df)
    }
    available_models = [
        model for model in models if frozenset([model]) in stats_by_pair
    ]
    no_overlap_stats = {"pair_count": 0, "correlation": None}
    return [
        {
            "model_a": a,
            "model_b": b,
            **stats_by_pair.get(frozenset([a, b]), no_overlap_stats),
        }
        for a, b in product(available_models, available_models)
    ]


def blend_auc(
    pivoted_df: DataFrame, train_df: DataFrame, models: Sequence[str]
) -> DataFrame:
    """Compute the AUC of each model and of their mean on the training rows scored by all models."""
    candidates = [*models, "blend"]
    complete_df = materialize(
        pivoted_df.dropna().join(train_df.select("id", "target"), "id")
    )
    scored_df = complete_df.selectExpr(
        "target", f"posexplode({array([*models, _mean(models)])}) AS (no, prediction)"
    )
    candidates_df = train_df.sparkSession.range(len(candidates), numPartitions=1)
    return (
        roc_auc(scored_df, ["no"])
        .unionByName(candidates_df.selectExpr("int(id) AS no", "0L AS row_count"), True)
        .groupBy(*aliased_columns(candidate=literal_at(candidates, "no")))
        .agg(*aliased_columns(row_count="sum(row_count)", auc="max(auc)"))
    )


def blend_predictions(
    predictions_df: DataFrame,
    template_df: DataFrame,
    runs: Mapping[str, str],
    models: Sequence[str],
) -> DataFrame:
    """Return the count and mean of predictions per template id; the mean needs every model."""
    member_count_expr = " + ".join(f"int({model} IS NOT NULL)" for model in models)
    return (
        template_df.select("id")
        .join(pivot_test_predictions(predictions_df, runs, models), "id", "left")
        .select(
            "id",
            *aliased_columns(member_count=member_count_expr, prediction=_mean(models)),
        )
    )


def _pivot_predictions(
    predictions_df: DataFrame,
    source_col: str,
    source_by_model: Mapping[str, str],
    models: Sequence[str],
) -> DataFrame:
    agg_cols = [
        F.max(
            F.when(F.col(source_col) == source_by_model.get(model), F.col("prediction"))
        ).alias(model)
        for model in models
    ]
    selected_sources = [
        source_by_model[model] for model in models if model in source_by_model
    ]
    valid_df = predictions_df.filter(F.col(source_col).isin(selected_sources)).filter(
        is_probability("prediction")
    )
    return valid_df.groupBy("id").agg(*agg_cols)


def _mean(models: Sequence[str]) -> str:
    return f"({' + '.join(models)}) / {len(models)}"
