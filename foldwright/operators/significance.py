"""Significance test for the AUC difference between two runs, following DeLong et al. (1988)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from foldwright.functions.sql import array, literal, aliased_columns, literal_at
from foldwright.functions.values import is_probability
from foldwright.operators.auc import (
    SCORE_PARTITION_COLUMNS,
    TIE_PARTITION_COLUMN,
    with_score_partitions,
)
from foldwright.operators.groups import aggregate_in_tasks
from foldwright.operators.joins import lookup_join
from foldwright.operators.ordering import VALUE_RANGE
from foldwright.runtime import repartition_by_keys, materialize, estimate_num_partitions

# Critical value for a two-sided z-test at the 5% significance level.
CRITICAL_Z_SCORE = 1.96


def auc_gain_significance(oof: DataFrame, train: DataFrame) -> DataFrame:
    """Apply DeLong's test to each pair in a small set of runs, on the train rows both predict.

    A row's placement value is the fraction of the opposite class that a run ranks correctly
    against it. The variance of the placement differences gives the standard error of the AUC gain.

    Each run is sorted once for all comparisons. Pairs are generated last and are never shuffled.
    """
    valid_df = oof.filter(is_probability("prediction"))
    row_counts = dict(
        valid_df.groupBy("experiment_id").count().orderBy("experiment_id").collect()
    )
    runs = list(row_counts) or [None]
    num_partitions = estimate_num_partitions(sum(row_counts.values()))
    placements = _compute_placement_counts(
        materialize(_align_predictions(valid_df, train, runs, num_partitions)),
        len(runs),
        num_partitions,
    )
    pairs = (
        repartition_by_keys(placements, num_partitions, "row_no")
        .groupBy("row_no", "target")
        .agg(*aliased_columns(runs="collect_list(struct(run, below))"))
        .selectExpr("target", "runs", "inline(runs) AS (run_a, below_a)")
        .selectExpr("target", "run_a", "below_a", "inline(runs) AS (run_b, below_b)")
        .filter("run_a < run_b")
        .select(
            "run_a",
            "run_b",
            "target",
            *aliased_columns(a="below_a[run_b]", b="below_b[run_a]"),
        )
    )

    def mean_placement(count_expr: str) -> str:
        return f"try_divide(avg({count_expr}) FILTER (WHERE target = 1), count_if(target = 0))"

    def variance_component(target: int) -> str:
        sample_variance = f"var_samp(b - a) FILTER (WHERE target = {target})"
        denominator = (
            f"count_if(target = {target}) * pow(count_if(target != {target}), 2)"
        )
        return f"try_divide({sample_variance}, {denominator})"

    agg_exprs = {
        "positive_count": "count_if(target = 1)",
        "negative_count": "count_if(target = 0)",
        "auc_a": mean_placement("a"),
        "auc_b": mean_placement("b"),
        "gain": mean_placement("b - a"),
        "std_error": f"sqrt({variance_component(1)} + {variance_component(0)})",
    }
    name_exprs = {
        f"experiment_{side}": f"string({literal_at(runs, f'run_{side}')})"
        for side in "ab"
    }
    is_significant = f"abs(gain) > {CRITICAL_Z_SCORE}D * std_error"
    pair_stats = pairs.groupBy("run_a", "run_b").agg(*aliased_columns(**agg_exprs))
    return pair_stats.select(
        *aliased_columns(**name_exprs),
        *agg_exprs,
        *aliased_columns(significant=is_significant),
    )


def _align_predictions(
    valid_df: DataFrame, train: DataFrame, runs: Sequence[str], num_partitions: int
) -> DataFrame:
    """Return each predicted train row with a unique ``row_no`` and its max prediction per run."""
    max_predictions = array(
        f"max(if(experiment_id <=> {literal(run)}, prediction, NULL))" for run in runs
    )
    predictions_by_id = aggregate_in_tasks(
        valid_df, num_partitions, ["id"], *aliased_columns(predictions=max_predictions)
    )
    return (
        repartition_by_keys(predictions_by_id, num_partitions, "id")
        .join(train.select("id", "target"), "id")
        .select(
            "target",
            "predictions",
            *aliased_columns(row_no="monotonically_increasing_id()"),
        )
    )


def _compute_placement_counts(
    aligned_df: DataFrame, run_count: int, num_partitions: int
) -> DataFrame:
    """Count opposite-class rows with a lower prediction, per row and run. Ties count as half.

    ``below`` holds one count per comparison run, restricted to the rows that run also predicts.
    """
    runs = range(run_count)
    has_prediction = array(f"predictions[{run}] IS NOT NULL" for run in runs)
    exploded_df = aligned_df.select(
        "*", *aliased_columns(predicted=has_prediction)
    ).selectExpr(
        "row_no", "target", "predicted", "posexplode(predictions) AS (run, prediction)"
    )
    bucketed_df = with_score_partitions(
        exploded_df.filter("prediction IS NOT NULL"), num_partitions
    )

    partition_clause = f"PARTITION BY run, {', '.join(SCORE_PARTITION_COLUMNS)}"
    offset_exprs, local_count_exprs = {}, {}
    for run in runs:
        for target in (0, 1):
            count = f"count_if(predicted[{run}] AND target = {target})"
            # A range split across partitions holds one tied value, so the offset includes half of it.
            offset_exprs[f"before_{run}_{target}"] = f"""
                sum({count}) OVER (PARTITION BY run ORDER BY {VALUE_RANGE})
                - {count} * if(max({TIE_PARTITION_COLUMN}) < 0, 1.0D, 0.5D)"""
            local_count_exprs[
                f"within_{run}_{target}"
            ] = f"""if({TIE_PARTITION_COLUMN} < 0,
                {count} OVER ({partition_clause} ORDER BY prediction)
                - {count} OVER ({partition_clause}, prediction) / 2, 0)"""

    def count_below(run: int, target: int) -> str:
        return f"before_{run}_{target} + within_{run}_{target}"

    range_offsets = bucketed_df.groupBy("run", VALUE_RANGE).agg(
        *aliased_columns(**offset_exprs)
    )
    local_counts = repartition_by_keys(
        bucketed_df, num_partitions, "run", *SCORE_PARTITION_COLUMNS
    ).select("*", *aliased_columns(**local_count_exprs))
    placement_counts = array(
        f"if(target = 1, {count_below(run, 0)}, {count_below(run, 1)})" for run in runs
    )
    joined_df = lookup_join(
        local_counts, range_offsets, ["run", VALUE_RANGE], tasks=num_partitions
    )
    return joined_df.select(
        "row_no", "target", "run", *aliased_columns(below=placement_counts)
    )
