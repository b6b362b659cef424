"""AUC of stored runs by training data segment, to find where a run underperforms."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.types import StringType

from foldwright.functions.sql import aliased_columns, quoted
from foldwright.functions.values import missing_pattern
from foldwright.operators.auc import (
    SCORE_PARTITION_COLUMNS,
    TIE_PARTITION_COLUMN,
    auc_from_levels,
    aggregate_score_levels,
    with_score_partitions,
)
from foldwright.operators.duplicates import flag_leaked_rows
from foldwright.operators.encoders import unpivot_categories
from foldwright.operators.joins import lookup_join
from foldwright.operators.layout import get_feature_fields
from foldwright.operators.ordering import number_rows
from foldwright.operators.predictions import usable
from foldwright.runtime import repartition_by_keys, estimate_num_partitions


def bucket_predictions(oof: DataFrame, num_partitions: int | None = None) -> DataFrame:
    """Bucket valid predictions into value ranges. This is best done before any join."""
    return with_score_partitions(
        usable(oof), num_partitions or estimate_num_partitions(oof.count())
    )


def auc_by_segment(oof: DataFrame, segments: DataFrame) -> DataFrame:
    """Compute AUC per run, grouped by the non-id columns of ``segments`` (one row per id)."""
    group_cols = [name for name in segments.columns if name != "id"]
    num_partitions = estimate_num_partitions(oof.count())
    return _scores(
        _join_attributes(oof, segments, num_partitions), group_cols, num_partitions
    )


def auc_by_missing_pattern(oof: DataFrame, train: DataFrame) -> DataFrame:
    """Compute AUC per run and combination of missing features."""
    pattern = missing_pattern(get_feature_fields(train))
    return auc_by_segment(oof, train.select("id", *aliased_columns(pattern=pattern)))


def auc_by_id_block(
    oof: DataFrame, train: DataFrame, block_count: int = 10
) -> DataFrame:
    """Compute AUC per run in equal-sized blocks of train rows ordered by id."""
    numbered_df, row_count = number_rows(train.select("id"), ["id"])
    block_expr = f"int(position * {block_count} DIV {max(row_count, 1)})"
    return auc_by_segment(
        oof, numbered_df.select("id", *aliased_columns(block_no=block_expr))
    )


def auc_by_leakage(oof: DataFrame, train_with_folds: DataFrame) -> DataFrame:
    """Compute AUC per run separately for rows with and without a duplicate in another fold."""
    return auc_by_segment(oof, flag_leaked_rows(train_with_folds))


def auc_by_category(oof: DataFrame, train: DataFrame) -> DataFrame:
    """Compute AUC per run for each category of every string feature."""
    fields = [
        field
        for field in get_feature_fields(train)
        if isinstance(field.dataType, StringType)
    ]
    num_partitions = estimate_num_partitions(len(fields) * oof.count())
    joined_df = _join_attributes(
        oof,
        train.select("id", *(quoted(field.name) for field in fields)),
        num_partitions,
    )
    keep_cols = ["experiment_id", "target", "prediction", *SCORE_PARTITION_COLUMNS]
    return _scores(
        unpivot_categories(joined_df, fields, keep_cols),
        ["feature", "category"],
        num_partitions,
    )


def _join_attributes(
    oof: DataFrame, attributes: DataFrame, num_partitions: int
) -> DataFrame:
    """Join predictions to their attributes on id and repartition for the AUC computation."""
    bucketed_df = (
        oof
        if TIE_PARTITION_COLUMN in oof.columns
        else bucket_predictions(oof, num_partitions)
    )
    joined_df = lookup_join(bucketed_df, attributes, ["id"], tasks=num_partitions)
    return repartition_by_keys(
        joined_df, num_partitions, "experiment_id", *SCORE_PARTITION_COLUMNS
    )


def _scores(
    predictions: DataFrame, group_cols: list[str], num_partitions: int
) -> DataFrame:
    keys = ["experiment_id", *group_cols]
    return auc_from_levels(
        aggregate_score_levels(predictions, keys), keys, num_partitions
    ).drop("negative_count")
