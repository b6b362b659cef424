"""Shared validation helpers for files that should contain each expected id exactly once.

Checks count invalid rows per file instead of failing fast, so a single job reports every
violation across any number of files.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldwright.errors import InvalidDataError
from foldwright.functions.sql import aliased_columns
from foldwright.operators.groups import aggregate_in_tasks
from foldwright.runtime import repartition_by_keys, estimate_num_partitions


def aggregate_by_id(
    files_df: DataFrame, file_col: str, expected_df: DataFrame, **extra_aggs: str
) -> DataFrame:
    """Return one row per file and id with ``size``, ``extra_aggs`` and ``expected_df``'s columns.

    Aggregation runs before the join, so a duplicated id is joined only once.
    """
    num_partitions = estimate_num_partitions(files_df.count())
    agg_cols = aliased_columns(size="count(*)", **extra_aggs)
    id_counts_df = repartition_by_keys(
        aggregate_in_tasks(files_df, num_partitions, [file_col, "id"], *agg_cols),
        num_partitions,
        "id",
    )
    return id_counts_df.join(expected_df.selectExpr("*", "true AS known"), "id", "left")


def count_violations(
    id_counts_df: DataFrame,
    file_col: str,
    expected_df: DataFrame,
    **violation_exprs: str,
) -> DataFrame:
    """Count missing, unknown and duplicate ids and any custom violations per file.

    A file passes if all of these counts are zero.
    """
    counts_df = id_counts_df.groupBy(file_col).agg(
        *aliased_columns(
            row_count="sum(size)",
            covered="count(known)",
            unknown_rows="sum(if(known, 0, size))",
            repeated_rows="sum(if(id IS NULL, 0, size - 1))",
            **violation_exprs,
        )
    )
    violation_cols = ["unknown_rows", "repeated_rows", *violation_exprs]
    return counts_df.withColumn(
        "expected_count", expected_df.agg(F.count("*")).scalar()
    ).selectExpr(
        file_col,
        "row_count",
        "expected_count",
        "expected_count - covered AS absent_ids",
        *violation_cols,
        f"covered = expected_count AND {' + '.join(violation_cols)} = 0 AS passed",
    )


def require_passed(checks_df: DataFrame, dataset_name: str) -> None:
    """Raise if no file was checked or any file failed, reporting one failing file's counts."""
    result = checks_df.orderBy("passed").first()
    if result is None:
        raise InvalidDataError(f"no rows in {dataset_name}")
    if not result.passed:
        counts = ", ".join(
            f"{name}={value}" for name, value in result.asDict().items() if value
        )
        raise InvalidDataError(f"faults in {dataset_name}: {counts}")


def require_columns(
    df: DataFrame, required_cols: Sequence[str], dataset_name: str
) -> None:
    """Raise if any required columns are missing, listing them in the error."""
    missing_cols = [name for name in required_cols if name not in df.columns]
    if missing_cols:
        raise InvalidDataError(
            f"columns absent from {dataset_name}: {', '.join(missing_cols)}"
        )
