"""Queries over raw CSV deliveries, stored as one text line per row."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from foldwright.operators import deliveries
from foldwright.plans import deliveries as jobs
from foldwright.sources.tables import Tables
from foldwright.sources.workspace import Workspace

# Expected schema of the survey dataset's train file.
TRAIN_FILE_SCHEMA = """id bigint, age int, gender string, occupation string, device_model string,
    screen_hours double, social_hours double, gaming_hours double, sleep_hours double,
    unlocks int, notifications int, session_seconds double, app_spend double,
    leisure_log_ratio double, stress_level int, social_app_count int, uses_app_limits boolean,
    usage_reasons string, form_version int, addicted_label int"""


def infer_column_roles(spark: SparkSession, folder: str) -> DataFrame:
    """Infer each delivery's target, id and features from its headers, or report why that failed."""
    headers = deliveries.delivery_headers(Tables(spark, folder)["csv_lines"])
    return deliveries.with_column_roles(headers).select(
        "delivery", "verdict", "target_column", "id_column", "feature_columns"
    )


def infer_column_types(spark: SparkSession, folder: str) -> DataFrame:
    """Infer the data type of each column in each file, using all of its values."""
    return deliveries.column_types(Tables(spark, folder)["csv_lines"])


def parse_typed_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Parse train files with the expected columns into typed rows, listing any cast failures."""
    lines = Tables(spark, folder)["csv_lines"]
    schema = StructType.fromDDL(TRAIN_FILE_SCHEMA)
    return deliveries.typed_rows(lines, deliveries.FILES["train"], schema)


def delivery_row_checks(spark: SparkSession, folder: str) -> DataFrame:
    """Count the rows in each delivery that fail template id or target value validation."""
    tables = Tables(spark, folder)
    return deliveries.validate_rows(
        tables["csv_lines"], tables.id_column, tables.target_column
    )


def delivery_exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Count exact duplicate rows in each file, comparing all columns including the id."""
    return deliveries.exact_duplicates(Tables(spark, folder)["csv_lines"])


def load_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Write typed tables for each valid delivery and reject invalid deliveries in full."""
    output = Workspace.fresh(spark, "deliveries") / "loaded"
    return jobs.load_deliveries(Tables(spark, folder)["csv_lines"], output)


def blocked_stage_run(spark: SparkSession, folder: str) -> DataFrame:
    """Record a blocked stage for each delivery with a missing file, and read the records back."""
    output = Workspace.fresh(spark, "deliveries") / "blocked"
    return jobs.block_incomplete_deliveries(Tables(spark, folder)["csv_lines"], output)
