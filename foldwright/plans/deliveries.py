"""Batch jobs that load valid CSV deliveries and record those with missing files as blocked."""

from __future__ import annotations

import json
from itertools import batched

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from foldwright.errors import MissingInputsError
from foldwright.functions.csv_text import infer_column_type, parse_decimal, strict_cast
from foldwright.functions.sql import aliased_columns, quoted
from foldwright.operators import deliveries
from foldwright.operators.deliveries import FILE_KEYS, FILES
from foldwright.operators.joins import lookup_join
from foldwright.plans.audit import run_audit
from foldwright.plans.experiments import BASELINES
from foldwright.plans.stage import record_blocked_stage, run_stage
from foldwright.runtime import Record, map_concurrently, create_dataframe, materialize
from foldwright.settings import Settings
from foldwright.sources.csv_files import CsvInputFiles
from foldwright.sources.storage import Location, ScratchDir, sanitize_name
from foldwright.sources.workspace import Workspace
from foldwright.status import BLOCKED_DATA, COMPLETE, PARTIAL

# Number of layouts or deliveries fetched to the driver and processed per batch.
BATCH_SIZE = 64

STAGE_OUTCOME_SCHEMA = """status string, id_column string, target_column string,
    type_conflicts array<string>, completed_count int, oof_count bigint, oof_auc double,
    submission_count bigint"""

_TABLE_BY_FILE = {
    FILES["train"]: "train",
    FILES["test"]: "test",
    FILES["sample"]: "template",
}
_BLOCKED_DOCUMENT_SCHEMA = """delivery string, status string, missing_files array<string>,
    sample_columns array<string>, sample_count bigint"""


def validate_deliveries(lines: DataFrame) -> DataFrame:
    """Return one row per delivery with its column roles and first validation failure, if any."""
    roles = materialize(
        deliveries.with_column_roles(deliveries.delivery_headers(lines))
    )
    counts = deliveries.row_counts(
        lines, roles.filter("verdict = 'ok'"), missing_ids_match=False
    )
    status_expr = f"""CASE
        WHEN verdict = 'missing_file' THEN '{BLOCKED_DATA}'
        WHEN verdict != 'ok' THEN 'BAD_SCHEMA'
        WHEN overlong_rows > 0 THEN 'BAD_LINES'
        WHEN unmatched_ids > 0 THEN 'BAD_TEMPLATE'
        WHEN NOT targets_valid THEN 'BAD_TARGET'
        ELSE '{COMPLETE}' END"""
    return roles.join(counts, "delivery", "left").select(
        "*", *aliased_columns(status=status_expr)
    )


def load_deliveries(lines: DataFrame, output: Location) -> DataFrame:
    """Write typed tables for valid deliveries and only the validation result for invalid ones.

    Files with the same columns and types share a layout and are written by a single job to
    ``<table>/<layout>/delivery=<name>``. The ``verdicts`` table records why each delivery was
    accepted or rejected, and ``files`` maps each file to its layout. Returns each delivery's
    status and written row counts.
    """
    validation_results = (output / "verdicts").store(validate_deliveries(lines))
    accepted = validation_results.filter(f"status = '{COMPLETE}'").select(
        "delivery", "target_column"
    )
    input_lines = lines.filter(F.col("file_name").isin(*FILES.values()))
    valid_lines = lookup_join(input_lines, accepted.select("delivery"), ["delivery"])
    file_schemas = (output / "files").store(_infer_file_schemas(valid_lines, accepted))

    with ScratchDir(output, "staging") as staging:
        rows = deliveries.get_file_rows(
            valid_lines, file_schemas.select(*FILE_KEYS, "layout")
        )
        staging.store(
            rows.select("delivery", "fields", "layout"), partition_by="layout"
        )
        layouts = (
            file_schemas.select("layout", "file_name", "columns")
            .distinct()
            .toLocalIterator()
        )
        for batch in batched(layouts, BATCH_SIZE):
            map_concurrently(
                output.spark,
                lambda layout: _write_typed_tables(layout, staging, output),
                batch,
            )

    count_columns = ("train_count", "test_count", "positive_count")
    return (
        validation_results.select("delivery", "status")
        .join(_count_written_rows(output), "delivery", "left")
        .selectExpr(
            "delivery",
            "status",
            *(
                f"if(status = '{COMPLETE}', coalesce({name}, 0), NULL) AS {name}"
                for name in count_columns
            ),
        )
    )


def run_delivery_stage(workspace: Workspace, delivery: CsvInputFiles) -> Record:
    """Run a delivery from CSV files to submission, or audit it and report why it is blocked.

    ``type_conflicts`` lists the features whose types differ between train and test.
    """
    with workspace.staging() as staging:
        inputs = delivery.load().stored_in(staging)
        counts = inputs.validate(fold_count=workspace.settings.fold_count)
        invalid_ids = counts["null_ids"] or counts["repeated_ids"]
        if invalid_ids or counts["small_classes"]:
            run_audit(workspace, inputs)
            outcome = {"status": "BAD_IDS" if invalid_ids else "SMALL_CLASS"}
        else:
            outcome = _summarize_stage_outcome(
                {step["step"]: step for step in run_stage(workspace, inputs)}
            )
    features = (workspace / "audit/train_test_summary.csv").read_csv()
    return outcome | {
        "id_column": inputs.roles.id_column,
        "target_column": inputs.roles.target_column,
        "type_conflicts": [
            row["feature"] for row in features if row["dtype"] != row["test_dtype"]
        ],
    }


def block_incomplete_deliveries(
    lines: DataFrame, output: Location, settings: Settings | None = None
) -> DataFrame:
    """Record a blocked stage in a separate workspace for each delivery with missing files.

    Returns each workspace's status document joined with the blocked plans from its ledger.
    """
    spark = output.spark

    def block_delivery(delivery: Row) -> None:
        folder = output / sanitize_name(delivery.delivery)
        workspace = Workspace(spark, folder.uri, settings or Settings())
        record_blocked_stage(workspace, MissingInputsError(**delivery.asDict()))

    for batch in batched(
        deliveries.find_incomplete_deliveries(lines).toLocalIterator(), BATCH_SIZE
    ):
        map_concurrently(spark, block_delivery, batch)
    if not output.exists():
        return create_dataframe(
            spark, [], f"{_BLOCKED_DOCUMENT_SCHEMA}, blocked_plans array<string>"
        )

    workspace_glob = Workspace(spark, (output / "*").uri)
    documents = spark.read.json(
        workspace_glob.data_summary.uri, _BLOCKED_DOCUMENT_SCHEMA, multiLine=True
    )
    blocked_plans = (
        spark.read.schema(workspace_glob.ledger.schema)
        .parquet(workspace_glob.ledger.folder.uri)
        .filter(f"status = '{BLOCKED_DATA}'")
        .groupBy(*aliased_columns(folder=_ancestor_folder_expr(3)))
        .agg(
            *aliased_columns(
                blocked_plans="sort_array(collect_set(planned_experiment_id))"
            )
        )
    )
    return (
        documents.select("*", *aliased_columns(folder=_ancestor_folder_expr(2)))
        .join(blocked_plans, "folder")
        .drop("folder")
    )


def _summarize_stage_outcome(steps: dict[str, Record]) -> Record:
    attempts = [steps[plan.planned_id] for plan in BASELINES]
    completed = [attempt for attempt in attempts if attempt["status"] == COMPLETE]
    best_attempt = max(completed, key=lambda attempt: attempt["oof_auc"], default={})
    all_complete = all(step["status"] == COMPLETE for step in steps.values())
    return {
        "status": COMPLETE if all_complete else PARTIAL,
        "completed_count": len(completed),
        "oof_count": best_attempt.get("row_count"),
        "oof_auc": best_attempt.get("oof_auc"),
        "submission_count": steps["submission"]["row_count"],
    }


def _ancestor_folder_expr(levels: int) -> str:
    """Return a SQL expression for the name of the folder ``levels`` above a row's source file."""
    return f"element_at(split(_metadata.file_path, '/'), {-1 - levels})"


def _infer_file_schemas(lines: DataFrame, accepted: DataFrame) -> DataFrame:
    """Return each file's schema as JSON (``columns``) and a ``layout`` hash of its name and schema.

    A column has the same type across a delivery's files, except for the target, which is a label
    in train and a probability in the template. Window partitions and aggregation groups are both
    bounded by the number of header columns.
    """
    type_flags_expr = "bit_or(seen) OVER (PARTITION BY delivery, column_name)"
    data_type_expr = f"""CASE WHEN column_name != target_column THEN {infer_column_type("shared")}
        WHEN file_name = '{FILES["train"]}' THEN 'label' ELSE 'double' END"""
    columns_expr = (
        "to_json(sort_array(collect_list(struct(column_no, column_name, data_type))))"
    )
    return (
        deliveries.profile_columns(lines)
        .join(accepted, "delivery")
        .select("*", *aliased_columns(shared=type_flags_expr))
        .select("*", *aliased_columns(data_type=data_type_expr))
        .groupBy(*FILE_KEYS)
        .agg(*aliased_columns(columns=columns_expr))
        .select("*", *aliased_columns(layout="md5(concat(file_name, columns))"))
    )


def _write_typed_tables(layout: Row, staging: Location, output: Location) -> None:
    """Cast and write one layout's rows, then read back train and test output to count them."""
    spark = output.spark
    table = _TABLE_BY_FILE[layout.file_name]
    columns = json.loads(layout.columns)
    names = _deduplicate_column_names([column["column_name"] for column in columns])
    cast_exprs = {}
    count_exprs = {f"{table}_count": "count(*)"}
    for index, (name, column) in enumerate(zip(names, columns, strict=True)):
        field_expr = f"get(fields, {index})"
        if column["data_type"] == "label":
            cast_exprs[name] = f"int({parse_decimal(field_expr)})"
            count_exprs["positive_count"] = f"count_if({quoted(name)} = 1)"
        else:
            cast_exprs[name] = strict_cast(field_expr, column["data_type"])

    reader = spark.read.schema("delivery string, fields array<string>, layout string")
    staged_df = reader.parquet(staging.uri).filter(F.col("layout") == layout.layout)
    typed_df = staged_df.select(*aliased_columns(**cast_exprs), "delivery")
    written_df = (output / table / layout.layout).store(
        typed_df, partition_by="delivery"
    )
    if table != "template":
        # An empty delivery name is read back as a null partition value.
        per_delivery = written_df.groupBy(
            *aliased_columns(delivery="coalesce(delivery, '')")
        )
        (output / "row_counts" / layout.layout).store(
            per_delivery.agg(*aliased_columns(**count_exprs))
        )


def _deduplicate_column_names(header: list[str]) -> list[str]:
    """Suffix duplicate, empty or reserved names with their position, ignoring case like Spark."""
    names, used_names = [], {"", "delivery"}
    for column_no, name in enumerate(header, start=1):
        while name.lower() in used_names:
            name += f"_{column_no}"
        used_names.add(name.lower())
        names.append(name)
    return names


def _count_written_rows(output: Location) -> DataFrame:
    schema = (
        "delivery string, train_count bigint, test_count bigint, positive_count bigint"
    )
    if not (output / "row_counts").exists():
        return create_dataframe(output.spark, [], schema)
    counts = output.spark.read.schema(schema).parquet((output / "row_counts/*").uri)
    return counts.groupBy("delivery").agg(
        *aliased_columns(**{n: f"sum({n})" for n in counts.columns[1:]})
    )
