"""Write validated predictions in the submission template's format, with a metadata document.

A submission is a directory of CSV part files, so it can be written in parallel at any size. It
is moved to its final path only after it has been read back and verified against its source.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from foldwright.errors import InvalidDataError
from foldwright.functions.sql import aliased_columns, quoted
from foldwright.operators.checks import require_columns, require_passed
from foldwright.operators.documents import (
    METADATA_SUFFIX,
    SUBMISSION_PREFIX,
    submission_documents,
)
from foldwright.operators.joins import compare_row_counts, lookup_join, have_same_rows
from foldwright.operators.ledger import get_best_completed_run
from foldwright.operators.predictions import (
    EXPERIMENT_ID_EXPR,
    TEST_FILE_ENDING,
    check_prediction_files,
)
from foldwright.runtime import Record, create_dataframe, materialize
from foldwright.sources.csv_files import read_typed
from foldwright.sources.inputs import Inputs, ColumnRoles
from foldwright.sources.storage import Location, sanitize_name
from foldwright.sources.workspace import (
    Workspace,
    generate_candidate_names,
    utc_now_iso,
)
from foldwright.status import BLOCKED, COMPLETE

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


@dataclass(frozen=True)
class SubmissionSpec:
    """The test ids, template ids and template columns that a submission must match."""

    test: DataFrame
    template: DataFrame
    roles: ColumnRoles

    @classmethod
    def of(cls, inputs: Inputs) -> SubmissionSpec:
        return cls(inputs.test, inputs.template, inputs.roles)

    @property
    def schema(self) -> StructType:
        types = {
            self.roles.id_column: self.template.schema["id"].dataType,
            self.roles.target_column: DoubleType(),
        }
        return StructType(
            [StructField(name, types[name]) for name in self.roles.template_columns]
        )

    def read(self, submission: Location | None) -> DataFrame:
        """Read a submission, or return an empty DataFrame if it was blocked (``None``)."""
        spark = self.template.sparkSession
        if submission is None:
            return create_dataframe(spark, [], self.schema)
        return spark.read.csv(submission.uri, self.schema, **_CSV_OPTIONS)


def submit_files(
    workspace: Workspace,
    predictions: DataFrame,
    spec: SubmissionSpec,
    ledger: DataFrame,
) -> DataFrame:
    """Create a submission for every valid prediction file, batched into a few Spark jobs.

    Returns one row per file with its status and, if published, the metadata read from storage.
    """
    checks, published = _submit(workspace, predictions, spec, ledger)
    paths = [{"file_path": document["metadata_file"]} for document in published]
    stored_metadata = (
        submission_documents(workspace.submission_documents())
        .join(create_dataframe(workspace.spark, paths, "file_path string"), "file_path")
        .withColumnRenamed("source_prediction", "file_name")
        .drop("experiment_id")
    )
    return (
        checks.select("file_name", "experiment_id")
        .join(stored_metadata, "file_name", "left")
        .select(
            "*", *aliased_columns(status=f"if(readable, '{COMPLETE}', '{BLOCKED}')")
        )
    )


def submit_file(
    workspace: Workspace,
    predictions: DataFrame,
    file_name: str,
    spec: SubmissionSpec,
    ledger: DataFrame,
) -> Record:
    """Create a submission from the named file and return its metadata. Raise if it is invalid."""
    file_predictions = predictions.filter(F.col("file_name") == file_name)
    checks, published = _submit(workspace, file_predictions, spec, ledger)
    if not published:
        require_passed(checks.drop("experiment_id", "_slot"), file_name)
        raise InvalidDataError("the template's ids are not those of test")
    return published[0]


def submit_csv(
    workspace: Workspace, source: Location, spec: SubmissionSpec, ledger: DataFrame
) -> Record:
    """Create a submission from a CSV file containing the id and ``prediction`` columns."""
    (source_df,) = read_typed([source])
    require_columns(source_df, [spec.roles.id_column, "prediction"], source.name)
    id_type = spec.template.schema["id"].dataType
    predictions = source_df.select(
        F.lit(source.name).alias("file_name"),
        F.col(quoted(spec.roles.id_column)).try_cast(id_type).alias("id"),
        F.col("prediction").try_cast("double").alias("prediction"),
    )
    return submit_file(workspace, predictions, source.name, spec, ledger)


def submit_run(
    workspace: Workspace,
    predictions: DataFrame,
    experiment_id: str,
    spec: SubmissionSpec,
    ledger: DataFrame,
) -> Record:
    """Create a submission from a run's test predictions."""
    return submit_file(
        workspace, predictions, experiment_id + TEST_FILE_ENDING, spec, ledger
    )


def submit_best(
    workspace: Workspace,
    predictions: DataFrame,
    spec: SubmissionSpec,
    ledger: DataFrame,
) -> Record:
    """Submit the best completed run, with no fallback if its file is missing or invalid."""
    best_run_id = get_best_completed_run(ledger)
    if best_run_id is None:
        raise InvalidDataError("the ledger has no completed run")
    return submit_run(workspace, predictions, best_run_id, spec, ledger)


def _submit(
    workspace: Workspace,
    predictions: DataFrame,
    spec: SubmissionSpec,
    ledger: DataFrame,
) -> tuple[DataFrame, list[Record]]:
    """Validate the files, publish the valid ones, and return the checks and new metadata."""
    # _slot identifies a file's staging partition. Materialize the checks to keep it stable.
    id_columns = aliased_columns(
        experiment_id=EXPERIMENT_ID_EXPR, _slot="monotonically_increasing_id()"
    )
    checks = materialize(
        check_prediction_files(predictions, spec.test).select("*", *id_columns)
    )
    valid_files = checks.filter("passed").select("file_name", "experiment_id", "_slot")
    if valid_files.isEmpty() or not have_same_rows(
        spec.test.select("id"), spec.template.select("id")
    ):
        return checks, []

    column_mapping = {
        spec.roles.id_column: "id",
        spec.roles.target_column: "prediction",
    }
    submission_df = lookup_join(
        predictions, valid_files.drop("experiment_id"), ["file_name"]
    ).select(
        *aliased_columns(
            **{name: column_mapping[name] for name in spec.roles.template_columns}
        ),
        "_slot",
    )
    run_expr = "struct(model, feature_version, full_oof_auc AS oof_auc, random_state, fold_version)"
    run_metadata = ledger.select("experiment_id", *aliased_columns(run=run_expr))
    with workspace.staging() as staging:
        summaries = _write_and_verify(submission_df, staging, spec)
        entries = valid_files.join(summaries, "_slot").join(
            run_metadata, "experiment_id", "left"
        )
        published = [
            _publish(workspace, staging, entry.asDict(recursive=True))
            for entry in entries.toLocalIterator()
        ]
    return checks, published


def _write_and_verify(
    df: DataFrame, staging: Location, spec: SubmissionSpec
) -> DataFrame:
    """Write CSV partitioned by ``_slot``, verify the round trip, and summarise each partition."""
    sorted_df = df.sortWithinPartitions("_slot", quoted(spec.roles.id_column))
    sorted_df.write.partitionBy("_slot").csv(staging.uri, **_CSV_OPTIONS)
    written_df = staging.spark.read.csv(
        staging.uri, spec.schema.add("_slot", "long"), **_CSV_OPTIONS
    )
    target_col = quoted(spec.roles.target_column)
    summaries = materialize(
        compare_row_counts(written_df, df)
        .groupBy("_slot")
        .agg(
            *aliased_columns(
                intact="bool_and(left_count = right_count)",
                summary=f"""struct(min({target_col}) AS min, max({target_col}) AS max, avg({target_col}) AS mean,
                    sum(left_count) AS rows)""",
            )
        )
    )
    if not summaries.filter("NOT intact").isEmpty():
        raise InvalidDataError("a submission did not read back as it was written")
    return summaries


def _publish(workspace: Workspace, staging: Location, entry: Record) -> Record:
    def try_reserve_name(stem: str) -> bool:
        exists = (workspace / f"{stem}.csv").exists()
        return not exists and (workspace / (stem + METADATA_SUFFIX)).claim()

    stem = next(
        filter(
            try_reserve_name,
            generate_candidate_names(
                SUBMISSION_PREFIX + sanitize_name(entry["experiment_id"])
            ),
        )
    )
    (staging / f"_slot={entry['_slot']}").move_to(workspace / f"{stem}.csv")
    default_run_metadata = {
        **dict.fromkeys(("model", "feature_version", "oof_auc", "fold_version")),
        "random_state": workspace.settings.seed,
    }
    metadata = {
        "experiment_id": entry["experiment_id"],
        **(entry["run"] or default_run_metadata),
        "created_at": utc_now_iso(),
        "prediction_summary": entry["summary"],
        "source_prediction": entry["file_name"],
        "submission_file": f"{stem}.csv",
        "metadata_file": stem + METADATA_SUFFIX,
    }
    (workspace / metadata["metadata_file"]).write_json(metadata)
    return metadata
