"""Output directory layout for a pipeline stage.

::

    audit/         column, missing and train/test summaries (CSV); data and duplicate summaries
    folds/         the fold table of each fold version
    models/        per attempt: fold models, full model, importances, metadata
    oof/           out-of-fold predictions, partitioned by experiment_id
    predictions/   test predictions, partitioned by experiment_id
    experiments/   the ledger and the prediction correlation matrix
    submissions/   submission_<experiment>.csv, each with its _metadata.json
    reports/       Markdown reports
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from datetime import UTC, datetime
from itertools import count

from pyspark.sql import DataFrame, SparkSession

from foldwright.operators.documents import METADATA_SUFFIX, SUBMISSION_PREFIX
from foldwright.operators.predictions import TEST_FILE_ENDING
from foldwright.runtime import new_shared_path, create_dataframe
from foldwright.settings import Settings
from foldwright.sources.ledger_store import LedgerStore
from foldwright.sources.schemas import TABLE_SCHEMAS
from foldwright.sources.storage import Location, ScratchDir


@dataclass(frozen=True)
class Workspace:
    """An output directory and its job settings. Missing outputs are read as empty."""

    spark: SparkSession
    folder: str
    settings: Settings = field(default_factory=Settings)

    @classmethod
    def fresh(
        cls, spark: SparkSession, name: str, settings: Settings | None = None
    ) -> Workspace:
        """Create an empty workspace in the session's shared directory."""
        return cls(spark, new_shared_path(spark, name), settings or Settings())

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, self.folder) / name

    @property
    def ledger(self) -> LedgerStore:
        return LedgerStore(self / "experiments/ledger", self.settings.fold_count)

    @property
    def fold_table(self) -> Location:
        return self / "folds" / self.settings.fold_version

    @property
    def data_summary(self) -> Location:
        return self / "audit/data_summary.json"

    def staging(self) -> ScratchDir:
        """Return a staging directory for writing and validating outputs before publishing."""
        return ScratchDir(Location(self.spark, self.folder), "staging")

    def models_of(self, experiment_id: str) -> Location:
        return self / "models" / experiment_id

    def oof_of(self, experiment_id: str) -> Location:
        return self / "oof" / f"experiment_id={experiment_id}"

    def test_predictions_of(self, experiment_id: str) -> Location:
        return self / "predictions" / f"experiment_id={experiment_id}"

    def oof_predictions(self) -> DataFrame:
        """Return the out-of-fold predictions of all completed attempts."""
        return self._published("oof").select(
            "experiment_id", "id", "fold", "target", "prediction"
        )

    def test_predictions(self) -> DataFrame:
        """Return the test predictions of all completed attempts with a ``file_name`` column."""
        file_name_expr = f"concat(experiment_id, '{TEST_FILE_ENDING}') AS file_name"
        predictions_df = self._published("predictions")
        return predictions_df.selectExpr(
            file_name_expr, "id", "prediction", "experiment_id"
        )

    def submission_documents(self) -> DataFrame:
        """Return the relative path and raw JSON of each submission metadata file."""
        pattern = f"{SUBMISSION_PREFIX}*{METADATA_SUFFIX}"
        if not Location(self.spark, self.folder).matching(pattern):
            return self._empty("artifact_documents")
        return self.spark.read.text((self / pattern).uri, wholetext=True).selectExpr(
            "concat('submissions/', _metadata.file_name) AS file_path",
            "value AS json_text",
        )

    def _published(self, name: str) -> DataFrame:
        if not (self / name).exists():
            return self._empty("oof_predictions")
        df = self.spark.read.parquet((self / name).uri)
        # Override partition type inference so numeric-looking IDs stay strings.
        schema = df.drop("experiment_id").schema.add("experiment_id", "string")
        return self.spark.read.schema(schema).parquet((self / name).uri)

    def _empty(self, table_name: str) -> DataFrame:
        return create_dataframe(self.spark, [], TABLE_SCHEMAS[table_name])


def generate_candidate_names(name: str) -> Iterator[str]:
    """Yield ``name``, then variants with timestamp and counter suffixes to resolve collisions."""
    yield name
    timestamped_name = f"{name}_{datetime.now(UTC):%Y%m%d_%H%M%S}"
    yield timestamped_name
    yield from (f"{timestamped_name}_{suffix}" for suffix in count(2))


def utc_now_iso() -> str:
    """Return the current UTC time as an ISO 8601 string with second precision."""
    return datetime.now(UTC).isoformat(timespec="seconds")
