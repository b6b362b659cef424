"""Reader for the directory of standard Parquet tables used by the built-in queries."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from foldwright.errors import MissingInputsError
from foldwright.operators.folds import with_folds
from foldwright.runtime import create_dataframe
from foldwright.sources.inputs import Inputs, ColumnRoles, standardize_columns
from foldwright.sources.schemas import TABLE_SCHEMAS
from foldwright.sources.storage import Location

# Maximum input size per streaming micro-batch.
BATCH_BYTES = 4 << 30


@dataclass(frozen=True)
class Tables:
    """Reads table ``name`` from the file or directory ``name.parquet``.

    The ID and target columns may be None only for :meth:`inputs`, which infers them from headers.
    """

    spark: SparkSession
    folder: str
    id_column: str | None = "id"
    target_column: str | None = "addicted_label"

    def __getitem__(self, name: str) -> DataFrame:
        """Read a table with its predefined schema, if any, to avoid a schema inference job."""
        if name not in TABLE_SCHEMAS:
            return self.with_all_columns(name)
        return self.spark.read.schema(TABLE_SCHEMAS[name]).parquet(
            self._location(name).uri
        )

    def with_all_columns(self, name: str) -> DataFrame:
        """Read a table with the schema inferred from its files."""
        return self.spark.read.parquet(self._location(name).uri)

    def or_empty(self, name: str) -> DataFrame:
        """Read a standard table, or return an empty DataFrame if it does not exist."""
        if self._location(name).exists():
            return self[name]
        return create_dataframe(self.spark, [], TABLE_SCHEMAS[name])

    def stream(self, name: str) -> DataFrame:
        """Read a table as a file stream. Test rows use the train schema without the target."""
        schema = (
            TABLE_SCHEMAS.get(name)
            or self["train_rows"].drop(self.target_column).schema
        )
        reader = self.spark.readStream.schema(schema)
        # Use a glob so the source can be either a single file or a directory.
        path = f"{self.folder}/{{{name}.parquet}}"
        return reader.option("maxBytesPerTrigger", BATCH_BYTES).parquet(path)

    @cached_property
    def train(self) -> DataFrame:
        return standardize_columns(
            self["train_rows"], self.id_column, self.target_column
        )

    @cached_property
    def test(self) -> DataFrame:
        return standardize_columns(self["test_rows"], self.id_column)

    @cached_property
    def template(self) -> DataFrame:
        return standardize_columns(
            self["submission_template"].select(self.id_column), self.id_column
        )

    @cached_property
    def folded(self) -> DataFrame:
        """Train rows joined to their stored fold assignments, excluding unassigned rows."""
        return with_folds(self.train, self["fold_assignments"])

    @cached_property
    def roles(self) -> ColumnRoles:
        columns = tuple(self["submission_template"].columns)
        return ColumnRoles(self.id_column, self.target_column, columns)

    def inputs(self) -> Inputs:
        """Load the train, test and template tables and validate that their headers agree."""
        names = ("train_rows", "test_rows", "submission_template")
        if missing := [
            f"{name}.parquet" for name in names if not self._location(name).exists()
        ]:
            raise MissingInputsError(missing)
        dfs = (self[name] for name in names)
        return Inputs.from_tables(*dfs, self.id_column, self.target_column)

    def _location(self, name: str) -> Location:
        return Location(self.spark, self.folder) / f"{name}.parquet"
