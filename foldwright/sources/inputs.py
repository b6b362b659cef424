"""The three inputs of a stage: train rows, test rows and the submission template."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwright.errors import InvalidDataError
from foldwright.functions.sql import aliased_columns, quoted
from foldwright.operators.deliveries import with_column_roles
from foldwright.operators.layout import escape_feature_names
from foldwright.runtime import create_dataframe
from foldwright.settings import FOLD_COUNT
from foldwright.sources.storage import Location

_INPUT_NAMES = ("train", "test", "template")
_VALIDATION_CHECKS = {
    "unmatched_template_ids": "sum(abs(test_count - template_count))",
    "bad_targets": "sum(train_count - negative_count - positive_count)",
    "absent_classes": """int(count_if(negative_count > 0) = 0)
        + int(count_if(positive_count > 0) = 0)""",
}
# Inputs that fail these checks can be audited, but cannot be joined on id for training.
_ID_CHECKS = {
    "null_ids": "sum(if(id IS NULL, train_count + test_count, 0))",
    "repeated_ids": """sum(if(id IS NULL, 0,
        greatest(train_count - 1, 0) + greatest(test_count - 1, 0)))""",
}
AUDIT_CHECKS = tuple(_VALIDATION_CHECKS)
TRAINING_CHECKS = (*_VALIDATION_CHECKS, *_ID_CHECKS, "small_classes")


@dataclass(frozen=True)
class ColumnRoles:
    """The original id and target column names, and the column order for submissions."""

    id_column: str
    target_column: str
    template_columns: tuple[str, ...]


@dataclass(frozen=True)
class Inputs:
    """The three input tables, with standardized ``id`` and ``target`` column names."""

    train: DataFrame
    test: DataFrame
    template: DataFrame
    roles: ColumnRoles

    @classmethod
    def from_tables(
        cls,
        train_df: DataFrame,
        test_df: DataFrame,
        template_df: DataFrame,
        id_column: str | None = None,
        target_column: str | None = None,
    ) -> Inputs:
        """Infer column roles and standardize the tables. Explicit names must match inferred ones."""
        roles = infer_roles(
            train_df.sparkSession,
            train_df.columns,
            test_df.columns,
            template_df.columns,
        )
        for expected, inferred in (
            (id_column, roles.id_column),
            (target_column, roles.target_column),
        ):
            if expected not in (None, inferred):
                raise InvalidDataError(
                    f"the headers give {inferred!r} the role meant for {expected!r}"
                )
        return cls(
            standardize_columns(train_df, roles.id_column, roles.target_column),
            standardize_columns(test_df, roles.id_column),
            template_df.selectExpr(f"{quoted(roles.id_column)} AS id"),
            roles,
        )

    def stored_in(self, output_dir: Location) -> Inputs:
        """Return a Parquet-backed copy, for inputs that are expensive to read repeatedly."""
        tables = {"train": self.train, "test": self.test, "template": self.template}
        return replace(
            self, **{name: (output_dir / name).store(df) for name, df in tables.items()}
        )

    def checks(self, fold_count: int = FOLD_COUNT) -> DataFrame:
        """Return one row with table row counts and each check's violation count. Uses one shuffle."""
        combined_df = (
            self.train.selectExpr("id", "target", "'train' AS side")
            .unionByName(self.test.selectExpr("id", "'test' AS side"), True)
            .unionByName(self.template.selectExpr("id", "'template' AS side"), True)
        )
        count_exprs = {
            **{f"{name}_count": f"count_if(side = '{name}')" for name in _INPUT_NAMES},
            "negative_count": "count_if(target = 0)",
            "positive_count": "count_if(target = 1)",
        }
        small_classes_expr = " + ".join(
            f"int(sum({label}_count) BETWEEN 1 AND {fold_count - 1})"
            for label in ("negative", "positive")
        )
        check_columns = aliased_columns(
            **_VALIDATION_CHECKS, **_ID_CHECKS, small_classes=small_classes_expr
        )
        return (
            combined_df.groupBy("id")
            .agg(*aliased_columns(**count_exprs))
            .agg(
                *aliased_columns(**{name: f"sum({name})" for name in count_exprs}),
                *check_columns,
            )
            .fillna(0)
        )

    def validate(
        self, check_names: Sequence[str] = AUDIT_CHECKS, fold_count: int = FOLD_COUNT
    ) -> dict[str, int]:
        """Return the counts from :meth:`checks`, or raise with every requested check that failed."""
        counts = self.checks(fold_count).first().asDict()
        if violations := {name: counts[name] for name in check_names if counts[name]}:
            details = ", ".join(f"{name}={count}" for name, count in violations.items())
            raise InvalidDataError(f"faults in the inputs: {details}", **violations)
        return counts


def infer_roles(
    spark: SparkSession,
    train_columns: Sequence[str],
    test_columns: Sequence[str],
    template_columns: Sequence[str],
) -> ColumnRoles:
    """Infer the id and target columns from the three headers, or raise if they are incompatible."""
    headers_df = create_dataframe(
        spark,
        [{"train": train_columns, "test": test_columns, "sample": template_columns}],
        "train array<string>, test array<string>, sample array<string>",
    )
    (inferred,) = with_column_roles(headers_df).collect()
    if inferred.verdict != "ok":
        raise InvalidDataError(
            f"the three headers do not fit together: {inferred.verdict}"
        )
    return ColumnRoles(
        inferred.id_column, inferred.target_column, tuple(template_columns)
    )


def standardize_columns(
    df: DataFrame, id_column: str, target_column: str | None = None
) -> DataFrame:
    """Rename columns to the standard layout. Target values other than 0 or 1 become null."""
    role_by_column = {id_column: "id", target_column: "target"}
    feature_names = iter(
        escape_feature_names(
            [name for name in df.columns if name not in role_by_column]
        )
    )
    renamed_df = df.toDF(
        *(role_by_column.get(name) or next(feature_names) for name in df.columns)
    )
    if "target" not in renamed_df.columns:
        return renamed_df
    label_expr = "CASE try_cast(target AS DOUBLE) WHEN 0 THEN 0 WHEN 1 THEN 1 END"
    return renamed_df.withColumn("target", F.expr(label_expr))
