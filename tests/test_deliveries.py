"""Tests for the files written when deliveries are loaded or blocked."""

import math
from pathlib import Path

from foldwright.plans.audit import SUMMARY_COLUMNS
from foldwright.plans.deliveries import block_incomplete_deliveries, load_deliveries
from foldwright.sources.tables import Tables
from tests.support import rows


def test_writes_typed_tables_only_for_valid_deliveries(spark, awkward, folder):
    load_deliveries(Tables(spark, awkward)["csv_lines"], folder)
    files = rows(
        spark.read.parquet((folder / "files").uri), "delivery", "file_name", "layout"
    )
    layouts = {(delivery, name): layout for delivery, name, layout in files}
    assert {delivery for delivery, _ in layouts} == {"sound", "007", "a/b c"}
    assert not list(Path(folder.uri).glob("staging*"))

    def read_table(table_name, delivery):
        df = spark.read.parquet(
            (folder / table_name / layouts[delivery, f"{table_name}.csv"]).uri
        )
        return df.filter(df.delivery == delivery).drop("delivery")

    # Column x is inferred as double: train has only integers, but test contains infinity.
    assert read_table("train", "sound").dtypes == [
        ("k", "bigint"),
        ("x", "double"),
        ("y", "int"),
    ]
    assert rows(read_table("train", "sound")) == [(1, 5.0, 0), (2, None, 1)]
    assert rows(read_table("test", "sound")) == [(3, math.inf)]
    column_names = read_table("train", "a/b c").columns
    assert column_names == ["y", "k", "Age", "age_4", "delivery_5", "a.`b`, c", "_7"]

    validation_df = spark.read.parquet((folder / "verdicts").uri)
    assert dict(rows(validation_df, "delivery", "missing_files"))["../no test"] == [
        "test.csv"
    ]


def test_each_incomplete_delivery_gets_workspace_with_empty_audit_summaries(
    spark, awkward, folder
):
    block_incomplete_deliveries(Tables(spark, awkward)["csv_lines"], folder / "blocked")
    (blocked_dir,) = Path(folder.uri).iterdir()
    assert len(list(blocked_dir.iterdir())) == 3
    for workspace in blocked_dir.iterdir():
        assert {path.name for path in workspace.iterdir()} == {
            "audit",
            "experiments",
            "reports",
        }
        for name, columns in SUMMARY_COLUMNS.items():
            assert (workspace / f"audit/{name}.csv").read_text() == ",".join(
                columns
            ) + "\n"
