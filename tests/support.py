"""Shared test helpers."""

from __future__ import annotations

import contextlib
import importlib.util
import io
import itertools
import math
import re
from collections.abc import Callable, Hashable, Iterable, Sequence
from datetime import datetime
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from foldwright.queries import get_query_catalogue
from foldwright.runtime import create_dataframe


def get_queries_with_sql() -> dict[str, tuple[Callable, str]]:
    """Return the catalogue queries that have a statement in their sibling ``_sql`` module."""
    queries = {}
    for name, query in get_query_catalogue().items():
        module_name = f"{query.__module__}_sql"
        sql_module = importlib.util.find_spec(module_name) and importlib.import_module(
            module_name
        )
        if statement := getattr(sql_module, name.upper(), None):
            queries[name] = query, statement
    return queries


def run_sql(statement: str, data_dir: str | Path) -> pa.Table:
    """Run a DuckDB SQL statement against the Parquet tables in a directory."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            if path.stem in statement:
                files = path / "*.parquet" if path.is_dir() else path
                connection.execute(
                    f"CREATE TABLE {path.stem} AS FROM read_parquet('{files}')"
                )
        return connection.sql(statement).to_arrow_table()


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that column names, types and rows match, ignoring row order and rounding error."""
    assert actual.column_names == expected.column_names
    assert [_type_name(c) for c in actual.schema] == [
        _type_name(c) for c in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(
        _sorted_rows(actual), _sorted_rows(expected), strict=True
    ):
        assert all(
            map(_is_close, actual_row, expected_row)
        ), f"{actual_row} is not {expected_row}"


def table(spark: SparkSession, schema: str, values: Iterable[Sequence]) -> DataFrame:
    """Create a small DataFrame from tuples and a DDL schema."""
    struct = StructType.fromDDL(schema)
    return create_dataframe(
        spark, [dict(zip(struct.names, row, strict=True)) for row in values], struct
    )


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan printed by ``explain``."""
    with contextlib.redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def get_shuffle_partition_counts(df: DataFrame) -> list[int]:
    """Return the partition count of each hash-partitioned shuffle in the plan, earliest first."""
    return [
        int(count)
        for count in re.findall(
            r"hashpartitioning\(.*, (\d+)\),", get_physical_plan(df)
        )
    ]


def make_stored_runs(
    spark: SparkSession, row_count: int
) -> tuple[DataFrame, DataFrame]:
    """Build training data and OOF predictions for three runs: distinct, half tied and constant."""
    train = spark.range(row_count, numPartitions=3).selectExpr(
        "id",
        "int(id % 5) AS fold",
        "int(pmod(hash(id), 2)) AS target",
        "string(id % 3) AS word",
        "if(id % 7 = 0, NULL, 'some') AS note",
    )
    oof = train.selectExpr(
        "*", "(pmod(hash(id, 1), 1000000) / 1e6 + 0.3D * target) / 1.3D AS score"
    ).selectExpr(
        "id",
        "fold",
        "target",
        """stack(3, 'distinct', score, 'half tied', if(id % 2 = 0, 0.5D, score), 'constant', 0.25D)
            AS (experiment_id, prediction)""",
    )
    return train, oof


def snapshot_files(directory: str | Path) -> dict[Path, bytes]:
    """Read every file under a directory so that tests can later verify nothing changed."""
    return {
        path: path.read_bytes() for path in Path(directory).rglob("*") if path.is_file()
    }


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect a DataFrame's rows as sorted tuples."""
    selected = df.select(*columns) if columns else df
    return sorted(map(tuple, selected.collect()), key=_row_key)


def pairwise_auc(targets, predictions) -> float | None:
    """Compute a reference AUC by ranking each positive against the negatives."""
    targets = np.asarray(targets)
    predictions = np.asarray(predictions, dtype=float)
    positives = predictions[targets == 1]
    negatives = np.sort(predictions[targets == 0])
    if not len(positives) or not len(negatives):
        return None
    num_lower = np.searchsorted(negatives, positives, "left")
    num_lower_or_tied = np.searchsorted(negatives, positives, "right")
    return float(
        (num_lower + num_lower_or_tied).sum() / 2 / len(positives) / len(negatives)
    )


def brute_force_connected_components[Node: Hashable](
    nodes: Iterable[Node], has_edge: Callable[[Node, Node], bool]
) -> dict[Node, Node]:
    """Map each node to the smallest node in its connected component by checking all pairs."""
    root = {node: node for node in nodes}
    for u, v in itertools.combinations(root, 2):
        if root[u] != root[v] and has_edge(u, v):
            low, high = sorted((root[u], root[v]))
            root.update({node: low for node in root if root[node] == high})
    return root


def _type_name(field: pa.Field) -> str:
    data_type = field.type
    if pa.types.is_list(data_type):
        return f"list of {data_type.value_type}"
    return "timestamp" if pa.types.is_timestamp(data_type) else str(data_type)


def _sorted_rows(table: pa.Table) -> list[tuple]:
    """Sort rows by non-double columns first, so floating-point error cannot reorder them."""
    column_order = sorted(
        range(table.num_columns), key=lambda i: table.schema.types[i] == pa.float64()
    )
    records = zip(*(column.to_pylist() for column in table.columns), strict=True)
    return sorted(records, key=lambda row: _row_key([row[i] for i in column_order]))


def _row_key(row) -> list:
    return [(value is None, value) for value in row]


def _is_close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(a) and math.isnan(b)
        )
    if isinstance(a, datetime) and isinstance(b, datetime):
        return a.timestamp() == b.timestamp()
    return a == b
