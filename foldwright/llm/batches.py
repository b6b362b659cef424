"""Helpers for running NumPy and Arrow code inside Spark tasks."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping
from functools import cache
from pathlib import Path
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import foldwright
from foldwright.runtime import new_shared_path
from foldwright.sources.storage import Location

Columns = Mapping[str, Any]

# Approximate text chunk size, chosen so that the working arrays fit in the CPU cache.
CHUNK_BYTES = 256 << 10


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each partition's batches. It yields one column mapping per output batch."""
    arrow_schema = _prepare_arrow_udf(df, schema)
    return df.mapInArrow(
        lambda batches: (
            pa.record_batch(dict(cols), arrow_schema) for cols in func(batches)
        ),
        schema,
    )


def map_text_chunks(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Apply ``func`` to chunks of whole rows, each with about ``chunk_bytes`` of ``text``."""

    def process_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            yield from map(func, iter_text_chunks(batch, chunk_bytes))

    return map_partitions(df, process_chunks, schema)


def map_groups(
    df: DataFrame, keys: list[str], func: Callable[[pa.Table], Columns], schema: str
) -> DataFrame:
    """Apply ``func`` to each group. The caller must keep group sizes bounded."""
    arrow_schema = _prepare_arrow_udf(df, schema)
    return df.groupBy(*keys).applyInArrow(
        lambda rows: pa.table(func(rows), arrow_schema), schema
    )


def map_cogroups(
    left_df: DataFrame,
    right_df: DataFrame,
    key: str,
    func: Callable[[pa.Table, pa.Table], Columns],
    schema: str,
) -> DataFrame:
    """Cogroup two DataFrames by key and apply ``func``. The caller must bound group sizes."""
    arrow_schema = _prepare_arrow_udf(left_df, schema)
    cogrouped = left_df.groupBy(key).cogroup(right_df.groupBy(key))
    return cogrouped.applyInArrow(
        lambda lhs, rhs: pa.table(func(lhs, rhs), arrow_schema), schema
    )


def iter_text_chunks[Rows: (pa.RecordBatch, pa.Table)](
    rows: Rows, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[Rows]:
    """Slice rows into chunks whose ``text`` exceeds ``chunk_bytes`` by at most one row."""
    sizes = pc.binary_length(rows["text"]).to_numpy().astype(np.int64) + 1
    _, chunk_starts, row_counts = np.unique(
        start_offsets(sizes) // chunk_bytes, return_index=True, return_counts=True
    )
    return map(rows.slice, chunk_starts, row_counts)


def start_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive segments (the exclusive prefix sum of ``sizes``)."""
    return np.cumsum(sizes) - sizes


def ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``sizes``."""
    return np.repeat(starts - start_offsets(sizes), sizes) + np.arange(sizes.sum())


def widen_windows(
    values: np.ndarray,
    width: int,
    target_width: int,
    combine: Callable[..., np.ndarray],
) -> np.ndarray:
    """Widen sliding-window aggregates from ``width`` to ``target_width`` by repeated doubling."""
    while width < target_width:
        step = min(width, target_width - width)
        values = combine(values[:-step], values[step:])
        width = width + step
    return values


def to_list_array(values: np.ndarray, sizes: np.ndarray) -> pa.ListArray:
    """Split a flat array into consecutive Arrow lists of the given sizes."""
    return pa.ListArray.from_arrays(
        np.append(0, np.cumsum(sizes)).astype(np.int32), values
    )


def _prepare_arrow_udf(df: DataFrame, schema: str) -> pa.Schema:
    _ship_library(df.sparkSession.sparkContext)
    return to_arrow_schema(StructType.fromDDL(schema))


@cache
def _ship_library(context: SparkContext) -> None:
    """Make this library importable on executors where it is not installed."""
    package_dir = Path(foldwright.__file__).parent
    if not package_dir.is_dir():
        return  # Imported from an archive that Spark has already distributed.
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for source in package_dir.rglob("*.py"):
            archive.writestr(
                str(source.relative_to(package_dir.parent)), source.read_bytes()
            )
    spark = SparkSession.active()
    target = Location(spark, f"{new_shared_path(spark, 'library')}.zip")
    target.write_bytes(buffer.getvalue())
    context.addPyFile(target.qualified_uri)
