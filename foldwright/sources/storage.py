"""Path and I/O helpers for small sidecar files on any Hadoop-compatible file system."""

from __future__ import annotations

import csv
import hashlib
import io
import json
import math
import re
import uuid
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import Any

from pyspark.sql import DataFrame, SparkSession

_NAME_LENGTH = 150


@dataclass(frozen=True)
class Location:
    """A file or directory path. Deletion is only available through :class:`ScratchDir`."""

    spark: SparkSession
    uri: str

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.uri.rstrip('/')}/{name}")

    @property
    def name(self) -> str:
        return self.uri.rstrip("/").rpartition("/")[2]

    @property
    def qualified_uri(self) -> str:
        """The fully qualified URI, including the scheme even for the default file system."""
        return self._file_system.makeQualified(self._path).toUri().toString()

    def exists(self) -> bool:
        return self._file_system.exists(self._path)

    def matching(self, pattern: str) -> list[Location]:
        """Return the locations under this directory that match a glob pattern, sorted by path."""
        statuses = self._file_system.globStatus((self / pattern)._path) or []
        return [
            Location(self.spark, uri)
            for uri in sorted(s.getPath().toString() for s in statuses)
        ]

    def claim(self) -> bool:
        """Create an empty file and return True, or return False if the path already exists."""
        return self._file_system.createNewFile(self._path)

    def move_to(self, target: Location) -> None:
        """Move this file or directory to ``target``, which must not already exist."""
        self._file_system.mkdirs(target._path.getParent())
        if target.exists() or not self._file_system.rename(self._path, target._path):
            raise FileExistsError(f"cannot move {self.uri} to {target.uri}")

    def store(self, df: DataFrame, partition_by: str | None = None) -> DataFrame:
        """Write a DataFrame as Parquet and read it back. The path must not already exist."""
        df.write.parquet(self.uri, mode="errorifexists", partitionBy=partition_by)
        return self.spark.read.schema(df.schema).parquet(self.uri)

    def read_text(self) -> str:
        stream = self._file_system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode("utf-8")
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        self.write_bytes(text.encode("utf-8"))

    def write_bytes(self, content: bytes) -> None:
        stream = self._file_system.create(self._path, True)
        try:
            stream.write(content)
        finally:
            stream.close()

    def read_json(self) -> dict[str, Any]:
        """Return the parsed JSON, or an empty dict if the file does not exist."""
        return json.loads(self.read_text()) if self.exists() else {}

    def write_json(self, document: Mapping[str, Any]) -> None:
        """Write standards-compliant JSON, replacing NaN and infinity with null."""
        self.write_text(
            json.dumps(_non_finite_to_none(document), indent=2, ensure_ascii=False)
            + "\n"
        )

    def read_csv(self) -> list[dict[str, str]]:
        """Read a CSV file into a list of dicts with string values."""
        return list(csv.DictReader(io.StringIO(self.read_text(), newline="")))

    def write_csv(
        self, columns: Sequence[str], rows: Iterable[Mapping[str, Any]]
    ) -> None:
        """Write rows to a single CSV file. The header is written even if there are no rows."""
        buffer = io.StringIO()
        writer = csv.DictWriter(buffer, columns, lineterminator="\n")
        writer.writeheader()
        writer.writerows(rows)
        self.write_text(buffer.getvalue())

    @cached_property
    def _path(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.uri)

    @cached_property
    def _file_system(self):
        return self._path.getFileSystem(self.spark._jsc.hadoopConfiguration())


class ScratchDir:
    """A uniquely named temporary directory that its owner can delete."""

    def __init__(self, parent: Location, prefix: str):
        self.location = parent / f"{prefix}-{uuid.uuid4().hex}"

    def remove(self) -> None:
        self.location._file_system.delete(self.location._path, True)

    def __enter__(self) -> Location:
        return self.location

    def __exit__(self, *exc_info: object) -> None:
        self.remove()


def sanitize_name(name: str) -> str:
    """Convert a name to a safe path segment, appending a hash if altered to avoid collisions."""
    sanitized = re.sub(r"[^A-Za-z0-9_.-]|\A[_.]", "-", name)[:_NAME_LENGTH]
    if name and sanitized == name:
        return name
    return f"{sanitized}-{hashlib.sha256(name.encode()).hexdigest()[:16]}"


def _non_finite_to_none(value: Any) -> Any:
    if isinstance(value, Mapping):
        return {key: _non_finite_to_none(item) for key, item in value.items()}
    if isinstance(value, list | tuple):
        return [_non_finite_to_none(item) for item in value]
    return None if isinstance(value, float) and not math.isfinite(value) else value
