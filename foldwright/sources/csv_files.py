"""Strict CSV reader that infers types from all rows. Malformed files are rejected entirely.

Files are read as text and parsed with the same rules as stored CSV lines (``functions.csv_text``).
Spark's built-in reader would silently drop extra fields, rename duplicate columns and repair
malformed quotes.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from foldwright.errors import InvalidDataError, MissingInputsError
from foldwright.functions import csv_text
from foldwright.functions.sql import literal, aliased_columns, literal_at
from foldwright.operators.deliveries import FILES
from foldwright.operators.ordering import with_running_totals
from foldwright.runtime import map_concurrently, materialize
from foldwright.sources.inputs import Inputs
from foldwright.sources.storage import Location

# Additional null tokens used by spreadsheet and database exports.
EXPORT_MISSING_TOKENS = ("#N/A", "<NA>", "n/a", "nan", "NULL")

_DELIVERED_TYPE = "delivered_type"


@dataclass(frozen=True)
class Dialect:
    """Parsing options for files that go beyond plain CSV.

    ``multi_line`` allows line breaks in quoted fields, at the cost of a shuffle.
    ``padded_numbers`` allows whitespace around numbers; text is never trimmed.
    """

    multi_line: bool = False
    padded_numbers: bool = True
    more_missing_tokens: tuple[str, ...] = EXPORT_MISSING_TOKENS


class CsvInputFiles:
    """The three input files, each resolved from the first search directory that contains it."""

    def __init__(
        self, spark: SparkSession, *search_dirs: str, dialect: Dialect = Dialect()
    ):
        self.dialect = dialect
        self.files: dict[str, Location] = {}
        for table, file_name in FILES.items():
            candidates = (
                Location(spark, directory) / file_name for directory in search_dirs
            )
            if location := next(filter(Location.exists, candidates), None):
                self.files[table] = location

    def load(
        self, id_column: str | None = None, target_column: str | None = None
    ) -> Inputs:
        """Read the files and infer the id and target columns."""
        if missing_files := [
            file_name for table, file_name in FILES.items() if table not in self.files
        ]:
            raise MissingInputsError(missing_files, **self._sample_shape())
        tables = read_typed([self.files[table] for table in FILES], self.dialect)
        return Inputs.from_tables(*tables, id_column, target_column)

    def _sample_shape(self) -> dict[str, list[str] | int]:
        if "sample" not in self.files:
            return {}
        try:
            sample = ParsedCsvFile.read(self.files["sample"], self.dialect)
        except InvalidDataError:
            return {}
        return {"sample_columns": sample.names, "sample_count": sample.rows.count()}


@dataclass(frozen=True)
class ParsedCsvFile:
    """A file's column ``names``, and its data ``rows`` as arrays of unquoted ``fields``."""

    names: list[str]
    rows: DataFrame

    @classmethod
    def read(cls, file: Location, dialect: Dialect) -> ParsedCsvFile:
        """Read a file, or a directory of part files that all start with the same header."""
        records_df = _read_records(file, dialect)
        header, column_names = _read_validated_header(records_df, file.name, dialect)
        fields = aliased_columns(fields=csv_text.split_fields("text"))
        return cls(
            column_names, records_df.filter(F.col("text") != header).select(*fields)
        )


def read_typed(
    files: Sequence[Location], dialect: Dialect = Dialect()
) -> list[DataFrame]:
    """Read CSV files into typed DataFrames. See :func:`cast_to_inferred_types`."""
    parsed_files = map_concurrently(
        files[0].spark, lambda file: ParsedCsvFile.read(file, dialect), files
    )
    return cast_to_inferred_types(parsed_files, dialect)


def cast_to_inferred_types(
    files: Sequence[ParsedCsvFile], dialect: Dialect
) -> list[DataFrame]:
    """Cast each column to the narrowest type that fits its values across all files.

    Spark's schema inference keeps ``NA`` as text and treats columns with ``inf`` as non-numeric.
    """
    type_masks_df = reduce(
        DataFrame.union,
        (_infer_column_types(*entry, dialect) for entry in enumerate(files)),
    )
    type_masks_df = type_masks_df.select(
        "*", *aliased_columns(shared="bit_or(seen) OVER (PARTITION BY name)")
    )
    types_df = type_masks_df.selectExpr(
        "file_no", "name", *map(csv_text.infer_column_type, ("seen", "shared"))
    )
    file_types, common_types = {}, {}
    for file_no, name, file_type, common_type in types_df.collect():
        file_types[file_no, name], common_types[name] = file_type, common_type

    def cast_column(file_no: int, position: int, name: str) -> Column:
        data_type = common_types.get(name, "double")
        field_expr = _normalize_field(
            f"get(fields, {position})", dialect, is_number=data_type != "string"
        )
        metadata = {_DELIVERED_TYPE: file_types.get((file_no, name), "double")}
        return F.expr(csv_text.strict_cast(field_expr, data_type)).alias(
            name, metadata=metadata
        )

    return [
        file.rows.select(
            *(cast_column(file_no, *entry) for entry in enumerate(file.names))
        )
        for file_no, file in enumerate(files)
    ]


def delivered_type(field: StructField) -> str:
    """Return a column's type in its source file, before type widening across files."""
    return field.metadata.get(_DELIVERED_TYPE, field.dataType.simpleString())


def _read_records(file: Location, dialect: Dialect) -> DataFrame:
    """Read non-empty records as ``text``, with their source ``file`` and position (``place``)."""
    lines_df = file.spark.read.text(
        file.uri, lineSep="\n" if dialect.multi_line else None
    ).select(
        *aliased_columns(
            file="_metadata.file_path",
            block="_metadata.file_block_start",
            serial="monotonically_increasing_id()",
            text="value",
        )
    )
    if dialect.multi_line:
        return _merge_multiline_records(materialize(lines_df), file.name).filter(
            "text != ''"
        )
    return lines_df.filter("text != ''").select(
        "file", "text", *aliased_columns(place="struct(block, serial)")
    )


def _merge_multiline_records(lines_df: DataFrame, file_name: str) -> DataFrame:
    """Merge lines into records. A line starts a record if an even number of quotes precede it.

    This needs only running totals, so even a single large file is read in parallel.
    """
    quote_count_expr = """length(text) - length(replace(text, '"'))"""
    file_quotes_df = lines_df.groupBy("file").agg(
        *aliased_columns(quotes=f"sum({quote_count_expr})")
    )
    if not file_quotes_df.filter("quotes % 2 = 1").isEmpty():
        raise InvalidDataError(f"{file_name} has an unclosed quote")
    window_args = ["file"], "block", "serial"
    running_quotes_df = with_running_totals(
        lines_df, *window_args, quotes=quote_count_expr
    )
    numbered_df = with_running_totals(
        running_quotes_df,
        *window_args,
        place=f"1 - (quotes - ({quote_count_expr})) % 2",
    )
    concat_expr = "array_join(sort_array(collect_list(struct(block, serial, text))).text, chr(10))"
    text_expr = rf"regexp_replace({concat_expr}, r'\r\z', '')"
    return materialize(
        numbered_df.groupBy("file", "place").agg(*aliased_columns(text=text_expr))
    )


def _read_validated_header(
    records_df: DataFrame, file_name: str, dialect: Dialect
) -> tuple[str, list[str]]:
    """Validate the header and all records, then return the header text and column names."""
    well_quoted_expr = csv_text.is_well_quoted(
        "text", stray_quotes=not dialect.multi_line
    )
    field_count_expr = f"size({csv_text.split_fields('text')})"
    headers = (
        records_df.groupBy("file")
        .agg(
            *aliased_columns(
                header="min_by(text, place)",
                sound=f"min({well_quoted_expr})",
                width=f"max({field_count_expr})",
            )
        )
        .groupBy("header")
        .agg(*aliased_columns(parts="count(*)", sound="min(sound)", width="max(width)"))
        .select("*", *aliased_columns(names=csv_text.split_fields("header")))
        .take(2)
    )
    if len(headers) != 1:
        reason = "parts with different headers" if headers else "no header"
        raise InvalidDataError(f"{file_name} has {reason}")
    (summary,) = headers
    if not summary.sound:
        hint = (
            ""
            if dialect.multi_line
            else "; if fields span lines, read it as multi-line"
        )
        raise InvalidDataError(f"{file_name} has an unclosed or stray quote{hint}")
    if len(set(summary.names)) < len(summary.names):
        raise InvalidDataError(f"{file_name} repeats a name in its header")
    if summary.width > len(summary.names):
        raise InvalidDataError(f"a row of {file_name} has more fields than its header")
    if records_df.filter(F.col("text") == summary.header).count() > summary.parts:
        raise InvalidDataError(f"{file_name} repeats its header among its rows")
    return summary.header, summary.names


def _infer_column_types(
    file_no: int, file: ParsedCsvFile, dialect: Dialect
) -> DataFrame:
    return (
        file.rows.selectExpr("posexplode(fields) AS (place, field)")
        .select(
            "place",
            *aliased_columns(field=_normalize_field("field", dialect, is_number=True)),
        )
        .groupBy("place")
        .agg(*aliased_columns(seen=f"bit_or({csv_text.field_type_bit('field')})"))
        .select(
            "seen",
            *aliased_columns(
                file_no=str(file_no), name=literal_at(file.names, "place")
            ),
        )
    )


def _normalize_field(field_expr: str, dialect: Dialect, is_number: bool) -> str:
    """Build a SQL expression that applies the dialect's null tokens and numeric trimming."""
    value_expr = (
        csv_text.trim_numeric_field(field_expr)
        if is_number and dialect.padded_numbers
        else field_expr
    )
    null_tokens = ", ".join(map(literal, ("", *dialect.more_missing_tokens)))
    return f"if({field_expr} IN ({null_tokens}), NULL, {value_expr})"
