"""Parse, profile and validate multiple deliveries of CSV files at once.

The input has one row per text line: ``delivery``, ``file_name``, ``line_no`` and ``line_text``.
Line 0 is the header, and a file without one is treated as missing. Lines are parsed map-side and
only counts or narrow keys are shuffled, so a single large file does not cause skew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from foldwright.functions.csv_text import (
    infer_column_type,
    field_type_bit,
    is_missing_token,
    parse_decimal,
    split_fields,
    strict_cast,
)
from foldwright.functions.sql import array, literal, aliased_columns, quoted
from foldwright.operators.joins import lookup_join

# The three files in a delivery, keyed by the column that holds each file's header.
FILES = {"train": "train.csv", "test": "test.csv", "sample": "sample_submission.csv"}
FILE_KEYS = ["delivery", "file_name"]

_FILE_PREDICATES = {table: f"file_name = '{name}'" for table, name in FILES.items()}


def parse_file_headers(lines: DataFrame) -> DataFrame:
    """Return one row per file with the column ``names`` from its header."""
    return lines.filter("line_no = 0").select(
        *FILE_KEYS, *aliased_columns(names=split_fields("line_text"))
    )


def parse_data_rows(lines: DataFrame) -> DataFrame:
    """Split each non-empty data line into ``fields``."""
    return lines.filter("line_no != 0 AND line_text != ''").select(
        *FILE_KEYS, "line_no", *aliased_columns(fields=split_fields("line_text"))
    )


def get_file_rows(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Return the data rows of the given files, joined with the metadata in ``files``."""
    return lookup_join(parse_data_rows(lines), files, FILE_KEYS)


def delivery_headers(lines: DataFrame) -> DataFrame:
    """Return one row per delivery with its three headers (null if absent) and ``missing_files``."""
    missing_files = array(
        f"if({table} IS NULL, '{name}', NULL)" for table, name in FILES.items()
    )
    return (
        parse_file_headers(lines)
        .unionByName(lines.select("delivery").distinct(), allowMissingColumns=True)
        .groupBy("delivery")
        .agg(
            *aliased_columns(
                **{
                    table: f"max(if({_FILE_PREDICATES[table]}, names, NULL))"
                    for table in FILES
                }
            )
        )
        .select("*", *aliased_columns(missing_files=f"array_compact({missing_files})"))
    )


def with_column_roles(headers: DataFrame) -> DataFrame:
    """Add a header validation ``verdict`` and, if ``ok``, the target, id and feature names.

    The target is the only train column missing from test. The id is the only column shared by
    the sample submission and test.
    """
    has_duplicate_names = " OR ".join(
        f"size(array_distinct({table})) < size({table})" for table in FILES
    )
    verdict = f"""CASE
        WHEN train IS NULL OR test IS NULL OR sample IS NULL THEN 'missing_file'
        WHEN {has_duplicate_names} THEN 'repeated_name'
        WHEN size(array_except(test, train)) > 0 THEN 'test_only_column'
        WHEN size(_targets) != 1 THEN 'target_unclear'
        WHEN size(_ids) != 1 THEN 'id_unclear'
        WHEN array_except(sample, _ids) != _targets THEN 'wrong_prediction_column'
        WHEN array_except(train, _targets) != test THEN 'order_differs'
        ELSE 'ok' END"""
    roles = {
        "target_column": "get(_targets, 0)",
        "id_column": "get(_ids, 0)",
        "feature_columns": "array_except(test, _ids)",
    }
    return (
        headers.select(
            "*",
            *aliased_columns(
                _targets="array_except(train, test)",
                _ids="array_intersect(sample, test)",
            ),
        )
        .select("*", *aliased_columns(verdict=verdict))
        .select(
            "*",
            *aliased_columns(
                **{
                    name: f"if(verdict = 'ok', {sql}, NULL)"
                    for name, sql in roles.items()
                }
            ),
        )
        .drop("_targets", "_ids")
    )


def profile_columns(lines: DataFrame) -> DataFrame:
    """Return missing and non-missing counts and a type bitmask (``seen``) per file and column.

    Rows are pre-aggregated by their sequence of field types, which has low cardinality per file.
    """
    column_stats = (
        parse_data_rows(lines)
        .groupBy(
            *FILE_KEYS,
            *aliased_columns(
                bits=f"transform(fields, field -> {field_type_bit('field')})"
            ),
        )
        .agg(*aliased_columns(size="count(*)"))
        .selectExpr("*", "posexplode_outer(bits) AS (place, bit)")
        .groupBy(*FILE_KEYS, "place")
        .agg(
            *aliased_columns(
                seen="bit_or(bit)", value_count="sum(if(bit = 0, 0, size))"
            )
        )
    )
    file_row_counts = (
        parse_data_rows(lines)
        .groupBy(*FILE_KEYS)
        .agg(*aliased_columns(row_count="count(*)"))
    )
    return (
        parse_file_headers(lines)
        .join(file_row_counts, FILE_KEYS, "left")
        .selectExpr(
            *FILE_KEYS, "row_count", "posexplode(names) AS (place, column_name)"
        )
        .join(column_stats, [*FILE_KEYS, "place"], "left")
        .fillna(0)
        .selectExpr(
            *FILE_KEYS,
            "place + 1 AS column_no",
            "column_name",
            "seen",
            "row_count - value_count AS missing_count",
            "value_count",
        )
    )


def column_types(lines: DataFrame) -> DataFrame:
    """Infer each column's type from all of its non-missing values in the file."""
    return profile_columns(lines).select(
        *FILE_KEYS,
        "column_no",
        "column_name",
        *aliased_columns(data_type=infer_column_type("seen")),
        "missing_count",
        "value_count",
    )


def typed_rows(lines: DataFrame, file_name: str, schema: StructType) -> DataFrame:
    """Parse files named ``file_name`` whose header matches ``schema`` into typed rows.

    Columns whose values fail to cast are listed in ``bad_fields``.
    """
    lines = lines.filter(f"file_name = {literal(file_name)}")
    files = parse_file_headers(lines).filter(
        f"names = {array(map(literal, schema.names))}"
    )
    cast_exprs, cast_error_exprs = {}, []
    for index, column in enumerate(schema):
        field = f"get(fields, {index})"
        cast_exprs[column.name] = strict_cast(field, column.dataType.simpleString())
        cast_failed = f"{quoted(column.name)} IS NULL AND NOT {is_missing_token(field)}"
        cast_error_exprs.append(f"if({cast_failed}, {literal(column.name)}, NULL)")
    bad_fields = f"array_compact({array(cast_error_exprs)})"
    return (
        get_file_rows(lines, files.drop("names"))
        .select("delivery", "line_no", "fields", *aliased_columns(**cast_exprs))
        .select(
            "*", *aliased_columns(field_count="size(fields)", bad_fields=bad_fields)
        )
        .drop("fields")
    )


def row_counts(
    lines: DataFrame, roles: DataFrame, missing_ids_match: bool
) -> DataFrame:
    """Count each delivery's rows and the rows that fail each load check.

    ``roles`` holds each delivery's three headers, ``id_column`` and ``target_column``. Ids are
    compared as strings. If ``missing_ids_match`` is set, all missing tokens count as the same id.
    """
    key_columns = {"train": "target_column", "test": "id_column", "sample": "id_column"}
    layouts = array(
        f"""struct('{FILES[table]}' AS file_name, size({table}) AS width,
            int(array_position({table}, {column}) - 1) AS key_place)"""
        for table, column in key_columns.items()
    )
    files = roles.selectExpr("delivery", f"inline({layouts})")
    id_text = f"if({is_missing_token('key')}, '', key)" if missing_ids_match else "key"
    is_train = _FILE_PREDICATES["train"]
    count_exprs = {
        **{f"{table}_count": f"count_if({_FILE_PREDICATES[table]})" for table in FILES},
        "overlong_rows": "count_if(size(fields) > width)",
        "missing_targets": f"count_if({is_train} AND {is_missing_token('key')})",
        "numeric_targets": "count(label)",
        "negative_count": "count_if(label = 0)",
        "positive_count": "count_if(label = 1)",
    }
    totals = (
        get_file_rows(lines, files)
        .select("*", *aliased_columns(key="coalesce(get(fields, key_place), '')"))
        .select(
            "*", *aliased_columns(label=f"if({is_train}, {parse_decimal('key')}, NULL)")
        )
        .groupBy("delivery", *aliased_columns(id=f"if({is_train}, NULL, {id_text})"))
        .agg(*aliased_columns(**count_exprs))
        .unionByName(roles.select("delivery"), allowMissingColumns=True)
        .groupBy("delivery")
        .agg(
            *aliased_columns(
                unmatched_ids="coalesce(sum(abs(test_count - sample_count)), 0)",
                **{name: f"coalesce(sum({name}), 0)" for name in count_exprs},
            )
        )
    )
    return totals.select(
        "*",
        *aliased_columns(
            non_numeric_targets="train_count - missing_targets - numeric_targets",
            other_targets="numeric_targets - negative_count - positive_count",
            class_count="int(negative_count > 0) + int(positive_count > 0)",
            targets_valid="class_count = 2 AND negative_count + positive_count = train_count",
        ),
    )


def validate_rows(lines: DataFrame, id_column: str, target_column: str) -> DataFrame:
    """Run the id and target load checks on deliveries that contain the given columns."""
    roles = (
        delivery_headers(lines.filter("line_no = 0"))
        .select(
            "*",
            *aliased_columns(
                id_column=literal(id_column), target_column=literal(target_column)
            ),
        )
        .filter(
            """array_contains(train, target_column) AND array_contains(test, id_column)
            AND array_contains(sample, id_column)"""
        )
    )
    return row_counts(lines, roles, missing_ids_match=True).selectExpr(
        "delivery",
        "train_count",
        "test_count",
        "sample_count",
        "unmatched_ids",
        "missing_targets",
        "non_numeric_targets",
        "other_targets",
        "class_count",
        "targets_valid AND unmatched_ids = 0 AS passed",
    )


def exact_duplicates(lines: DataFrame) -> DataFrame:
    """Count duplicate rows per file, comparing all header columns as strings."""
    files = parse_file_headers(lines).select(
        *FILE_KEYS, *aliased_columns(width="size(names)")
    )
    padded_fields = (
        "slice(concat(fields, array_repeat('', width - size(fields))), 1, width)"
    )
    normalized_fields = f"transform({padded_fields}, field -> if({is_missing_token('field')}, '', field))"
    return (
        get_file_rows(lines, files)
        .groupBy(*FILE_KEYS, *aliased_columns(content=normalized_fields))
        .agg(*aliased_columns(copies="count(*)"))
        .unionByName(
            files.selectExpr(*FILE_KEYS, "0L AS copies"), allowMissingColumns=True
        )
        .groupBy(*FILE_KEYS)
        .agg(
            *aliased_columns(
                row_count="sum(copies)",
                exact_duplicate_count="sum(greatest(copies - 1, 0))",
                duplicate_group_count="count_if(copies > 1)",
                largest_group="max(copies)",
            )
        )
    )


def find_incomplete_deliveries(lines: DataFrame) -> DataFrame:
    """Return deliveries with missing files, plus the sample's columns and row count if present."""
    sample_counts = (
        parse_data_rows(lines.filter(_FILE_PREDICATES["sample"]))
        .groupBy("delivery")
        .agg(*aliased_columns(size="count(*)"))
    )
    return (
        delivery_headers(lines)
        .filter("size(missing_files) > 0")
        .join(sample_counts, "delivery", "left")
        .selectExpr(
            "delivery",
            "missing_files",
            "sample AS sample_columns",
            "if(sample IS NULL, NULL, coalesce(size, 0)) AS sample_count",
        )
    )
