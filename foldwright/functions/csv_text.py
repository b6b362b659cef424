"""SQL expressions for parsing CSV lines and inferring field types."""

from __future__ import annotations

from foldwright.functions.sql import literal

# Field values that are treated as missing.
MISSING_TOKENS = ("", "NA", "N/A", "NaN", "null", "None")
# Candidate types for schema inference, narrowest first. Anything else is a string.
INFERRED_TYPES = ("bigint", "double", "boolean")

_NUMERAL = r"(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"
_INTEGER = r"[+-]?[0-9]++"
_TYPE_PATTERNS = {
    "int": _INTEGER,
    "bigint": _INTEGER,
    "double": rf"[+-]?(?:{_NUMERAL}|inf|Infinity)",
    "boolean": "(?i:true|false)",
}
_QUOTED = '"(?:[^"]++|"")*+"'
# A field and its trailing comma. Possessive quantifiers keep matching linear in the line length.
_FIELD = f"({_QUOTED}|[^,]*+),"


def matches(text: str, pattern: str) -> str:
    """Check whether the entire text, including any trailing newline, matches the regex."""
    anchored_pattern = rf"\A(?:{pattern})\z"
    return f"({text} RLIKE {literal(anchored_pattern)})"


def split_fields(line: str) -> str:
    """Split a CSV line into a variable-length array of unquoted fields."""
    fields = f"regexp_extract_all(concat({line}, ','), {literal(_FIELD)}, 1)"
    unquoted = """replace(substr(field, 2, length(field) - 2), '""', '"')"""
    return f"""if(
        contains({line}, '"'),
        transform({fields}, field -> if(startswith(field, '"'), {unquoted}, field)),
        split({line}, ',', -1))"""


def is_well_quoted(record: str, stray_quotes: bool = True) -> str:
    """Check whether every field that starts with a quote ends with its closing quote.

    With ``stray_quotes``, quote characters are allowed inside unquoted fields.
    """
    unquoted_pattern = '(?!")[^,]*+' if stray_quotes else '[^,"]*+'
    return matches(f"concat({record}, ',')", f"(?:(?:{_QUOTED}|{unquoted_pattern}),)*+")


def trim_numeric_field(field: str) -> str:
    """Trim surrounding spaces if the result is numeric; otherwise leave the field unchanged."""
    return f"if({matches(f'trim({field})', _TYPE_PATTERNS['double'])}, trim({field}), {field})"


def is_missing_token(field: str) -> str:
    """Check whether a field is null or in ``MISSING_TOKENS``. Whitespace is not trimmed."""
    return (
        f"({field} IS NULL OR {field} IN ({', '.join(map(literal, MISSING_TOKENS))}))"
    )


def parse_decimal(field: str) -> str:
    """Parse a decimal number as a double. Any other text, including ``inf``, becomes null."""
    return (
        f"if({matches(field, '[+-]?' + _NUMERAL)}, try_cast({field} AS DOUBLE), NULL)"
    )


def strict_cast(field: str, data_type: str) -> str:
    """Cast a field to ``data_type``. Missing or invalid values become null.

    A plain cast would be too lenient: it trims whitespace and parses ``yes`` as a boolean.
    """
    cast_expr = f"try_cast({field} AS {data_type})"
    if data_type in _TYPE_PATTERNS:
        return f"if({matches(field, _TYPE_PATTERNS[data_type])}, {cast_expr}, NULL)"
    return f"if({is_missing_token(field)}, NULL, {cast_expr})"


def field_type_bit(field: str) -> str:
    """Encode the field's narrowest matching type as a bit flag, or 0 if the field is missing.

    Aggregating with ``bit_or`` gives a column's type bitmask for :func:`infer_column_type`.
    """
    cases = " ".join(
        f"WHEN {strict_cast(field, data_type)} IS NOT NULL THEN {_type_bit(data_type)}"
        for data_type in INFERRED_TYPES
    )
    return f"CASE WHEN {is_missing_token(field)} THEN 0 {cases} ELSE {_type_bit('string')} END"


def infer_column_type(seen: str) -> str:
    """Infer the narrowest common type from the ``seen`` bitmask. Empty columns are doubles."""
    return f"""CASE
        WHEN {seen} = {_type_bit("bigint")} THEN 'bigint'
        WHEN {seen} IN (0, {_type_bit("double")}, {_type_bit("double") | _type_bit("bigint")}) THEN 'double'
        WHEN {seen} = {_type_bit("boolean")} THEN 'boolean'
        ELSE 'string' END"""


def _type_bit(data_type: str) -> int:
    return 1 << (*INFERRED_TYPES, "string").index(data_type)
