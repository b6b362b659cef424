"""DuckDB SQL reference implementations of the delivery queries."""

from foldwright.queries.common_sql import COLUMNS

_NUMBER_PATTERN = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
_TYPE_PATTERNS = {
    "int": "[+-]?[0-9]+",
    "bigint": "[+-]?[0-9]+",
    "double": f"{_NUMBER_PATTERN}|[+-]?(inf|Infinity)",
    "boolean": "[Tt][Rr][Uu][Ee]|[Ff][Aa][Ll][Ss][Ee]",
    "string": "(?s).*",
}


def _try_cast_expr(field: str, dtype: str) -> str:
    matches_type = f"regexp_full_match({field}, '{_TYPE_PATTERNS[dtype]}')"
    return f"if({matches_type}, try_cast({field} AS {dtype}), NULL)"


# body: data rows of the delivered files, with their raw fields and one nullable value per column.
_FILE_CTES = """
split AS (
    SELECT *, list_transform(
        regexp_extract_all(line_text || ',', '("([^"]|"")*"|[^,]*),', 1),
        lambda f: if(starts_with(f, '"'), replace(f[2:-2], '""', '"'), f)) AS fields
    FROM csv_lines),
heads AS (SELECT delivery, file_name, fields AS head FROM split WHERE line_no = 0),
body AS (
    SELECT delivery, file_name, line_no, head, fields,
        list_transform(range(1, len(head) + 1),
            lambda i: if(fields[i] IN ('', 'NA', 'N/A', 'NaN', 'null', 'None'), NULL, fields[i]))
            AS vals
    FROM split JOIN heads USING (delivery, file_name) WHERE line_no <> 0 AND line_text <> ''),
three AS (
    SELECT delivery, max(head) FILTER (file_name = 'train.csv') AS tr,
        max(head) FILTER (file_name = 'test.csv') AS te,
        max(head) FILTER (file_name = 'sample_submission.csv') AS sa
    FROM (SELECT DISTINCT delivery FROM csv_lines) LEFT JOIN heads USING (delivery)
    GROUP BY delivery),
candidates AS (
    SELECT *, list_filter(tr, lambda c: NOT list_contains(te, c)) AS targets,
        list_filter(sa, lambda c: list_contains(te, c)) AS ids
    FROM three),
roles AS (
    SELECT *, CASE
        WHEN tr IS NULL OR te IS NULL OR sa IS NULL THEN 'missing_file'
        WHEN list_unique(tr) < len(tr) OR list_unique(te) < len(te) OR list_unique(sa) < len(sa)
            THEN 'repeated_name'
        WHEN NOT list_has_all(tr, te) THEN 'test_only_column'
        WHEN len(targets) <> 1 THEN 'target_unclear'
        WHEN len(ids) <> 1 THEN 'id_unclear'
        WHEN list_filter(sa, lambda c: c <> ids[1]) <> targets THEN 'wrong_prediction_column'
        WHEN list_filter(tr, lambda c: c <> targets[1]) <> te THEN 'order_differs'
        ELSE 'ok' END AS verdict
    FROM candidates)"""

INFER_COLUMN_ROLES = f"""
WITH {_FILE_CTES}
SELECT delivery, verdict, if(verdict = 'ok', targets[1], NULL) AS target_column,
    if(verdict = 'ok', ids[1], NULL) AS id_column,
    if(verdict = 'ok', list_filter(te, lambda c: c <> ids[1]), NULL) AS feature_columns
FROM roles"""

INFER_COLUMN_TYPES = f"""
WITH {_FILE_CTES},
named AS (
    SELECT delivery, file_name, generate_subscripts(head, 1)::INT AS column_no,
        unnest(head) AS column_name
    FROM heads),
cells AS (
    SELECT delivery, file_name, line_no, generate_subscripts(vals, 1)::INT AS column_no,
        unnest(vals) AS v
    FROM body)
SELECT delivery, file_name, column_no, column_name,
    CASE count(v) WHEN 0 THEN 'double' WHEN count({_try_cast_expr("v", "bigint")}) THEN 'bigint'
        WHEN count({_try_cast_expr("v", "double")}) THEN 'double'
        WHEN count({_try_cast_expr("v", "boolean")}) THEN 'boolean' ELSE 'string' END AS data_type,
    count(line_no) - count(v) AS missing_count, count(v) AS value_count
FROM named LEFT JOIN cells USING (delivery, file_name, column_no) GROUP BY ALL"""

_PARSED_FIELDS = {
    name: (f"vals[{index}]", _try_cast_expr(f"vals[{index}]", dtype))
    for index, (name, dtype) in enumerate(COLUMNS.items(), start=1)
}
_TYPED_COLUMNS = ", ".join(
    f"{cast_expr} AS {name}" for name, (_, cast_expr) in _PARSED_FIELDS.items()
)
_CAST_FAILURES = ", ".join(
    f"if({field} IS NOT NULL AND {cast_expr} IS NULL, '{name}', NULL)"
    for name, (field, cast_expr) in _PARSED_FIELDS.items()
)

PARSE_TYPED_ROWS = f"""
WITH {_FILE_CTES}
SELECT delivery, line_no, {_TYPED_COLUMNS}, len(fields)::INT AS field_count,
    list_filter([{_CAST_FAILURES}], lambda c: c IS NOT NULL) AS bad_fields
FROM body WHERE file_name = 'train.csv' AND head = {list(COLUMNS)}"""

DELIVERY_ROW_CHECKS = f"""
WITH {_FILE_CTES},
labels AS (
    SELECT delivery, vals[list_position(head, 'addicted_label')] AS v,
        if(regexp_full_match(v, '{_NUMBER_PATTERN}'), try_cast(v AS DOUBLE), NULL) AS x, line_no
    FROM body WHERE file_name = 'train.csv'),
per_id AS (
    SELECT delivery, count(*) FILTER (file_name = 'test.csv') AS a,
        count(*) FILTER (file_name = 'sample_submission.csv') AS b
    FROM body GROUP BY delivery, vals[list_position(head, 'id')]),
matched AS (
    SELECT delivery, sum(a) AS in_test, sum(b) AS in_sample, sum(abs(a - b)) AS unmatched
    FROM per_id GROUP BY delivery)
SELECT delivery, count(line_no) AS train_count, coalesce(max(in_test), 0)::BIGINT AS test_count,
    coalesce(max(in_sample), 0)::BIGINT AS sample_count,
    coalesce(max(unmatched), 0)::BIGINT AS unmatched_ids,
    count(line_no) - count(v) AS missing_targets, count(v) - count(x) AS non_numeric_targets,
    count(*) FILTER (x NOT IN (0, 1)) AS other_targets,
    (count(DISTINCT x) FILTER (x IN (0, 1)))::INT AS class_count,
    class_count = 2 AND unmatched_ids + missing_targets + non_numeric_targets + other_targets = 0
        AS passed
FROM three LEFT JOIN labels USING (delivery) LEFT JOIN matched USING (delivery)
WHERE list_contains(tr, 'addicted_label') AND list_contains(te, 'id') AND list_contains(sa, 'id')
GROUP BY delivery"""

DELIVERY_EXACT_DUPLICATES = f"""
WITH {_FILE_CTES},
copies AS (SELECT delivery, file_name, count(*) AS n FROM body GROUP BY delivery, file_name, vals)
SELECT delivery, file_name, coalesce(sum(n), 0)::BIGINT AS row_count,
    coalesce(sum(n - 1), 0)::BIGINT AS exact_duplicate_count,
    count(*) FILTER (n > 1) AS duplicate_group_count, coalesce(max(n), 0) AS largest_group
FROM heads LEFT JOIN copies USING (delivery, file_name) GROUP BY delivery, file_name"""

LOAD_DELIVERIES = f"""
WITH {_FILE_CTES},
keyed AS (
    SELECT delivery, file_name, len(fields) > len(head) AS overlong,
        coalesce(fields[list_position(head, ids[1])], '') AS id,
        if(file_name = 'train.csv', fields[list_position(head, targets[1])], NULL) AS v,
        if(regexp_full_match(v, '{_NUMBER_PATTERN}'), try_cast(v AS DOUBLE), NULL) AS x
    FROM body JOIN roles USING (delivery)
    WHERE file_name IN ('train.csv', 'test.csv', 'sample_submission.csv')),
judged AS (
    SELECT delivery, count(*) FILTER (file_name = 'train.csv') AS a,
        count(*) FILTER (file_name = 'test.csv') AS b, count(*) FILTER (x = 1) AS ones,
        count(*) FILTER (x = 0) AS zeros, CASE
        WHEN verdict = 'missing_file' THEN 'BLOCKED_DATA' WHEN verdict <> 'ok' THEN 'BAD_SCHEMA'
        WHEN bool_or(overlong) THEN 'BAD_LINES'
        WHEN list(id ORDER BY id) FILTER (file_name = 'test.csv') IS DISTINCT FROM
            list(id ORDER BY id) FILTER (file_name = 'sample_submission.csv') THEN 'BAD_TEMPLATE'
        WHEN ones = 0 OR zeros = 0 OR ones + zeros < a THEN 'BAD_TARGET'
        ELSE 'COMPLETE' END AS status
    FROM roles LEFT JOIN keyed USING (delivery) GROUP BY delivery, verdict)
SELECT delivery, status, if(status = 'COMPLETE', a, NULL) AS train_count,
    if(status = 'COMPLETE', b, NULL) AS test_count,
    if(status = 'COMPLETE', ones, NULL) AS positive_count
FROM judged"""

BLOCKED_STAGE_RUN = f"""
WITH {_FILE_CTES}
SELECT delivery, 'BLOCKED_DATA' AS status,
    list_where(['train.csv', 'test.csv', 'sample_submission.csv'],
        [tr IS NULL, te IS NULL, sa IS NULL]) AS missing_files,
    sa AS sample_columns,
    if(sa IS NULL, NULL, (SELECT count(*) FROM body
        WHERE body.delivery = roles.delivery AND file_name = 'sample_submission.csv'))
        AS sample_count,
    ['E000', 'E001', 'E002', 'E003', 'E004', 'E005'] AS blocked_plans
FROM roles WHERE verdict = 'missing_file'"""
