"""DuckDB SQL equivalents of the encoding queries."""

from foldwright.queries.common_sql import FEATURE_LIST, FEATURES, FIT_CTES, INPUT_CTES

_PREPROCESSING_CTES = f"""{INPUT_CTES}, {FIT_CTES},
vocabulary AS (
    SELECT fold, feature, no, coalesce(txt, '__MISSING__') AS category, count(*) AS row_count,
        (row_number() OVER (PARTITION BY fold, feature ORDER BY category) - 1)::INT AS code,
        (row_number() OVER (PARTITION BY fold ORDER BY no, category) - 1)::INT AS slot
    FROM fitting JOIN fold_kinds USING (fold, feature, no) WHERE NOT numerical
    GROUP BY fold, feature, no, category),
filled AS (
    SELECT fold, feature, if(isfinite(x), x, NULL) AS v,
        median(v) OVER (PARTITION BY fold, feature) AS median_value
    FROM fitting JOIN fold_kinds USING (fold, feature) WHERE numerical),
statistics AS (
    SELECT fold, feature, median_value, count(*) - count(v) AS filled_count,
        avg(coalesce(v, median_value)) AS mean_value,
        stddev_pop(coalesce(v, median_value)) AS scale_value
    FROM filled GROUP BY fold, feature, median_value)"""

_MISSING_COUNT_EXPR = " + ".join(f"({name} IS NULL)::INT" for name in FEATURES)
_MISSING_INDICATORS = ", ".join(
    f"({name} IS NULL)::INT AS __missing__{name}" for name in FEATURES
)
_TYPED_PIVOT_COLUMNS = ", ".join(
    f"(max(kept) FILTER (feature = '{name}'))::{dtype} AS {name}"
    for name, dtype in FEATURES.items()
)
_ENCODED_PIVOT_COLUMNS = ", ".join(
    f"max(encoded) FILTER (feature = '{name}') AS {name}" for name in FEATURES
)

FEATURES_MISSING_V1 = f"""
WITH {INPUT_CTES}
SELECT side, id, {FEATURE_LIST}, {_MISSING_COUNT_EXPR} AS missing_count,
    (missing_count > 0)::INT AS has_any_missing, {_MISSING_INDICATORS}
FROM sheets"""

FEATURE_KINDS_BY_FOLD = f"""
WITH {_PREPROCESSING_CTES}
SELECT fold, feature, distinct_count, if(numerical, 'numerical', 'categorical') AS kind
FROM fold_kinds"""

FOLD_VOCABULARIES = f"""
WITH {_PREPROCESSING_CTES}
SELECT fold, feature, category, code, row_count FROM vocabulary"""

FOLD_NUMERIC_STATISTICS = f"""
WITH {_PREPROCESSING_CTES}
SELECT * FROM statistics"""

IMPUTE_AND_SCALE = f"""
WITH {_PREPROCESSING_CTES}
SELECT id, feature, fold, NOT coalesce(isfinite(x), false) AS imputed,
    (if(imputed, median_value, x) - mean_value) / scale_value AS scaled_value
FROM held_out JOIN statistics USING (fold, feature)"""

ENCODE_TEXT_CATEGORIES = f"""
WITH {INPUT_CTES}
SELECT side, id, feature, coalesce(txt, '__MISSING__') AS category
FROM cells JOIN kinds USING (feature) WHERE NOT numerical"""

ENCODE_KNOWN_CATEGORIES = f"""
WITH {_PREPROCESSING_CTES},
seen AS (SELECT DISTINCT fold, feature, txt, true AS known FROM fitting)
SELECT fold, side, id, {_TYPED_PIVOT_COLUMNS}
FROM (
    SELECT fold, side, id, feature, if(numerical OR known, txt, NULL) AS kept
    FROM scored JOIN fold_kinds USING (fold, feature) LEFT JOIN seen USING (fold, feature, txt))
GROUP BY fold, side, id"""

ENCODE_ORDINAL = f"""
WITH {_PREPROCESSING_CTES}
SELECT fold, side, id, {_ENCODED_PIVOT_COLUMNS}
FROM (
    SELECT fold, side, id, feature, if(numerical, x, coalesce(code, -1)) AS encoded
    FROM (SELECT *, coalesce(txt, '__MISSING__') AS category FROM scored)
    JOIN fold_kinds USING (fold, feature) LEFT JOIN vocabulary USING (fold, feature, category))
GROUP BY fold, side, id"""

ENCODE_ONE_HOT = f"""
WITH {_PREPROCESSING_CTES},
widths AS (SELECT fold, count(*)::INT AS width FROM vocabulary GROUP BY fold)
SELECT id, fold, width,
    coalesce(list(slot ORDER BY slot) FILTER (slot IS NOT NULL), []) AS active_slots
FROM (SELECT *, coalesce(txt, '__MISSING__') AS category FROM held_out)
JOIN widths USING (fold) LEFT JOIN vocabulary USING (fold, feature, category)
GROUP BY id, fold, width"""
