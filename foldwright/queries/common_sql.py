"""DuckDB SQL fragments shared by the reference queries. They assume a non-empty train set."""

# Feature names and types of the survey dataset, in column order.
FEATURES = {
    "age": "int",
    "gender": "string",
    "occupation": "string",
    "device_model": "string",
    "screen_hours": "double",
    "social_hours": "double",
    "gaming_hours": "double",
    "sleep_hours": "double",
    "unlocks": "int",
    "notifications": "int",
    "session_seconds": "double",
    "app_spend": "double",
    "leisure_log_ratio": "double",
    "stress_level": "int",
    "social_app_count": "int",
    "uses_app_limits": "boolean",
    "usage_reasons": "string",
    "form_version": "int",
}
COLUMNS = {"id": "bigint", **FEATURES, "addicted_label": "int"}
FEATURE_LIST = ", ".join(FEATURES)


def _cell(index: int, name: str, dtype: str) -> str:
    is_numeric = dtype in ("int", "bigint", "double")
    numeric_expr = f"{name}::DOUBLE" if is_numeric else "NULL::DOUBLE"
    text_expr = f"{name}::VARCHAR"
    if dtype == "boolean":
        text_expr = f"CASE WHEN {name} THEN 'True' WHEN NOT {name} THEN 'False' END"
    return f"""SELECT side, id, addicted_label AS target, {index} AS no, '{name}' AS feature,
        '{dtype}' AS dtype, {is_numeric} AS is_numeric, {numeric_expr} AS x, {text_expr} AS txt FROM sheets"""


_NORMALIZED_FEATURES = ", ".join(
    (
        f"CASE WHEN NOT isnan({name}) THEN {name} + 0.0 END AS {name}"
        if dtype == "double"
        else name
    )
    for name, dtype in FEATURES.items()
)
_UNPIVOT_SQL = " UNION ALL ".join(
    _cell(index, *column) for index, column in enumerate(COLUMNS.items())
)

# sheets: union of train and test with NaN as null. cells: unpivoted, one row per record and feature.
INPUT_CTES = f"""
sheets AS (
    SELECT 'train' AS side, id, {_NORMALIZED_FEATURES}, addicted_label FROM train_rows
    UNION ALL SELECT 'test', id, {_NORMALIZED_FEATURES}, NULL FROM test_rows),
tuples AS (
    SELECT side, id, addicted_label AS target, dense_rank() OVER (ORDER BY {FEATURE_LIST}) AS twin
    FROM sheets),
all_cells AS ({_UNPIVOT_SQL}),
cells AS (SELECT * FROM all_cells WHERE feature NOT IN ('id', 'addicted_label')),
kinds AS (
    SELECT feature, no, count(DISTINCT txt) AS distinct_count,
        bool_and(is_numeric) AND count(DISTINCT txt) > 20 AS numerical
    FROM cells WHERE side = 'train' GROUP BY ALL),
patterns AS (
    SELECT id, target, count(*) - count(txt) AS lacking,
        coalesce(string_agg(feature, '|' ORDER BY no) FILTER (txt IS NULL), '<none>') AS pattern
    FROM cells WHERE side = 'train' GROUP BY ALL)"""

# fitting: each fold's unpivoted training data. scored: its held-out and test data.
FIT_CTES = """
five AS (SELECT range::INT AS fold FROM range(5)),
held_out AS (
    SELECT a.fold, c.* FROM cells c JOIN fold_assignments a USING (id) WHERE side = 'train'),
fitting AS (
    SELECT five.fold, h.* EXCLUDE (fold) FROM five JOIN held_out h ON five.fold <> h.fold),
scored AS (
    SELECT * FROM held_out
    UNION ALL SELECT unnest([0, 1, 2, 3, 4]), * FROM cells WHERE side = 'test'),
fold_kinds AS (
    SELECT fold, feature, no, count(DISTINCT txt) AS distinct_count,
        bool_and(is_numeric) AND count(DISTINCT txt) > 20 AS numerical
    FROM fitting GROUP BY ALL)"""

VALID_OOF_CTE = """
usable AS (
    SELECT * FROM oof_predictions
    WHERE fold BETWEEN 0 AND 4 AND target IN (0, 1) AND prediction BETWEEN 0 AND 1
        AND NOT isnan(prediction))"""

_SCORE_COLUMNS = ["full_oof_auc", "mean_fold_auc", "std_fold_auc", "training_seconds"]
_SCORE_COLUMNS += [f"fold_{fold}_auc" for fold in range(5)]
_SCORES_NAN_TO_NULL = ", ".join(
    f"if(isnan({name}), NULL, {name}) AS {name}" for name in _SCORE_COLUMNS
)

RUN_RANK_ORDER = "full_oof_auc DESC NULLS LAST, std_fold_auc NULLS LAST, entry_no"
RUN_CTES = f"""
completed AS (SELECT * REPLACE ({_SCORES_NAN_TO_NULL}) FROM experiment_ledger WHERE status = 'COMPLETE'),
current_runs AS (
    SELECT * FROM completed
    QUALIFY row_number() OVER (
        PARTITION BY model, feature_version ORDER BY logged_at DESC, entry_no DESC) = 1),
chosen AS (
    SELECT model, experiment_id FROM current_runs
    WHERE model IN ('logistic', 'gbt_native', 'gbt_text', 'gbt_ordinal')
    QUALIFY row_number() OVER (PARTITION BY model ORDER BY {RUN_RANK_ORDER}) = 1)"""


def build_auc_subquery(source: str, group_keys: str) -> str:
    """Build a subquery for each group's counts, mean prediction and rank-sum AUC."""
    return f"""(
    SELECT {group_keys}, count(*) AS row_count, count(*) FILTER (target = 1) AS positive_count,
        count(*) FILTER (target = 0) AS negative_count, avg(prediction) AS mean_prediction,
        (sum(mean_rank * target) - positive_count * (positive_count + 1) / 2)
            / nullif(positive_count * negative_count, 0) AS auc
    FROM (
        SELECT *, rank() OVER (PARTITION BY {group_keys} ORDER BY prediction)
            + (count(*) OVER (PARTITION BY {group_keys}, prediction) - 1) / 2 AS mean_rank
        FROM {source})
    GROUP BY {group_keys})"""
