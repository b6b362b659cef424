"""DuckDB SQL equivalents of the job queries that do not train a model."""

from foldwright.queries.audit_sql import (
    DUPLICATE_SUMMARY,
    MISSING_BY_COLUMN,
    ROLLING_POSITIVE_RATE,
)
from foldwright.queries.common_sql import RUN_RANK_ORDER, RUN_CTES, INPUT_CTES
from foldwright.queries.history_sql import FOLD_DIFFICULTY, READ_SUBMISSION_DOCUMENTS
from foldwright.queries.scoring_sql import EXPERIMENT_ID_EXPR, PREDICTION_FILE_CHECKS

_TEMPLATE_MATCHES_TEST = """NOT EXISTS (
    FROM test_rows a FULL JOIN submission_template b ON a.id = b.id
    WHERE a.id IS NULL OR b.id IS NULL)"""

AUDIT_RUN = f"""
WITH {INPUT_CTES},
findings AS (
    SELECT 'COMPLETE' AS status, (SELECT count(*) FROM train_rows) AS train_count,
        (SELECT count(*) FROM test_rows) AS test_count,
        (SELECT coalesce(list(feature ORDER BY no), []) FROM kinds WHERE numerical)
            AS numerical_features,
        (SELECT list(feature ORDER BY no) FROM kinds WHERE NOT numerical) AS categorical_features,
        (SELECT avg(addicted_label) FROM train_rows) AS positive_rate,
        (SELECT count(*) FROM ({MISSING_BY_COLUMN}) WHERE train_missing_count > 0)
            AS missing_feature_count,
        (SELECT count(*) FROM ({MISSING_BY_COLUMN}) WHERE gap_flag) AS missing_gap_count,
        feature_duplicate_count, conflicting_label_group_count AS conflict_group_count,
        train_test_overlap_without_id_count AS overlap_count
    FROM ({DUPLICATE_SUMMARY}))
SELECT *
FROM (
    SELECT if({_TEMPLATE_MATCHES_TEST} AND count(DISTINCT addicted_label) = 2, 'COMPLETE', 'BLOCKED')
        AS status
    FROM train_rows)
LEFT JOIN findings USING (status)"""

SUBMIT_BEST = f"""
WITH {RUN_CTES}
SELECT id, prediction AS addicted_label
FROM test_predictions JOIN ({PREDICTION_FILE_CHECKS}) USING (file_name)
WHERE passed AND {_TEMPLATE_MATCHES_TEST} AND file_name = (
    SELECT experiment_id || '_test.csv' FROM completed ORDER BY {RUN_RANK_ORDER} LIMIT 1)"""

SUBMIT_NAMED_FILES = f"""
WITH files AS (
    SELECT file_name, {EXPERIMENT_ID_EXPR} AS experiment_id,
        if(passed AND {_TEMPLATE_MATCHES_TEST}, 'COMPLETE', 'BLOCKED') AS status
    FROM ({PREDICTION_FILE_CHECKS})),
written AS (
    SELECT file_name, model, feature_version,
        if(isfinite(full_oof_auc), full_oof_auc, NULL) AS oof_auc, fold_version,
        if(entry_no IS NULL, 42, random_state) AS random_state, min(prediction) AS prediction_min,
        max(prediction) AS prediction_max, avg(prediction) AS prediction_mean, count(*) AS row_count
    FROM files JOIN test_predictions USING (file_name)
    LEFT JOIN experiment_ledger USING (experiment_id)
    WHERE files.status = 'COMPLETE' GROUP BY ALL)
SELECT * FROM files LEFT JOIN written USING (file_name)"""

TREE_BLEND_SUBMISSION = f"""
WITH {RUN_CTES},
members AS (
    SELECT model, id, max(prediction) AS prediction
    FROM test_predictions JOIN chosen ON file_name = experiment_id || '_test.csv'
    WHERE model <> 'logistic' AND prediction BETWEEN 0 AND 1 AND NOT isnan(prediction) GROUP BY ALL)
SELECT id, count(prediction)::INT AS member_count,
    if(count(prediction) = 3, avg(prediction), NULL) AS addicted_label
FROM submission_template LEFT JOIN members USING (id) GROUP BY id"""

BASELINE_REPORT = f"""
WITH {RUN_CTES}
SELECT CASE WHEN count(*) >= 6 THEN 'COMPLETE' WHEN count(*) > 0 THEN 'PARTIAL' ELSE 'BLOCKED' END
        AS status,
    count(*) AS current_count, first(experiment_id ORDER BY {RUN_RANK_ORDER}) AS best_experiment_id,
    first(full_oof_auc ORDER BY {RUN_RANK_ORDER}) AS best_auc,
    first(experiment_id ORDER BY std_fold_auc NULLS LAST, entry_no) FILTER (model <> 'dummy')
        AS steadiest_experiment_id,
    max(full_oof_auc) FILTER (model IN ('gbt_native', 'gbt_text', 'gbt_ordinal'))
        - max(full_oof_auc) FILTER (model = 'logistic') AS tree_gain,
    max(full_oof_auc) FILTER (model = 'gbt_native' AND feature_version = 'missing_v1')
        - max(full_oof_auc) FILTER (model = 'gbt_native' AND feature_version = 'raw_v1')
        AS ablation_gain,
    (SELECT fold FROM ({FOLD_DIFFICULTY}) WHERE is_hardest) AS hardest_fold
FROM current_runs"""

STAGE_SUMMARY = f"""
WITH {RUN_CTES},
rolling AS ({ROLLING_POSITIVE_RATE}),
last_document AS (SELECT * FROM ({READ_SUBMISSION_DOCUMENTS}) WHERE is_last)
SELECT count(*) AS train_count, (SELECT count(*) FROM test_rows) AS test_count,
    avg(addicted_label) AS positive_rate,
    (SELECT feature_duplicate_count > 0 FROM ({DUPLICATE_SUMMARY})) AS duplicate_risk,
    (SELECT min(r.positive_rate) FROM rolling r) AS rolling_min,
    (SELECT max(r.positive_rate) FROM rolling r) AS rolling_max,
    (SELECT experiment_id FROM current_runs ORDER BY {RUN_RANK_ORDER} LIMIT 1) AS best_experiment_id,
    (SELECT file_path FROM last_document) AS submission_path,
    (SELECT experiment_id FROM last_document) AS submission_experiment_id
FROM train_rows"""

LEDGER_APPEND = """
SELECT experiment_id, entry_no, arrival_no, worker_pool, logged_at, status,
    if(isnan(full_oof_auc), NULL, full_oof_auc) AS full_oof_auc, error_text
FROM (
    SELECT * FROM experiment_ledger
    UNION ALL BY NAME
    SELECT * REPLACE (left(error_text, 2000) AS error_text) FROM ledger_arrivals
    WHERE experiment_id IS NOT NULL
        AND experiment_id NOT IN (SELECT experiment_id FROM experiment_ledger)
    QUALIFY row_number() OVER (PARTITION BY experiment_id ORDER BY arrival_no) = 1)"""
