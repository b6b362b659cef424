"""DuckDB SQL equivalents of the history queries."""

from foldwright.queries.common_sql import (
    RUN_RANK_ORDER,
    RUN_CTES,
    VALID_OOF_CTE,
    build_auc_subquery,
)

LEDGER_LATEST_SCORES = f"""
WITH {RUN_CTES}
SELECT model, feature_version, experiment_id, logged_at, full_oof_auc, mean_fold_auc, std_fold_auc,
    training_seconds, (row_number() OVER (ORDER BY {RUN_RANK_ORDER}))::INT AS place
FROM current_runs"""

LEDGER_BEST_PER_MODEL = f"""
WITH {RUN_CTES},
ever AS (
    SELECT *, count(*) OVER (PARTITION BY model) AS completed_count FROM completed
    QUALIFY row_number() OVER (PARTITION BY model ORDER BY {RUN_RANK_ORDER}) = 1),
today AS (
    SELECT * FROM current_runs
    QUALIFY row_number() OVER (PARTITION BY model ORDER BY {RUN_RANK_ORDER}) = 1)
SELECT model, completed_count, ever.experiment_id AS best_experiment_id,
    ever.full_oof_auc AS best_auc, today.experiment_id AS current_experiment_id,
    today.full_oof_auc AS current_auc, ever.experiment_id <> today.experiment_id AS superseded
FROM ever JOIN today USING (model)"""

LEDGER_FAILURES = f"""
WITH {RUN_CTES}
SELECT *, count(*) OVER (PARTITION BY kind) AS kind_count
FROM (
    SELECT experiment_id,
        if(planned_experiment_id IN (SELECT planned_experiment_id FROM current_runs),
            'historical', 'unresolved') AS kind,
        entry_no, planned_experiment_id, status
    FROM experiment_ledger WHERE status IS DISTINCT FROM 'COMPLETE')
QUALIFY row_number() OVER (PARTITION BY kind ORDER BY entry_no DESC) <= 20"""

FOLD_DIFFICULTY = f"""
WITH {RUN_CTES},
scores AS (
    SELECT unnest([0, 1, 2, 3, 4]) AS fold,
        unnest([fold_0_auc, fold_1_auc, fold_2_auc, fold_3_auc, fold_4_auc]) AS auc
    FROM current_runs WHERE model <> 'dummy')
SELECT fold, count(auc) AS run_count, avg(auc) AS mean_auc,
    count(auc) > 0 AND row_number() OVER (ORDER BY avg(auc) NULLS LAST, fold) = 1 AS is_hardest
FROM (SELECT range::INT AS fold FROM range(5)) LEFT JOIN scores USING (fold) GROUP BY fold"""

LEDGER_SCORE_RECONCILIATION = f"""
WITH {RUN_CTES}, {VALID_OOF_CTE}
SELECT experiment_id,
    CASE WHEN row_count IS NULL THEN 'ledger' WHEN entry_no IS NULL THEN 'predictions'
        ELSE 'both' END AS found_in,
    coalesce(row_count, 0) AS row_count,
    if(isfinite(full_oof_auc), full_oof_auc, NULL) AS recorded_auc, auc AS recomputed_auc,
    auc - recorded_auc AS auc_difference
FROM completed FULL JOIN {build_auc_subquery("usable", "experiment_id")} USING (experiment_id)"""

REFIT_ROUNDS = r"""
SELECT experiment_id, model, len(counts)::INT AS fold_count,
    if(len(counts) > 0, greatest(1, floor(list_median(counts))), NULL)::INT AS refit_rounds,
    model = 'gbt_text' AND len(list_filter(counts, lambda n: n = 1500)) >= 5 AS iteration_limited
FROM (
    SELECT *, if(
        regexp_full_match(best_iterations,
            '\s*\[\s*-?(0|[1-9]\d*)\s*(,\s*-?(0|[1-9]\d*)\s*)*\]\s*'),
        regexp_extract_all(best_iterations, '-?\d+'), [])::BIGINT[] AS counts
    FROM experiment_ledger WHERE status = 'COMPLETE')"""

IMPORTANCE_BY_MODEL = """
SELECT model, feature_version, feature, count(DISTINCT experiment_id) AS run_count,
    count(*) AS fold_count, avg(part) AS mean_share, min(part) AS min_share, max(part) AS max_share
FROM (
    SELECT *,
        importance / nullif(sum(importance) OVER (PARTITION BY experiment_id, fold), 0) AS part
    FROM (SELECT DISTINCT * FROM run_importances WHERE isfinite(importance) AND importance >= 0)
    JOIN experiment_ledger USING (experiment_id) WHERE status = 'COMPLETE')
WHERE part IS NOT NULL GROUP BY ALL"""

READ_SUBMISSION_DOCUMENTS = """
SELECT file_path, doc IS NOT NULL AS readable, doc ->> 'experiment_id' AS experiment_id,
    doc ->> 'model' AS model, doc ->> 'feature_version' AS feature_version,
    try_cast(doc ->> 'oof_auc' AS DOUBLE) AS oof_auc,
    doc ->> 'source_prediction' AS source_prediction,
    try_cast(doc ->> 'created_at' AS TIMESTAMPTZ) AS created_at,
    try_cast(doc ->> '$.prediction_summary.min' AS DOUBLE) AS prediction_min,
    try_cast(doc ->> '$.prediction_summary.max' AS DOUBLE) AS prediction_max,
    try_cast(doc ->> '$.prediction_summary.mean' AS DOUBLE) AS prediction_mean,
    try_cast(doc ->> '$.prediction_summary.rows' AS BIGINT) AS row_count,
    file_path = max(file_path) OVER () AS is_last
FROM (
    SELECT file_path,
        if(json_valid(json_text) AND regexp_matches(json_text, '^[[:space:]]*[{]'), json_text, NULL)
            AS doc
    FROM artifact_documents
    WHERE starts_with(file_path, 'submissions/submission_')
        AND ends_with(file_path, '_metadata.json'))"""
