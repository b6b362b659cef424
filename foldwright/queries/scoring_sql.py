"""DuckDB SQL reference implementations of the scoring queries."""

from foldwright.queries.common_sql import (
    RUN_CTES,
    INPUT_CTES,
    VALID_OOF_CTE,
    build_auc_subquery,
)
from foldwright.queries.folds_sql import LEAKAGE_CTES

EXPERIMENT_ID_EXPR = (
    r"regexp_replace(regexp_replace(file_name, '\.csv$', ''), '_test$', '')"
)

_IS_VALID_PREDICTION = "(prediction BETWEEN 0 AND 1 AND NOT isnan(prediction))"
_INVALID_VALUE_COUNTS = """
    count(*) FILTER (prediction IS NULL OR NOT isfinite(prediction)) AS non_finite_rows,
    count(*) FILTER (isfinite(prediction) AND prediction NOT BETWEEN 0 AND 1)
        AS out_of_range_rows"""
_MODEL_PREDICTION_CTES = f"""{RUN_CTES},
model_values AS (
    SELECT model, id, max(prediction) AS prediction
    FROM oof_predictions JOIN chosen USING (experiment_id) WHERE {_IS_VALID_PREDICTION} GROUP BY ALL),
lined_up AS (
    SELECT id, max(prediction) FILTER (model = 'logistic') AS logistic,
        max(prediction) FILTER (model = 'gbt_native') AS gbt_native,
        max(prediction) FILTER (model = 'gbt_text') AS gbt_text,
        max(prediction) FILTER (model = 'gbt_ordinal') AS gbt_ordinal
    FROM model_values GROUP BY id)"""

AUC_BY_FOLD = f"""
WITH {VALID_OOF_CTE}
SELECT experiment_id, fold, positive_count, negative_count, auc
FROM {build_auc_subquery("usable", "experiment_id, fold")}"""

AUC_SUMMARY = f"""
WITH {VALID_OOF_CTE}
SELECT experiment_id, whole.row_count, whole.auc AS full_oof_auc,
    count(part.auc)::INT AS scored_folds, avg(part.auc) AS mean_fold_auc,
    stddev_pop(part.auc) AS std_fold_auc
FROM {build_auc_subquery("usable", "experiment_id")} whole
JOIN {build_auc_subquery("usable", "experiment_id, fold")} part USING (experiment_id) GROUP BY ALL"""

OOF_CHECKS = f"""
SELECT *, absent_ids + unknown_rows + repeated_rows + non_finite_rows + out_of_range_rows
    + target_mismatch_rows + fold_mismatch_rows = 0 AS passed
FROM (
    SELECT experiment_id, count(*) AS row_count,
        (SELECT count(*) FROM train_rows) - count(DISTINCT t.id) AS absent_ids,
        count(*) - count(t.id) AS unknown_rows, count(*) - count(DISTINCT o.id) AS repeated_rows,
        {_INVALID_VALUE_COUNTS},
        count(t.id) FILTER (o.target IS DISTINCT FROM addicted_label) AS target_mismatch_rows,
        count(f.id) FILTER (o.fold IS DISTINCT FROM f.fold) AS fold_mismatch_rows
    FROM oof_predictions o
    LEFT JOIN train_rows t ON o.id = t.id LEFT JOIN fold_assignments f ON o.id = f.id
    GROUP BY experiment_id)"""

PREDICTION_FILE_CHECKS = f"""
SELECT *,
    absent_ids + unknown_rows + repeated_rows + non_finite_rows + out_of_range_rows = 0 AS passed
FROM (
    SELECT file_name, count(*) AS row_count, (SELECT count(*) FROM test_rows) AS expected_count,
        (SELECT count(*) FROM test_rows) - count(DISTINCT t.id) AS absent_ids,
        count(*) - count(t.id) AS unknown_rows, count(p.id) - count(DISTINCT p.id) AS repeated_rows,
        {_INVALID_VALUE_COUNTS}
    FROM test_predictions p LEFT JOIN test_rows t ON p.id = t.id GROUP BY file_name)"""

PREDICTION_SUMMARY = f"""
SELECT experiment_id, count(a) AS oof_count, min(a) AS oof_min, max(a) AS oof_max,
    avg(a) AS oof_mean, count(b) AS test_count, min(b) AS test_min, max(b) AS test_max,
    avg(b) AS test_mean
FROM (
    SELECT experiment_id, if({_IS_VALID_PREDICTION}, prediction, NULL) AS a, NULL AS b FROM oof_predictions
    UNION ALL
    SELECT {EXPERIMENT_ID_EXPR}, NULL, if({_IS_VALID_PREDICTION}, prediction, NULL) FROM test_predictions)
GROUP BY experiment_id"""

OOF_PIVOT = f"""
WITH {_MODEL_PREDICTION_CTES}
SELECT * FROM lined_up"""

OOF_CORRELATION = f"""
WITH {_MODEL_PREDICTION_CTES},
present AS (SELECT DISTINCT model FROM model_values),
measured AS (
    SELECT a.model AS model_a, b.model AS model_b, count(*) AS pair_count,
        nullif(corr(a.prediction, b.prediction), 'NaN'::DOUBLE) AS correlation
    FROM model_values a JOIN model_values b USING (id) GROUP BY ALL)
SELECT model_a, model_b, coalesce(pair_count, 0) AS pair_count, correlation
FROM (SELECT model AS model_a, unnest((SELECT list(model) FROM present)) AS model_b FROM present)
LEFT JOIN measured USING (model_a, model_b)"""

TREE_BLEND_AUC = f"""
WITH {_MODEL_PREDICTION_CTES},
candidates AS (
    SELECT addicted_label AS target,
        unnest(['gbt_native', 'gbt_text', 'gbt_ordinal', 'blend']) AS candidate,
        unnest([gbt_native, gbt_text, gbt_ordinal, (gbt_native + gbt_text + gbt_ordinal) / 3])
            AS prediction
    FROM lined_up JOIN train_rows USING (id) WHERE gbt_native + gbt_text + gbt_ordinal IS NOT NULL)
SELECT candidate, coalesce(row_count, 0) AS row_count, auc
FROM (SELECT unnest(['gbt_native', 'gbt_text', 'gbt_ordinal', 'blend']) AS candidate)
LEFT JOIN {build_auc_subquery("candidates", "candidate")} USING (candidate)"""

AUC_BY_MISSING_PATTERN = f"""
WITH {INPUT_CTES}, {VALID_OOF_CTE},
segmented AS (SELECT u.*, pattern FROM usable u JOIN patterns USING (id))
SELECT * EXCLUDE (negative_count) FROM {build_auc_subquery("segmented", "experiment_id, pattern")}"""

AUC_BY_ID_BLOCK = f"""
WITH {VALID_OOF_CTE},
blocks AS (
    SELECT id, (10 * (row_number() OVER (ORDER BY id) - 1) // count(*) OVER ())::INT AS block_no
    FROM train_rows),
segmented AS (SELECT * FROM usable JOIN blocks USING (id))
SELECT * EXCLUDE (negative_count) FROM {build_auc_subquery("segmented", "experiment_id, block_no")}"""

AUC_BY_CATEGORY = f"""
WITH {INPUT_CTES}, {VALID_OOF_CTE}, {RUN_CTES},
segmented AS (
    SELECT u.*, feature, coalesce(txt, '__MISSING__') AS category
    FROM usable u JOIN cells USING (id) JOIN current_runs USING (experiment_id)
    WHERE side = 'train' AND dtype = 'string')
SELECT * EXCLUDE (negative_count) FROM {build_auc_subquery("segmented", "experiment_id, feature, category")}"""

DUPLICATE_OPTIMISM = f"""
WITH {LEAKAGE_CTES}, {VALID_OOF_CTE},
segmented AS (SELECT u.*, leaked FROM usable u JOIN leaks USING (id))
SELECT * EXCLUDE (negative_count) FROM {build_auc_subquery("segmented", "experiment_id, leaked")}"""

AUC_GAIN_SIGNIFICANCE = f"""
WITH {RUN_CTES},
scores AS (
    SELECT experiment_id, id, addicted_label AS label, max(prediction) AS score
    FROM oof_predictions JOIN current_runs USING (experiment_id) JOIN train_rows USING (id)
    WHERE prediction BETWEEN 0 AND 1 AND NOT isnan(prediction) GROUP BY ALL),
shared AS (
    SELECT a.experiment_id AS experiment_a, b.experiment_id AS experiment_b, id, a.label,
        unnest([-1, 1]) AS run, unnest([a.score, b.score]) AS score
    FROM scores a JOIN scores b USING (id) WHERE a.experiment_id < b.experiment_id),
placed AS (
    SELECT *, if(label = 1,
        (sum(1 - label) OVER up - sum(1 - label) OVER tie / 2) / nullif(sum(1 - label) OVER run, 0),
        1 - (sum(label) OVER up - sum(label) OVER tie / 2) / nullif(sum(label) OVER run, 0)
    ) AS share
    FROM shared
    WINDOW run AS (PARTITION BY experiment_a, experiment_b, run),
        up AS (PARTITION BY experiment_a, experiment_b, run ORDER BY score),
        tie AS (PARTITION BY experiment_a, experiment_b, run, score)),
paired AS (
    SELECT experiment_a, experiment_b, id, label,
        max(share) FILTER (run = -1) AS a, max(share) FILTER (run = 1) AS b
    FROM placed GROUP BY ALL)
SELECT experiment_a, experiment_b, count(*) FILTER (label = 1) AS positive_count,
    count(*) FILTER (label = 0) AS negative_count, avg(a) FILTER (label = 1) AS auc_a,
    avg(b) FILTER (label = 1) AS auc_b, auc_b - auc_a AS gain,
    sqrt(var_samp(b - a) FILTER (label = 1) / positive_count
        + var_samp(b - a) FILTER (label = 0) / negative_count) AS std_error,
    abs(gain) > 1.96 * std_error AS significant
FROM paired GROUP BY experiment_a, experiment_b"""
