"""DuckDB SQL reference queries for the final output of the streaming monitors."""

from foldwright.queries.common_sql import INPUT_CTES, VALID_OOF_CTE

STREAM_LEDGER_LATEST = """
WITH latest AS (
    SELECT model, feature_version, experiment_id, logged_at,
        if(isnan(full_oof_auc), NULL, full_oof_auc) AS full_oof_auc
    FROM ledger_arrivals WHERE status = 'COMPLETE'
    QUALIFY row_number() OVER (
        PARTITION BY model, feature_version ORDER BY logged_at DESC, arrival_no DESC) = 1),
counts AS (
    SELECT model, feature_version, count(DISTINCT arrival_no) AS attempt_count,
        count(DISTINCT arrival_no) FILTER (status IS DISTINCT FROM 'COMPLETE') AS failure_count
    FROM ledger_arrivals GROUP BY ALL)
SELECT * FROM counts LEFT JOIN latest USING (model, feature_version)"""

STREAM_TEST_DRIFT = f"""
WITH {INPUT_CTES},
bounds AS (
    SELECT feature, min(x) AS low, max(x) AS high FROM cells WHERE side = 'train' GROUP BY feature),
seen AS (SELECT DISTINCT feature, txt, true AS known FROM cells WHERE side = 'train')
SELECT feature, count(id) AS row_count, count(id) - count(txt) AS missing_count,
    if(numerical, count(*) FILTER (x < low), NULL) AS below_count,
    if(numerical, count(*) FILTER (x > high), NULL) AS above_count,
    if(numerical, NULL, count(txt) - count(known)) AS unseen_count
FROM kinds JOIN bounds USING (feature)
LEFT JOIN (SELECT * FROM cells WHERE side = 'test') USING (feature)
LEFT JOIN seen USING (feature, txt) GROUP BY feature, numerical"""

STREAM_PREDICTION_INTAKE = """
SELECT file_name, count(*) AS row_count, count(*) - count(valid_id) AS invalid_count,
    count(DISTINCT valid_id) AS covered_ids, count(valid_id) - covered_ids AS repeated_rows,
    covered_ids = (SELECT count(*) FROM submission_template)
        AND invalid_count + repeated_rows = 0 AS ready
FROM (
    SELECT file_name,
        if(prediction BETWEEN 0 AND 1 AND NOT isnan(prediction), t.id, NULL) AS valid_id
    FROM test_predictions p LEFT JOIN submission_template t ON p.id = t.id)
GROUP BY file_name"""

STREAM_OOF_AUC = f"""
WITH {VALID_OOF_CTE},
levels AS (
    SELECT experiment_id, floor(prediction * 1024) AS lvl, sum(target) AS p, sum(1 - target) AS n,
        sum(sum(1 - target)) OVER (PARTITION BY experiment_id ORDER BY lvl) AS up_to
    FROM usable GROUP BY experiment_id, lvl)
SELECT experiment_id, sum(p)::BIGINT AS positive_count, sum(n)::BIGINT AS negative_count,
    sum(p * (up_to - n)) / nullif(sum(p) * sum(n), 0) AS auc_low,
    sum(p * (up_to - n / 2)) / nullif(sum(p) * sum(n), 0) AS auc,
    sum(p * up_to) / nullif(sum(p) * sum(n), 0) AS auc_high
FROM levels GROUP BY experiment_id"""
