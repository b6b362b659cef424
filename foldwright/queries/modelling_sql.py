"""DuckDB SQL equivalent of the class-prior model, the only model with a closed form."""

PRIOR_MODEL_SCORES = """
WITH folded AS (SELECT id, fold, addicted_label FROM train_rows JOIN fold_assignments USING (id)),
priors AS (
    SELECT range::INT AS fold,
        (SELECT avg(addicted_label) FROM folded WHERE folded.fold <> range) AS prediction
    FROM range(5))
SELECT 'train' AS side, id, fold, prediction FROM folded JOIN priors USING (fold)
UNION ALL SELECT 'test', id, NULL, (SELECT avg(prediction) FROM priors) FROM test_rows"""
