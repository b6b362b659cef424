"""DuckDB SQL equivalents of the fold queries."""

from foldwright.queries.common_sql import INPUT_CTES

ORDERED_FOLDS = """
WITH lined_up AS (
    SELECT id, addicted_label AS target,
        row_number() OVER (PARTITION BY addicted_label ORDER BY id) AS place,
        (row_number() OVER (
            ORDER BY addicted_label <> (SELECT arg_min(addicted_label, id) FROM train_rows), id)
            - 1) % 5 AS dealt
    FROM train_rows),
quota AS (
    SELECT target, dealt, row_number() OVER (PARTITION BY target ORDER BY dealt) AS place
    FROM lined_up)
SELECT id, quota.dealt::INT AS fold, target FROM lined_up JOIN quota USING (target, place)"""

FOLD_REPORT = """
SELECT fold, count(*) AS row_count, count(*) FILTER (target = 1) AS positive_count,
    count(*) FILTER (target <> 1) AS negative_count, avg(target) AS positive_rate
FROM fold_assignments GROUP BY fold"""

FOLD_FILE_CHECKS = """
SELECT *, absent_ids + unknown_rows + repeated_rows + bad_fold_rows + target_mismatch_rows
    + weak_folds = 0 AS passed
FROM (
    SELECT fold_version, count(*) AS row_count,
        (SELECT count(*) FROM train_rows) - count(DISTINCT t.id) AS absent_ids,
        count(*) - count(t.id) AS unknown_rows, count(a.id) - count(DISTINCT a.id) AS repeated_rows,
        count(*) FILTER (fold IS NULL OR fold NOT BETWEEN 0 AND 4) AS bad_fold_rows,
        count(t.id) FILTER (target IS DISTINCT FROM addicted_label) AS target_mismatch_rows,
        (5 - (SELECT count(*) FROM (
            SELECT fold FROM archived_folds b
            WHERE b.fold_version = a.fold_version AND fold BETWEEN 0 AND 4 AND target IN (0, 1)
            GROUP BY fold HAVING count(DISTINCT target) = 2)))::INT AS weak_folds
    FROM archived_folds a LEFT JOIN train_rows t ON a.id = t.id GROUP BY fold_version)"""

FOLD_FILE_DIFFERENCE = """
SELECT *, archived_only_count = 0 AND stored_only_count = 0 AS identical
FROM (
    SELECT fold_version, count(DISTINCT s.id) AS shared_count,
        count(*) - count(DISTINCT s.id) AS archived_only_count,
        (SELECT count(*) FROM fold_assignments) - count(DISTINCT s.id) AS stored_only_count
    FROM archived_folds a
    LEFT JOIN fold_assignments s ON a.id = s.id AND a.fold = s.fold AND a.target = s.target
    GROUP BY fold_version)"""

LEAKAGE_CTES = f"""{INPUT_CTES},
folded AS (
    SELECT id, fold, t.target, twin FROM tuples t JOIN fold_assignments USING (id)
    WHERE side = 'train'),
leaks AS (
    SELECT id, fold,
        EXISTS (FROM folded b WHERE a.twin = b.twin AND a.fold <> b.fold) AS leaked,
        EXISTS (FROM folded b WHERE a.twin = b.twin AND a.fold <> b.fold AND a.target <> b.target)
            AS conflicting
    FROM folded a)"""

FOLD_DUPLICATE_LEAKAGE = f"""
WITH {LEAKAGE_CTES}
SELECT fold, count(*) AS row_count, count(*) FILTER (leaked) AS leaked_count,
    count(*) FILTER (conflicting) AS conflicting_count, leaked_count / row_count AS leaked_rate
FROM leaks GROUP BY fold"""
