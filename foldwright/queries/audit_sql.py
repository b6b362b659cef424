"""DuckDB SQL reference implementations of the audit queries."""

from foldwright.queries.common_sql import INPUT_CTES

INPUT_CHECKS = """
SELECT count(*) AS train_count, (SELECT count(*) FROM test_rows) AS test_count,
    (SELECT count(*) FROM submission_template) AS template_count,
    count(*) FILTER (addicted_label = 0) AS negative_count,
    count(*) FILTER (addicted_label = 1) AS positive_count,
    (SELECT count(*) FROM test_rows a FULL JOIN submission_template b ON a.id = b.id
        WHERE a.id IS NULL OR b.id IS NULL) AS unmatched_template_ids,
    train_count - negative_count - positive_count AS bad_targets,
    (negative_count = 0)::INT + (positive_count = 0)::INT AS absent_classes,
    count(*) - count(id) + (SELECT count(*) - count(id) FROM test_rows) AS null_ids,
    count(id) - count(DISTINCT id)
        + (SELECT count(id) - count(DISTINCT id) FROM test_rows) AS repeated_ids,
    (negative_count BETWEEN 1 AND 4)::INT + (positive_count BETWEEN 1 AND 4)::INT AS small_classes
FROM train_rows"""

FEATURE_KINDS = f"""
WITH {INPUT_CTES}
SELECT feature, distinct_count, if(numerical, 'numerical', 'categorical') AS kind FROM kinds"""

COLUMN_PROFILE_COUNTS = f"""
WITH {INPUT_CTES},
totals AS (
    SELECT feature, dtype, is_numeric, count(*) AS n, count(txt) AS filled,
        count(DISTINCT txt) AS uniq
    FROM all_cells WHERE side = 'train' GROUP BY ALL),
tops AS (
    SELECT feature, x, txt, count(*) AS frequency
    FROM all_cells WHERE side = 'train' AND txt IS NOT NULL GROUP BY feature, x, txt
    QUALIFY row_number() OVER (PARTITION BY feature ORDER BY count(*) DESC, x, txt) = 1)
SELECT feature AS column_name, dtype, filled AS non_null_count, n - filled AS missing_count,
    (n - filled) / n AS missing_rate, uniq AS unique_count, uniq / nullif(filled, 0) AS unique_rate,
    x AS top_number, if(is_numeric, NULL, txt) AS top_text, coalesce(frequency, 0) AS top_frequency,
    uniq <= 1 AS suspected_constant, coalesce(unique_rate >= 0.98, false) AS suspected_id,
    NOT is_numeric OR uniq <= 50 AS suspected_categorical
FROM totals LEFT JOIN tops USING (feature)"""

_OUTLIER_BOUNDS_CTES = f"""{INPUT_CTES},
numbers AS (
    SELECT id, feature, x, if(isfinite(x), x, NULL) AS v FROM all_cells WHERE side = 'train'),
sorted AS (
    SELECT feature, list(v ORDER BY v) AS vs FROM numbers WHERE v IS NOT NULL GROUP BY feature),
quantiles AS (
    SELECT feature, list_transform(
        list_transform([0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99]::DOUBLE[],
            lambda p: p * (len(vs) - 1)),
        lambda h: vs[floor(h)::BIGINT + 1]
            + (vs[ceil(h)::BIGINT + 1] - vs[floor(h)::BIGINT + 1]) * (h - floor(h))) AS q
    FROM sorted),
fenced AS (
    SELECT *, q[3] - 3 * (q[5] - q[3]) AS low, q[5] + 3 * (q[5] - q[3]) AS high
    FROM numbers LEFT JOIN quantiles USING (feature))"""

COLUMN_PROFILE_NUMERIC = f"""
WITH {_OUTLIER_BOUNDS_CTES},
centred AS (SELECT *, v - avg(v) OVER (PARTITION BY feature) AS d FROM fenced)
SELECT feature AS column_name, min(v) AS min_value, q[1] AS q01, q[2] AS q05, q[3] AS q25,
    q[4] AS q50, q[5] AS q75, q[6] AS q95, q[7] AS q99, max(v) AS max_value, avg(v) AS mean_value,
    stddev_samp(v) AS std_value,
    CASE WHEN count(v) < 3 THEN NULL WHEN min(v) = max(v) THEN 0
        ELSE avg(d * d * d) / pow(avg(d * d), 1.5)
            * sqrt(count(v) * (count(v) - 1)) / (count(v) - 2) END AS skew_value,
    count(*) FILTER (isinf(x)) AS infinite_count, count(*) FILTER (v < 0) AS negative_count,
    count(*) FILTER (v < low OR v > high) AS iqr_outlier_count
FROM centred GROUP BY feature, q"""

COLUMN_SUMMARY = f"""
SELECT * FROM ({COLUMN_PROFILE_COUNTS}) JOIN ({COLUMN_PROFILE_NUMERIC}) USING (column_name)"""

OUTLIER_VALUES = f"""
WITH {_OUTLIER_BOUNDS_CTES}
SELECT id, feature, if(v < low, 'low', 'high') AS side, v AS feature_value,
    if(v < low, low, high) AS fence
FROM fenced WHERE (v < low OR v > high) AND feature NOT IN ('id', 'addicted_label')"""

LABEL_BALANCE = """
SELECT addicted_label AS target, count(*) AS row_count,
    count(*) / sum(count(*)) OVER () AS class_rate, (count(*) OVER ())::INT AS class_count
FROM train_rows GROUP BY addicted_label"""

ID_TARGET_SPEARMAN = """
SELECT count(*) AS row_count, nullif(corr(by_id, by_label), 'NaN'::DOUBLE) AS spearman
FROM (
    SELECT rank() OVER (ORDER BY id) AS by_id, rank() OVER (ORDER BY addicted_label)
        + (count(*) OVER (PARTITION BY addicted_label) - 1) / 2 AS by_label
    FROM train_rows)"""

ROLLING_POSITIVE_RATE = """
SELECT id, row_number() OVER (ORDER BY id) AS row_no, span_rows,
    avg(addicted_label) OVER (ORDER BY id ROWS span_rows - 1 PRECEDING) AS positive_rate
FROM (
    SELECT id, addicted_label, least(1000, greatest(50, count(*) OVER () // 100))::INT AS span_rows
    FROM train_rows)
QUALIFY row_no >= span_rows"""

TRAIN_TEST_SUMMARY = f"""
WITH {INPUT_CTES},
sides AS (
    SELECT side, feature, dtype, count(DISTINCT txt) AS uniq,
        (count(*) - count(txt)) / count(*) AS missing_rate, min(x) AS low, max(x) AS high,
        nullif(sum(x) / count(x), 'NaN'::DOUBLE) AS mean
    FROM cells GROUP BY ALL),
one_sided AS (
    SELECT feature, min(side) AS side FROM cells WHERE txt IS NOT NULL
    GROUP BY feature, txt HAVING count(DISTINCT side) = 1)
SELECT k.feature, a.dtype, a.uniq AS train_unique, coalesce(b.uniq, 0) AS test_unique,
    a.missing_rate AS train_missing_rate, b.missing_rate AS test_missing_rate,
    if(numerical, a.low, NULL) AS train_min, if(numerical, b.low, NULL) AS test_min,
    if(numerical, a.high, NULL) AS train_max, if(numerical, b.high, NULL) AS test_max,
    if(numerical, a.mean, NULL) AS train_mean, if(numerical, b.mean, NULL) AS test_mean,
    if(numerical, (SELECT count(*) FROM cells c WHERE c.side = 'test' AND c.feature = k.feature
        AND c.x < a.low), NULL) AS test_below_train_min,
    if(numerical, (SELECT count(*) FROM cells c WHERE c.side = 'test' AND c.feature = k.feature
        AND c.x > a.high), NULL) AS test_above_train_max,
    if(numerical, NULL, (SELECT count(*) FROM one_sided o WHERE o.feature = k.feature
        AND o.side = 'train')) AS train_only_category_count,
    if(numerical, NULL, (SELECT count(*) FROM one_sided o WHERE o.feature = k.feature
        AND o.side = 'test')) AS test_only_category_count
FROM kinds k
JOIN sides a ON a.feature = k.feature AND a.side = 'train'
LEFT JOIN sides b ON b.feature = k.feature AND b.side = 'test'"""

CATEGORY_SUPPORT_DIFFERENCE = f"""
WITH {INPUT_CTES}
SELECT feature, txt AS category, min(side) AS side, count(*) AS row_count
FROM cells JOIN kinds USING (feature) WHERE NOT numerical AND txt IS NOT NULL
GROUP BY feature, txt HAVING count(DISTINCT cells.side) = 1"""

MISSING_BY_COLUMN = f"""
WITH {INPUT_CTES}
SELECT feature, count(*) FILTER (side = 'train' AND txt IS NULL) AS train_missing_count,
    avg((txt IS NULL)::DOUBLE) FILTER (side = 'train') AS train_missing_rate,
    count(*) FILTER (side = 'test' AND txt IS NULL) AS test_missing_count,
    avg((txt IS NULL)::DOUBLE) FILTER (side = 'test') AS test_missing_rate,
    test_missing_rate - train_missing_rate AS missing_rate_difference,
    avg((txt IS NULL)::DOUBLE) FILTER (target = 0) AS target_0_missing_rate,
    avg((txt IS NULL)::DOUBLE) FILTER (target = 1) AS target_1_missing_rate,
    coalesce(abs(missing_rate_difference) > 0.05, false) AS gap_flag
FROM cells GROUP BY feature"""

MISSING_ROW_SUMMARY = f"""
WITH {INPUT_CTES}
SELECT count(*) AS row_count, avg(lacking) AS mean_missing, stddev_samp(lacking) AS std_missing,
    min(lacking)::INT AS min_missing, quantile_cont(lacking, 0.25) AS q25,
    quantile_cont(lacking, 0.5) AS q50, quantile_cont(lacking, 0.75) AS q75,
    max(lacking)::INT AS max_missing,
    nullif(corr(lacking, target), 'NaN'::DOUBLE) AS target_correlation
FROM patterns"""

MISSING_PATTERNS_TOP = f"""
WITH {INPUT_CTES}
SELECT pattern, (row_number() OVER (ORDER BY count(*) DESC, pattern))::INT AS place,
    count(*) AS row_count, count(*) / sum(count(*)) OVER () AS row_rate
FROM patterns GROUP BY pattern QUALIFY place <= 20"""

CO_MISSING_PAIRS_TOP = f"""
WITH {INPUT_CTES},
gaps AS (SELECT id, no, feature FROM cells WHERE side = 'train' AND txt IS NULL)
SELECT a.feature AS left_feature, b.feature AS right_feature,
    (row_number() OVER (ORDER BY count(*) DESC, a.no, b.no))::INT AS place, count(*) AS row_count
FROM gaps a JOIN gaps b ON a.id = b.id AND a.no < b.no
GROUP BY a.feature, b.feature, a.no, b.no QUALIFY place <= 30"""

DUPLICATE_SUMMARY = f"""
WITH {INPUT_CTES},
twins AS (
    SELECT count(target) AS n, count(DISTINCT target) AS labels, count(DISTINCT side) AS sides,
        count(*) - count(DISTINCT id) AS shared_ids
    FROM tuples GROUP BY twin)
SELECT coalesce(sum(n - 1) FILTER (n > 0), 0)::BIGINT AS feature_duplicate_count,
    count(*) FILTER (n > 1) AS duplicate_group_count,
    count(*) FILTER (labels = 2) AS conflicting_label_group_count,
    coalesce(sum(shared_ids), 0)::BIGINT AS train_test_exact_overlap_count,
    count(*) FILTER (sides = 2) AS train_test_overlap_without_id_count
FROM twins"""

DUPLICATE_GROUPS = f"""
WITH {INPUT_CTES}
SELECT id, min(id) OVER w AS group_id, count(*) OVER w AS group_size,
    (sum(target) OVER w)::BIGINT AS positive_count,
    positive_count BETWEEN 1 AND group_size - 1 AS conflicting
FROM tuples WHERE side = 'train' WINDOW w AS (PARTITION BY twin) QUALIFY group_size > 1"""

TRAIN_TEST_OVERLAP_ROWS = f"""
WITH {INPUT_CTES}
SELECT b.id, count(*) AS train_count, sum(a.target)::BIGINT AS positive_count,
    min(a.id) AS first_train_id, bool_or(a.id = b.id) AS same_id
FROM tuples a JOIN tuples b USING (twin) WHERE a.side = 'train' AND b.side = 'test' GROUP BY b.id"""

FEATURE_DRIFT_DISTANCE = f"""
WITH {INPUT_CTES},
gaps AS (
    SELECT feature, x, txt, count(*) FILTER (side = 'train') / (SELECT count(*) FROM train_rows)
        - count(*) FILTER (side = 'test') / nullif((SELECT count(*) FROM test_rows), 0) AS gap
    FROM cells GROUP BY feature, x, txt),
running AS (
    SELECT *, sum(gap) OVER (PARTITION BY feature ORDER BY x NULLS FIRST) AS so_far FROM gaps)
SELECT feature, if(numerical, 'numerical', 'categorical') AS kind,
    if(numerical, max(abs(so_far)), sum(abs(gap)) / 2) AS distance
FROM running JOIN kinds USING (feature) GROUP BY feature, numerical"""
