from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from foldwright.errors import InvalidDataError
from foldwright.models.training import TrainingSet
from foldwright.models.trees import (
    ValidationAucTracker,
    TreeModel,
    best_round,
    truncate_ensemble,
    truncate_at_early_stop,
)
from foldwright.models.validation import load_model, early_stopping_curves
from foldwright.settings import Settings, TreeSettings
from tests.support import pairwise_auc, rows, table

SETTINGS = Settings(fold_count=2)
SMALL_TREE_SETTINGS = TreeSettings(
    "ordinal", depth=2, min_leaf_rows=5, row_share=0.9, rate=0.3, round_limit=4
)


@pytest.fixture(scope="module")
def sheets(spark):
    """Generate rows whose target depends on numeric `x` and categorical `word`.

    Both features include nulls, and `x` also includes NaN and infinite values.
    """
    return (
        spark.range(1200)
        .selectExpr(
            "id", "rand(1) AS x", "int(rand(2) * 12) AS group_no", "rand(3) AS noise"
        )
        .selectExpr(
            "id",
            "int(id % 2) AS fold",
            "int(x + group_no % 2 + noise > 1.5) AS target",
            """CASE id % 50 WHEN 0 THEN NULL WHEN 1 THEN double('nan') WHEN 2 THEN double('inf')
                WHEN 3 THEN double('-inf') ELSE x END AS x""",
            "if(id % 41 = 0, NULL, chr(97 + group_no)) AS word",
            "md5(string(id)) AS note",
            "3 AS constant",
        )
    )


@pytest.fixture(scope="module")
def training(sheets):
    return TrainingSet(sheets.drop("note"), SETTINGS)


def held_out_auc(model, training):
    scored_df = model.score(training.held_out_rows(0))
    return pairwise_auc(*zip(*rows(scored_df, "target", "prediction"), strict=True))


def test_patience_counts_from_first_best_round():
    curve = [0.6, 0.7, 0.7, 0.65, 0.9]
    assert truncate_at_early_stop(curve, 2) == curve[:4] and best_round(curve[:4]) == 2
    assert truncate_at_early_stop(curve, 3) == curve and best_round(curve) == 5


@pytest.mark.parametrize(
    ("categories", "separates"), [("native", 1), ("text", 1), ("ordinal", 0)]
)
def test_stump_separates_category_subset_only_when_unordered(
    sheets, categories, separates
):
    words_df = sheets.selectExpr(
        "id", "fold", "word", "ascii(word) % 2 AS target"
    ).dropna()
    training = TrainingSet(words_df, SETTINGS)
    stump = TreeModel.fit(
        training,
        0,
        replace(SMALL_TREE_SETTINGS, categories=categories, depth=1),
        rounds=1,
    )
    assert (held_out_auc(stump, training) == 1) == separates


def test_native_trees_treat_unseen_values_as_missing(spark, training):
    model = TreeModel.fit(
        training, 0, replace(SMALL_TREE_SETTINGS, categories="native"), rounds=2
    )
    records = [
        (i, 0.5, word, 3) for i, word in enumerate([None, "unseen", "__MISSING__"])
    ]
    scored_df = model.score(
        table(spark, "id bigint, x double, word string, constant int", records)
    )
    assert scored_df.select("prediction").distinct().count() == 1


def test_early_stopping_truncates_to_best_round_after_patience_is_exhausted(training):
    tree_settings = replace(
        SMALL_TREE_SETTINGS, categories="text", rate=0.8, round_limit=400, patience=2
    )
    model = TreeModel.fit_with_early_stopping(training, 0, tree_settings)
    assert model.rounds == best_round(model.curve) > 1
    assert len(model.curve) == model.rounds + tree_settings.patience
    assert held_out_auc(model, training) == pytest.approx(max(model.curve))


def test_validation_curve_matches_auc_of_each_truncated_ensemble(training, monkeypatch):
    monkeypatch.setattr("foldwright.models.trees.TREES_PER_PASS", 3)
    early_stopped = TreeModel.fit_with_early_stopping(training, 0, SMALL_TREE_SETTINGS)
    full_model = TreeModel.fit(
        training, 0, SMALL_TREE_SETTINGS, SMALL_TREE_SETTINGS.round_limit
    )
    truncated = [
        replace(full_model, classifier=truncate_ensemble(full_model.classifier, n))
        for n in (1, 2, 3, 4)
    ]
    assert early_stopped.curve == pytest.approx(
        [held_out_auc(model, training) for model in truncated]
    )


def test_fit_is_independent_of_held_out_rows_and_input_partitioning(sheets, training):
    overrides = {"target": "1 - target", "x": "-5", "word": "'leak'"}
    modified_df = sheets.drop("note").withColumns(
        {
            name: F.expr(f"if(fold = 0, {value}, {name})")
            for name, value in overrides.items()
        }
    )
    modified_training = TrainingSet(modified_df.repartition(5), SETTINGS)
    expected, actual = (
        rows(
            TreeModel.fit(source, 0, SMALL_TREE_SETTINGS, 3).score(training.rows),
            "id",
            "prediction",
        )
        for source in (training, modified_training)
    )
    assert expected == actual


@pytest.mark.parametrize("categories", ["text", "ordinal"])
def test_save_and_load_preserve_predictions_with_large_vocabulary(
    sheets, folder, categories
):
    training = TrainingSet(sheets, SETTINGS)
    full_model = TreeModel.fit(
        training, 0, replace(SMALL_TREE_SETTINGS, categories=categories), rounds=3
    )
    model = replace(full_model, classifier=truncate_ensemble(full_model.classifier, 2))
    model.save(folder / "model")
    reloaded = load_model(folder / "model")
    assert reloaded.rounds == 2
    expected = rows(model.score(sheets), "id", "prediction")
    assert rows(reloaded.score(sheets), "id", "prediction") == expected


def test_importances_sum_to_one_and_are_zero_for_constant_features(training):
    importances = TreeModel.fit(
        training, 0, replace(SMALL_TREE_SETTINGS, categories="text"), rounds=2
    ).importances()
    assert sum(importances.values()) == pytest.approx(1)
    assert importances["word"] > importances["x"] > importances["constant"] == 0


def test_importances_are_zero_when_trees_have_no_splits(training):
    model = TreeModel.fit_with_early_stopping(
        training, 0, replace(SMALL_TREE_SETTINGS, min_leaf_rows=5000)
    )
    assert model.rounds == 1
    assert model.importances() == {"x": 0, "word": 0, "constant": 0}


def test_single_class_validation_fold_disables_early_stopping(sheets):
    training = TrainingSet(
        sheets.drop("note").filter("fold = 1 OR target = 1"), SETTINGS
    )
    model = TreeModel.fit_with_early_stopping(training, 0, SMALL_TREE_SETTINGS)
    assert (model.rounds, list(model.curve)) == (SMALL_TREE_SETTINGS.round_limit, [])


@pytest.mark.parametrize("categories", ["native", "text"])
def test_trees_distinguish_all_categories_of_high_cardinality_feature(
    spark, categories
):
    df = spark.range(8000).selectExpr(
        "id",
        "int(id % 2) AS fold",
        "string(id div 8) AS word",
        "pmod(hash(word), 2) AS target",
    )
    training = TrainingSet(df, SETTINGS)
    tree_settings = replace(SMALL_TREE_SETTINGS, categories=categories, row_share=1.0)
    assert (
        held_out_auc(TreeModel.fit(training, 0, tree_settings, rounds=1), training) == 1
    )


def test_exceeding_category_limit_raises_error_with_column_name(training, monkeypatch):
    monkeypatch.setattr("foldwright.models.trees.MOST_CATEGORIES", 10)
    with pytest.raises(InvalidDataError, match="splits in word;"):
        TreeModel.fit(
            training, 0, replace(SMALL_TREE_SETTINGS, categories="text"), rounds=1
        )


def test_trees_learn_target_determined_only_by_missingness(spark):
    df = spark.range(1000).selectExpr(
        "id",
        "int(id % 2) AS fold",
        "int(id % 7 < 2) AS target",
        """CASE id % 7 WHEN 0 THEN NULL WHEN 1 THEN double('nan') WHEN 2 THEN double('-inf')
            WHEN 3 THEN 0.0 ELSE randn(1) END AS x""",
    )
    training = TrainingSet(df, SETTINGS)
    assert (
        held_out_auc(
            TreeModel.fit(training, 0, replace(SMALL_TREE_SETTINGS, depth=1), 1),
            training,
        )
        == 1
    )


def test_fit_is_independent_of_shuffle_partition_count(spark, sheets, monkeypatch):
    num_tasks = spark.sparkContext.defaultParallelism + 2
    monkeypatch.setattr("foldwright.models.training.ROWS_PER_TASK", 1200 // num_tasks)
    arrow_table = sheets.drop("note").toArrow()
    predictions = []
    for num_partitions in (2, 2 * num_tasks):
        session = spark.newSession()
        session.conf.set("spark.sql.shuffle.partitions", num_partitions)
        training = TrainingSet(session.createDataFrame(arrow_table), SETTINGS)
        scored_df = TreeModel.fit(training, 0, SMALL_TREE_SETTINGS, 3).score(
            training.rows
        )
        predictions.append(rows(scored_df, "id", "prediction"))
    assert (
        training.rows.rdd.getNumPartitions() >= num_tasks
        and predictions[0] == predictions[1]
    )


def test_refitted_trees_are_not_rescored_and_curve_ends_at_early_stop(
    training, monkeypatch
):
    scored_trees = []
    original_scores = ValidationAucTracker._scores

    def spy_scores(tracker, batch):
        scored_trees.extend(batch)
        return original_scores(tracker, batch)

    monkeypatch.setattr(ValidationAucTracker, "_scores", spy_scores)
    monkeypatch.setattr("foldwright.models.trees.TREES_PER_PASS", 1)
    tree_settings = replace(
        SMALL_TREE_SETTINGS, categories="text", rate=0.8, round_limit=400, patience=1
    )
    model = TreeModel.fit_with_early_stopping(training, 0, tree_settings)
    curve = rows(early_stopping_curves([model], training), "round_no", "is_best")
    assert len(scored_trees) == len(curve) > 2 * tree_settings.patience
    assert curve[-2:] == [(model.rounds, True), (model.rounds + 1, False)]


def test_validation_query_plan_includes_each_tree_once(training, executed_plans):
    model = TreeModel.fit(training, 0, replace(SMALL_TREE_SETTINGS, depth=1), rounds=6)
    tracker = ValidationAucTracker(
        model.inputs.with_vector(training.held_out_rows(0)), patience=10
    )
    executed_plans.clear()
    assert len(tracker.follow(model.classifier)) == 6
    assert executed_plans[0].count(" * ") == 6


def test_validation_query_plan_depth_is_independent_of_tree_count(
    training, executed_plans
):
    model = TreeModel.fit(training, 0, replace(SMALL_TREE_SETTINGS, depth=1), rounds=6)

    def count_projections(tree_count):
        tracker = ValidationAucTracker(
            model.inputs.with_vector(training.held_out_rows(0)), patience=10
        )
        executed_plans.clear()
        tracker.follow(truncate_ensemble(model.classifier, tree_count))
        return executed_plans[0].count("Project")

    assert count_projections(6) == count_projections(2)
