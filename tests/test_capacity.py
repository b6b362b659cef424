import threading
import time

import pytest
from pyspark.ml.classification import GBTClassifier

from foldwright.models.capacity import room_to_fit
from foldwright.models.training import TrainingSet
from foldwright.models.trees import ValidationAucTracker, TreeModel
from foldwright.runtime import map_concurrently
from foldwright.settings import Settings, TreeSettings
from tests.support import rows

pytestmark = pytest.mark.alone


def test_fits_exceeding_cache_capacity_run_sequentially(spark, monkeypatch):
    running, concurrency_levels = [], []

    def fake_fit(estimator, dataset):
        running.append(estimator)
        time.sleep(0.5)
        concurrency_levels.append(len(running))
        running.remove(estimator)

    monkeypatch.setattr(GBTClassifier, "fit", fake_fit)
    monkeypatch.setattr("foldwright.models.capacity.CACHED_ROWS_PER_CORE", 1)
    train_df = spark.range(900).selectExpr(
        "id", "int(id % 3) AS fold", "id % 2 AS target", "id AS x"
    )
    training = TrainingSet(train_df, Settings(fold_count=3))
    tree_settings = TreeSettings("ordinal", depth=1, min_leaf_rows=1)
    map_concurrently(
        spark,
        lambda fold: TreeModel.fit(training, fold, tree_settings, 1),
        training.folds,
    )
    assert concurrency_levels == [1, 1, 1]


def test_small_fits_run_concurrently_after_large_fit_fails(spark):
    with pytest.raises(ValueError), room_to_fit(spark, 10**12):
        raise ValueError
    barrier = threading.Barrier(3, timeout=30)

    def fit(_):
        with room_to_fit(spark, 1000):
            return barrier.wait()

    assert sorted(map_concurrently(spark, fit, range(3))) == [0, 1, 2]


def test_broadcast_block_size_is_reduced_until_last_fit_ends(spark):
    def get_block_size():
        return spark.sparkContext.getConf().get("spark.broadcast.blockSize")

    with room_to_fit(spark, 1000):
        with room_to_fit(spark, 1000):
            assert get_block_size() == "128k"
        assert get_block_size() == "128k"
    assert get_block_size() is None


def test_small_fits_respect_concurrency_limit(spark):
    limit = max(spark.sparkContext.defaultParallelism, 5)
    running = []
    concurrency_levels = []

    def fit(fit_id):
        with room_to_fit(spark, 1000):
            running.append(fit_id)
            time.sleep(0.5)
            concurrency_levels.append(len(running))
            running.remove(fit_id)

    map_concurrently(spark, fit, range(2 * limit), 2 * limit)
    assert len(concurrency_levels) == 2 * limit and max(concurrency_levels) <= limit


def test_large_fits_cache_encoded_rows_without_changing_predictions(spark, monkeypatch):
    train_df = spark.range(900).selectExpr(
        "id", "int(id % 3) AS fold", "int(rand(1) * 900 < id) AS target", "id AS x"
    )
    monkeypatch.setattr("foldwright.models.training.ROWS_PER_TASK", 300)
    training = TrainingSet(train_df, Settings(fold_count=3), expected_rows=900)
    tree_settings = TreeSettings("ordinal", depth=2, min_leaf_rows=1, row_share=0.5)
    fit_calls, original_fit = [], GBTClassifier.fit

    def spy_fit(estimator, dataset):
        fit_calls.append((dataset, dataset.storageLevel.useMemory))
        return original_fit(estimator, dataset)

    def fit_and_predict():
        return rows(
            TreeModel.fit(training, 0, tree_settings, 2).score(training.rows),
            "id",
            "prediction",
        )

    monkeypatch.setattr(GBTClassifier, "fit", spy_fit)
    uncached_predictions = fit_and_predict()
    monkeypatch.setattr("foldwright.models.capacity.ROWS_WORTH_CACHING", 600)
    assert fit_and_predict() == uncached_predictions
    assert [was_cached for _, was_cached in fit_calls] == [False, True]
    assert not any(dataset.storageLevel.useMemory for dataset, _ in fit_calls)


def test_memory_safeguards_stay_active_during_validation_scoring(spark, monkeypatch):
    observed = []

    def fake_follow(tracker, classifier):
        is_monitored = any(
            thread.name == "foldwright-memory" for thread in threading.enumerate()
        )
        observed.append(
            (
                spark.sparkContext.getConf().get("spark.broadcast.blockSize"),
                is_monitored,
            )
        )
        return [0.5]

    monkeypatch.setattr(ValidationAucTracker, "follow", fake_follow)
    train_df = spark.range(900).selectExpr(
        "id", "int(id % 3) AS fold", "id % 2 AS target", "id AS x"
    )
    tree_settings = TreeSettings("text", depth=1, min_leaf_rows=1, round_limit=1)
    TreeModel.fit_with_early_stopping(
        TrainingSet(train_df, Settings(fold_count=3)), 0, tree_settings
    )
    assert observed == [("128k", True)]
