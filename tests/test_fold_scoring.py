import pytest

from foldwright.models.prior import PriorModel
from foldwright.models.training import TrainingSet
from foldwright.models.trees import TreeVectorizer, TreeModel
from foldwright.models.validation import predict_ensemble, predict_out_of_fold
from foldwright.settings import Settings, TreeSettings
from tests.support import rows


def test_out_of_fold_scoring_preserves_partition_count(spark):
    train_df = spark.range(200).selectExpr(
        "id", "int(id % 5) AS fold", "id % 2 AS target"
    )
    training = TrainingSet(train_df, Settings(), expected_rows=500_000)
    scored = predict_out_of_fold(
        [PriorModel(fold / 8) for fold in training.folds], training
    )
    assert training.held_out_rows(0).rdd.getNumPartitions() == 2
    assert scored.rdd.getNumPartitions() == training.rows.rdd.getNumPartitions() == 10
    assert rows(scored, "id", "prediction") == [(i, i % 5 / 8) for i in range(200)]


@pytest.mark.parametrize(("rare_rows", "encodings"), [(0, 1), (1, 2)])
def test_folds_with_equal_dictionaries_encode_test_rows_once(
    spark, monkeypatch, rare_rows, encodings
):
    train_df = spark.range(90).selectExpr(
        "id",
        "int(id % 3) AS fold",
        "id % 2 AS target",
        f"if(id < {rare_rows}, 'amber', if(id % 2 = 0, 'blue', 'red')) AS colour",
    )
    training = TrainingSet(train_df, Settings(fold_count=3))
    tree_settings = TreeSettings("ordinal", depth=1, min_leaf_rows=1)
    models = [
        TreeModel.fit(training, fold, tree_settings, 1 + fold)
        for fold in training.folds
    ]
    test_df = train_df.select("id", "colour")
    fold_predictions = [
        dict(rows(model.score(test_df), "id", "prediction")) for model in models
    ]
    encode_calls = []
    original_with_vector = TreeVectorizer.with_vector

    def spy_with_vector(vectorizer, df):
        encode_calls.append(vectorizer)
        return original_with_vector(vectorizer, df)

    monkeypatch.setattr(TreeVectorizer, "with_vector", spy_with_vector)
    scored = predict_ensemble(models, test_df).select("id", "fold_predictions")
    assert dict(scored.collect()) == {
        i: [fold[i] for fold in fold_predictions] for i in range(90)
    }
    assert len(encode_calls) == encodings
