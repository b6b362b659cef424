import numpy as np
import pytest

from foldwright.llm.boosting import Boosting, Forest, sigmoid
from foldwright.llm.corpus import to_text_rows
from foldwright.llm.labelled import with_labels
from foldwright.llm.quality_classifier import (
    TextStatistics,
    fit_quality_model,
    score_quality,
)
from tests.llm.support import (
    make_corpus,
    get_valid_documents,
    make_edge_case_documents,
    make_random_text,
)
from tests.support import pairwise_auc, rows, table


@pytest.fixture(scope="module")
def interaction():
    """Fit a forest on half of an XOR dataset; return it with the held-out features and labels."""
    features = np.random.default_rng(0).normal(size=(4000, 4))
    features[:, 3] = 1
    labels = ((features[:, 0] > 0.3) ^ (features[:, 1] > -0.2)).astype(int)
    return (
        Forest.fit(features[:2000], labels[:2000], Boosting(30, 3)),
        features[2000:],
        labels[2000:],
    )


def test_forest_learns_feature_interaction(interaction):
    forest, features, labels = interaction
    assert pairwise_auc(labels, forest.probabilities(features)) > 0.99


def test_vectorized_traversal_matches_recursive_traversal(interaction):
    forest, features, _ = interaction

    def get_leaf_value(row, tree, node=0):
        if node >= 7:
            return forest.leaves[tree, node - 7]
        go_right = row[forest.features[tree, node]] > forest.thresholds[tree, node]
        return get_leaf_value(row, tree, 2 * node + (2 if go_right else 1))

    margins = [
        forest.bias + sum(get_leaf_value(row, tree) for tree in range(30))
        for row in features[:50]
    ]
    assert forest.probabilities(features[:50]) == pytest.approx(
        sigmoid(np.array(margins))
    )


def test_computes_statistics_for_short_text():
    stats = TextStatistics.of(b"No no no no no;\n\n42 #x.\n42 #x.")
    assert (stats.words, stats.words_per_line, stats.top_word_share) == (9, 3, 3 / 9)
    assert (stats.stutter_share, stats.symbol_share, stats.digit_share) == (
        2 / 9,
        2 / 21,
        4 / 21,
    )
    assert (
        stats.repeated_line_share == pytest.approx(1 / 3) == stats.unfinished_line_share
    )


def test_detects_unseen_low_quality_text_and_scores_edge_cases(spark):
    # Synthetic low-quality text: all caps with exclamation marks, and a single repeated word.
    transforms = [
        str,
        str,
        lambda text: text.upper().replace(" ", "!! "),
        lambda text: text[:5] * 50,
    ]
    documents = [
        (i, transforms[i % 4](make_random_text(i, 30 + i % 50))) for i in range(240)
    ]
    labels = [(i, int(i % 4 < 2)) for i in range(200)] + [
        (0, None),
        (None, 0),
        (1000, None),
    ]
    corpus_df = make_corpus(spark, documents + make_edge_case_documents())
    model = fit_quality_model(
        corpus_df, table(spark, "doc_id long, quality int", labels)
    )
    scores = rows(score_quality(corpus_df, model))
    assert [doc_id for doc_id, _ in scores] == sorted(
        doc_id
        for doc_id, _ in get_valid_documents(documents + make_edge_case_documents())
    )
    assert all(0 <= score <= 1 for _, score in scores)
    assert all(
        (score > 0.5) == (doc_id % 4 < 2)
        for doc_id, score in scores
        if 200 <= doc_id < 240
    )


def test_single_class_or_empty_labels_give_constant_predictions():
    features = np.arange(20.0).reshape(10, 2)
    assert (Forest.fit(features, np.ones(10)).probabilities(features) > 0.9).all()
    assert (Forest.fit(features[:0], np.ones(0)).probabilities(features) == 0.5).all()


def test_training_sample_respects_max_rows(spark):
    corpus_df = to_text_rows(make_corpus(spark, [(i % 50, "text") for i in range(100)]))
    labels_df = spark.range(50).selectExpr("id AS doc_id", "id % 2 AS quality")
    sample = rows(
        with_labels(corpus_df, labels_df, "quality", max_rows=7), "doc_id", "label"
    )
    assert len(sample) == len(set(sample)) == 7 and all(
        doc_id % 2 == label for doc_id, label in sample
    )
