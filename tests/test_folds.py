from collections import Counter
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from foldwright.errors import InvalidDataError
from foldwright.operators.folds import (
    assign_ordered_folds,
    require_valid_folds,
    assign_shuffled_folds,
)
from foldwright.plans.folds import make_folds
from foldwright.queries import jobs
from tests.awkward_tables import make_edge_case_tables, write_table
from tests.support import snapshot_files, rows


@pytest.fixture(scope="module")
def train(spark):
    return spark.range(503).selectExpr("id * 7 AS id", "int(id % 10 < 7) AS target")


def test_stored_folds_are_stratified_and_shuffled(spark, awkward):
    assignments = rows(jobs.make_folds(spark, awkward))
    labels = {
        row["id"]: row["addicted_label"]
        for row in make_edge_case_tables()["train_rows"]
    }
    assert [(row_id, target) for row_id, _, target in assignments] == sorted(
        labels.items()
    )
    for classes in ({0}, {1}, {0, 1}):
        folds = [fold for _, fold, target in assignments if target in classes]
        sizes = Counter(folds)
        assert sorted(sizes) == [0, 1, 2, 3, 4]
        assert max(sizes.values()) - min(sizes.values()) <= 1
        assert folds != sorted(folds) and folds[5:] != folds[:-5]


def test_folds_depend_on_seed_but_not_on_row_order_or_partitioning(
    train, many_partitions
):
    assignments = rows(assign_shuffled_folds(train))
    assert (
        rows(assign_shuffled_folds(train.orderBy(F.desc("id")).repartition(3)))
        == assignments
    )
    assert rows(assign_shuffled_folds(train, seed=43)) != assignments


def test_ordered_folds_with_fewer_rows_than_folds(train):
    assert rows(assign_ordered_folds(train.filter("id BETWEEN 42 AND 56")), "fold") == [
        (0,),
        (1,),
        (2,),
    ]
    assert assign_ordered_folds(train.filter("false")).isEmpty()


def test_make_folds_is_idempotent_and_rejects_changed_input(workspace, train):
    assignments = rows(make_folds(workspace, train))
    snapshot = snapshot_files(workspace.fold_table.uri)
    assert rows(make_folds(workspace, train)) == assignments
    with pytest.raises(InvalidDataError, match="not those of this train table"):
        make_folds(workspace, train.filter("id > 0"))
    assert snapshot_files(workspace.fold_table.uri) == snapshot
    assert "| 4 | 100 |" in (workspace / "reports/fold_report.md").read_text()


def test_custom_fold_count_without_shuffling(workspace, train):
    settings = replace(workspace.settings, fold_count=3, shuffle=False)
    folds_df = make_folds(replace(workspace, settings=settings), train)
    folds = [fold for _, fold in rows(folds_df.filter("target = 1"), "id", "fold")]
    assert folds == sorted(folds) and set(folds) == {0, 1, 2}


def test_no_folds_are_created_when_class_has_too_few_rows(
    spark, workspace, train, tmp_path
):
    with pytest.raises(InvalidDataError, match="each class"):
        make_folds(workspace, train.filter("target = 1 OR id < 70"))
    assert not workspace.fold_table.exists()
    write_table(
        tmp_path, "train_rows", [{"id": i, "addicted_label": i % 2} for i in range(9)]
    )
    assert jobs.make_folds(spark, str(tmp_path)).isEmpty()


@pytest.mark.parametrize(
    ("spoil", "complaint"),
    [
        (lambda folds: folds.drop("fold"), "columns absent"),
        (lambda folds: folds.filter("false"), "no rows"),
        (lambda folds: folds.filter("id > 0"), "absent_ids=1"),
        (lambda folds: folds.union(folds.filter("id = 0")), "repeated_rows=1"),
        (lambda folds: folds.withColumn("fold", F.expr("fold % 4")), "weak_folds=1"),
        (
            lambda folds: folds.withColumn("target", 1 - folds.target),
            "target_mismatch_rows=503",
        ),
    ],
)
def test_invalid_fold_tables_are_rejected(train, spoil, complaint):
    valid_df = train.selectExpr("*", "int(id DIV 70 % 5) AS fold")
    with pytest.raises(InvalidDataError, match=complaint):
        require_valid_folds(spoil(valid_df), train)
