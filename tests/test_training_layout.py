import pytest

from foldwright.models.training import TrainingSet
from foldwright.settings import Settings


@pytest.mark.parametrize(
    ("row_count", "tasks"),
    [(50_000, 1), (800_000, 16), (5_000_000, 15), (30_000_000, 60)],
)
def test_partition_size_grows_with_row_count_up_to_limit(spark, row_count, tasks):
    df = spark.range(100, numPartitions=1).selectExpr("id", "0 AS fold", "0 AS target")
    training = TrainingSet(df, Settings(), expected_rows=row_count)
    assert training.rows.rdd.getNumPartitions() == tasks
