import re

from foldwright.operators.grouped_folds import find_near_duplicate_groups
from tests.support import rows


def test_near_duplicate_search_hashes_each_feature_twice(spark, executed_plans):
    train_df = spark.range(6).selectExpr(
        "id", "0 AS target", "id div 2 AS a", "-a AS b", "id AS c"
    )
    groups_df = find_near_duplicate_groups(train_df)
    assert (
        max(len(re.findall(r"xxhash64\([01], \d, ", plan)) for plan in executed_plans)
        == 6
    )
    assert rows(groups_df, "id", "group_id") == [(i, i - i % 2) for i in range(6)]
