"""Missing-value statistics by column, row and feature combination, from shared pattern counts."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldwright.functions.sql import array, literal, aliased_columns, literal_at
from foldwright.functions.values import COMPLETE_PATTERN, PATTERN_SEPARATOR, is_missing
from foldwright.operators.layout import union_train_test, get_feature_fields
from foldwright.operators.ordering import rank_top_n
from foldwright.runtime import materialize

# Flag features whose train and test missing rates differ by more than this threshold.
MISSING_RATE_GAP = 0.05


@dataclass(frozen=True)
class MissingPatterns:
    """Row counts by ``side``, ``target`` and ``flags`` (one missing indicator per feature)."""

    features: list[str]
    counts: DataFrame
    train_size: DataFrame

    @classmethod
    def of(cls, train: DataFrame, test: DataFrame | None = None) -> MissingPatterns:
        fields = get_feature_fields(train)
        combined_df = union_train_test(train, train.limit(0) if test is None else test)
        patterns = combined_df.groupBy(
            "side", "target", *aliased_columns(flags=array(map(is_missing, fields)))
        )
        names = [field.name for field in fields]
        return cls(
            names,
            patterns.agg(*aliased_columns(size="count(*)")),
            train.agg(F.count("*")),
        )

    def materialized(self) -> MissingPatterns:
        """Return a copy with the counts materialized for reuse across summaries."""
        return replace(self, counts=materialize(self.counts))

    def by_column(self) -> DataFrame:
        """Compute each feature's missing rate in train, in test and per target class."""

        def missing_count(condition: str) -> str:
            return f"sum(if({condition} AND missing, size, 0))"

        def missing_rate(condition: str) -> str:
            return (
                f"try_divide({missing_count(condition)}, sum(if({condition}, size, 0)))"
            )

        in_train = "side = 'train'"
        in_test = "side = 'test'"
        rate_diff = f"{missing_rate(in_test)} - {missing_rate(in_train)}"
        explode_flags = "posexplode_outer(flags) AS (no, missing)"
        feature_indices = self.counts.sparkSession.range(
            len(self.features), numPartitions=1
        )
        return (
            self.counts.selectExpr("side", "target", "size", explode_flags)
            .unionByName(
                feature_indices.selectExpr("int(id) AS no"), allowMissingColumns=True
            )
            .groupBy(*aliased_columns(feature=literal_at(self.features, "no")))
            .agg(
                *aliased_columns(
                    train_missing_count=missing_count(in_train),
                    train_missing_rate=missing_rate(in_train),
                    test_missing_count=missing_count(in_test),
                    test_missing_rate=missing_rate(in_test),
                    missing_rate_difference=rate_diff,
                    target_0_missing_rate=missing_rate("target = 0"),
                    target_1_missing_rate=missing_rate("target = 1"),
                    gap_flag=f"coalesce(abs({rate_diff}) > {literal(MISSING_RATE_GAP)}, false)",
                )
            )
        )

    def row_summary(self) -> DataFrame:
        """Summarize the missing-feature count per train row and its correlation with the target.

        The count has at most ``len(features) + 1`` distinct values, so Spark's exact percentile,
        which keeps a count per distinct value, is safe here. Sums of products are integers, so a
        constant column has a variance of exactly 0.
        """

        def scaled_covariance(a: str, b: str) -> str:
            """Build the SQL expression for the covariance multiplied by n squared."""
            n, sum_ab, sum_a, sum_b = (
                f"CAST(sum(size * {term}) AS DECIMAL(18))"
                for term in ("1", f"{a} * {b}", a, b)
            )
            return f"double({n} * {sum_ab} - {sum_a} * {sum_b})"

        quartiles = "percentile(x, array(0.25, 0.5, 0.75), size)"
        variance_product = (
            f"{scaled_covariance('x', 'x')} * {scaled_covariance('target', 'target')}"
        )
        return self._train.select(
            "*", *aliased_columns(x="size(array_remove(flags, false))")
        ).agg(
            *aliased_columns(
                row_count="coalesce(sum(size), 0)",
                mean_missing="sum(size * x) / sum(size)",
                std_missing=f"sqrt(try_divide({scaled_covariance('x', 'x')} / sum(size), sum(size) - 1))",
                min_missing="min(x)",
                q25=f"{quartiles}[0]",
                q50=f"{quartiles}[1]",
                q75=f"{quartiles}[2]",
                max_missing="max(x)",
                target_correlation=f"try_divide({scaled_covariance('x', 'target')}, sqrt({variance_product}))",
            )
        )

    def top_patterns(self, n: int = 20) -> DataFrame:
        """Return the ``n`` most frequent missing patterns in train, breaking ties by pattern."""
        missing_features = (
            f"filter({array(map(literal, self.features))}, (name, no) -> flags[no])"
        )
        joined_names = f"array_join({missing_features}, '{PATTERN_SEPARATOR}')"
        pattern = (
            f"if(array_contains(flags, true), {joined_names}, '{COMPLETE_PATTERN}')"
        )
        patterns = self._train.groupBy(*aliased_columns(pattern=pattern)).agg(
            *aliased_columns(row_count="sum(size)")
        )
        rate = F.col("row_count") / self.train_size.scalar()
        return rank_top_n(patterns, [F.desc("row_count"), "pattern"], n).select(
            "pattern", "place", "row_count", rate.alias("row_rate")
        )

    def top_pairs(self, n: int = 30) -> DataFrame:
        """Return the top ``n`` co-missing feature pairs in train, breaking ties by column order."""
        pairs = (
            self._train.selectExpr(
                "*", "posexplode_outer(flags) AS (left_no, left_missing)"
            )
            .filter("left_missing")
            .selectExpr("*", "posexplode_outer(flags) AS (right_no, right_missing)")
            .filter("right_missing AND right_no > left_no")
            .groupBy("left_no", "right_no")
            .agg(*aliased_columns(row_count="sum(size)"))
        )
        name_exprs = {
            f"{side}_feature": literal_at(self.features, f"{side}_no")
            for side in ("left", "right")
        }
        ranked = rank_top_n(pairs, [F.desc("row_count"), "left_no", "right_no"], n)
        return ranked.select(*aliased_columns(**name_exprs), "place", "row_count")

    @property
    def _train(self) -> DataFrame:
        return self.counts.filter("side = 'train'")
