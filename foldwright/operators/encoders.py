"""Category vocabularies, fitted for all folds at once, and the encodings that use them.

Small vocabularies are inlined in the query plan as literals, so encoding is a projection.
Larger ones are joined as lookup tables. Codes are exact in both cases.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from foldwright.functions.sql import (
    array,
    constant,
    literal,
    aliased_columns,
    literal_at,
    quoted,
    without_whole_stage_codegen,
)
from foldwright.functions.values import (
    MISSING_MARKER,
    to_category_string,
    value_or_null,
)
from foldwright.operators.joins import lookup_join
from foldwright.operators.kinds import (
    FitFeatureKinds,
    replicate_per_fit,
    is_numerical_in_fit,
)
from foldwright.operators.layout import column_name, get_feature_fields, unpivot_text
from foldwright.operators.ordering import number_rows
from foldwright.runtime import create_dataframe
from foldwright.settings import FOLD_COUNT

MAX_LISTED_CATEGORIES = 254
UNSEEN_CODE = -1

_MISSING_MARKER_SQL = literal(MISSING_MARKER)


@dataclass(frozen=True)
class CategoryVocabulary:
    """The categories of one feature in one fit.

    ``listed`` holds the categories in code order, or only the most frequent ones if ``size``
    exceeds its length. ``marker_is_value`` is true if the missing marker also occurred as a
    literal value in the data.
    """

    size: int
    listed: list[str]
    marker_is_value: bool


@dataclass(frozen=True)
class Encoder:
    """Categorical encoder holding the vocabularies of one or more fits, by fit and feature.

    With multiple fits, each row's ``fold`` selects the fit that encodes it. ``table`` holds the
    vocabularies that are too large to inline, in the schema of :func:`build_vocabularies`.
    """

    features: list[str]
    fits: list[dict[str, CategoryVocabulary]]
    table: DataFrame | None = None

    def only(self, fit_no: int) -> Encoder:
        """Return the encoder for a single fit. Its input does not need a ``fold`` column."""
        table = None
        if any(
            vocabulary.size > len(vocabulary.listed)
            for vocabulary in self.fits[fit_no].values()
        ):
            table = self.table.filter(f"fold = {fit_no}").withColumn("fold", F.lit(0))
        return Encoder(self.features, [self.fits[fit_no]], table)

    @property
    def categorical(self) -> list[str]:
        """The features that are categorical in at least one fit, in column order."""
        return [name for name in self.features if any(name in fit for fit in self.fits)]

    def code_column(self, feature: str) -> str:
        """Return the name of the code column that :meth:`with_codes` adds for a feature."""
        return f"_code_{self.features.index(feature)}"

    def with_codes(self, df: DataFrame) -> DataFrame:
        """Add a code column per categorical feature, null for categories unseen by the fit."""
        fit_no = self._fit_no
        joined_features = self._unlisted()
        inlined_features = [
            name for name in self.categorical if name not in joined_features
        ]
        category_exprs = {
            name: to_category_string(df.schema[name]) for name in self.categorical
        }
        lookups = [self._codes_by_category(name) for name in inlined_features]
        encoded = df.withColumn(
            "_codes", constant(lookups, "array<map<string, array<int>>>")
        )
        code_exprs = {
            self.code_column(name): without_whole_stage_codegen(
                f"_codes[{index}][{category_exprs[name]}][{fit_no}]"
            )
            for index, name in enumerate(inlined_features)
        }
        encoded = encoded.select("*", *aliased_columns(**code_exprs)).drop("_codes")
        for name in joined_features:
            codes = self.table.filter(F.col("feature") == name).selectExpr(
                "fold AS _fit",
                "category AS _category",
                f"code AS {self.code_column(name)}",
            )
            keyed = encoded.select(
                "*", *aliased_columns(_fit=fit_no, _category=category_exprs[name])
            )
            join_keys = ["_fit", "_category"]
            encoded = lookup_join(keyed, codes, join_keys, how="left").drop(*join_keys)
        return encoded

    def codes(self, spark: SparkSession) -> DataFrame:
        """Return ``feature``, ``category`` and ``code`` for each entry. Requires a single fit."""
        (vocabularies,) = self.fits
        joined_features = self._unlisted()
        entries = [
            {"feature": name, "category": category, "code": code}
            for name, vocabulary in vocabularies.items()
            if name not in joined_features
            for code, category in enumerate(vocabulary.listed)
        ]
        inlined_codes = create_dataframe(
            spark, entries, "feature string, category string, code int"
        )
        if not joined_features:
            return inlined_codes
        table_codes = self.table.filter(F.col("feature").isin(joined_features))
        return inlined_codes.unionByName(table_codes.select(*inlined_codes.columns))

    def known_categories(self, df: DataFrame, keep: Sequence[str]) -> DataFrame:
        """Replace categories unseen by the fit with null, preserving each feature's type."""
        columns = {}
        for name in self.features:
            field = df.schema[name]
            columns[name] = value_or_null(field)
            if name in self.categorical:
                marker_seen = self._by_fit(
                    [name in fit and fit[name].marker_is_value for fit in self.fits]
                )
                is_unseen = f"""{self.code_column(name)} IS NULL
                    OR ({to_category_string(field)} = {_MISSING_MARKER_SQL} AND NOT {marker_seen})"""
                should_nullify = f"{self._is_categorical(name)} AND ({is_unseen})"
                columns[name] = f"if({should_nullify}, NULL, {value_or_null(field)})"
        return self.with_codes(df).select(*keep, *aliased_columns(**columns))

    def ordinal(self, df: DataFrame, keep: Sequence[str]) -> DataFrame:
        """Return all features as doubles, with categories ordinal-encoded and unseen ones as -1."""
        columns = {}
        for name in self.features:
            columns[name] = f"try_cast({value_or_null(df.schema[name])} AS DOUBLE)"
            if name in self.categorical:
                code = f"coalesce({self.code_column(name)}, {UNSEEN_CODE})"
                columns[name] = (
                    f"if({self._is_categorical(name)}, {code}, {columns[name]})"
                )
        return self.with_codes(df).select(*keep, *aliased_columns(**columns))

    def one_hot(self, df: DataFrame, keep: Sequence[str]) -> DataFrame:
        """One-hot encode each row as a sparse vector, given by ``width`` and ``active_slots``.

        Unseen categories have no active index.
        """
        offsets_by_fit = [
            [
                0,
                *accumulate(
                    fit[name].size if name in fit else 0 for name in self.categorical
                ),
            ]
            for fit in self.fits
        ]
        active_indices = array(
            f"{self._by_fit([offsets[index] for offsets in offsets_by_fit])} + {self.code_column(name)}"
            for index, name in enumerate(self.categorical)
        )
        return self.with_codes(df).select(
            *keep,
            *aliased_columns(
                width=self._by_fit([offsets[-1] for offsets in offsets_by_fit]),
                active_slots=f"array_compact(CAST({active_indices} AS ARRAY<INT>))",
            ),
        )

    @property
    def _fit_no(self) -> str:
        return "fold" if len(self.fits) > 1 else "0"

    def _by_fit(self, values: Sequence[int | bool]) -> str:
        return (
            literal(values[0])
            if len(set(values)) == 1
            else literal_at(values, self._fit_no)
        )

    def _is_categorical(self, feature: str) -> str:
        return self._by_fit([feature in fit for fit in self.fits])

    def _unlisted(self) -> list[str]:
        return [
            name
            for name in self.categorical
            if any(
                fit[name].size > len(fit[name].listed)
                for fit in self.fits
                if name in fit
            )
        ]

    def _codes_by_category(self, feature: str) -> dict[str, list[int | None]]:
        codes = defaultdict(lambda: [None] * len(self.fits))
        for fit_no, fit in enumerate(self.fits):
            for code, category in enumerate(
                fit[feature].listed if feature in fit else []
            ):
                codes[category][fit_no] = code
        return codes


def fit_encoder(
    train_with_folds: DataFrame,
    kinds: Sequence[FitFeatureKinds],
    list_limit: int = MAX_LISTED_CATEGORIES,
) -> Encoder:
    """Learn the vocabularies for each fit in ``kinds`` using only that fit's training rows."""
    fields = _get_categorical_fields_in_any_fit(train_with_folds, kinds)
    rank_expr = f"""row_number() OVER (PARTITION BY fold, column_no
        ORDER BY category = {_MISSING_MARKER_SQL} DESC, row_count DESC, category)"""
    # Fetch one extra category to detect vocabularies that exceed the limit.
    top_categories = (
        _count_categories(train_with_folds, kinds, fields)
        .select("*", *aliased_columns(place=rank_expr))
        .filter(f"place <= {list_limit + 1}")
    )
    category_rows: dict[tuple[int, str], list[Row]] = defaultdict(list)
    for row in top_categories.collect():
        category_rows[row.fold, fields[row.column_no].name].append(row)
    sizes = {key: len(rows) for key, rows in category_rows.items()}

    table = None
    if joined_features := {
        name for (_, name), size in sizes.items() if size > list_limit
    }:
        table = build_vocabularies(
            train_with_folds.select("fold", *map(quoted, sorted(joined_features))),
            kinds,
        )
        for fit_no, name, size in table.groupBy("fold", "feature").count().collect():
            sizes[fit_no, name] = size

    def make_vocabulary(fit_no: int, name: str) -> CategoryVocabulary:
        rows = [row for row in category_rows[fit_no, name] if row.place <= list_limit]
        return CategoryVocabulary(
            size=sizes.get((fit_no, name), 0),
            listed=sorted(row.category for row in rows),
            marker_is_value=any(
                row.is_value for row in rows if row.category == MISSING_MARKER
            ),
        )

    features = [field.name for field in get_feature_fields(train_with_folds)]
    fits = [
        {
            name: make_vocabulary(fit_no, name)
            for name in features
            if name not in fit.numerical
        }
        for fit_no, fit in enumerate(kinds)
    ]
    return Encoder(features, fits, table)


def build_vocabularies(
    train_with_folds: DataFrame, kinds: Sequence[FitFeatureKinds]
) -> DataFrame:
    """Build a table of every fit's vocabularies, with zero-based codes in code point order."""
    fields = _get_categorical_fields_in_any_fit(train_with_folds, kinds)
    keys = ["fold", "column_no"]
    numbered_rows, _ = number_rows(
        _count_categories(train_with_folds, kinds, fields), [*keys, "category"]
    )
    offsets = numbered_rows.groupBy(*keys).agg(*aliased_columns(start="min(position)"))
    return numbered_rows.join(F.broadcast(offsets), keys).selectExpr(
        "fold",
        f"{column_name(fields)} AS feature",
        "category",
        "int(position - start) AS code",
        "row_count",
    )


def unpivot_categories(
    df: DataFrame, fields: Sequence[StructField], keep: Sequence[str]
) -> DataFrame:
    """Unpivot categorical features to long format, filling nulls with the missing marker."""
    return unpivot_text(df, fields, keep).select(
        *keep,
        *aliased_columns(
            feature=column_name(fields),
            category=f"coalesce(text, {_MISSING_MARKER_SQL})",
        ),
    )


def build_scoring_rows(
    train_with_folds: DataFrame, test: DataFrame, fold_count: int = FOLD_COUNT
) -> DataFrame:
    """Return the rows each fold's model scores: its held-out train rows and all test rows."""
    explode_folds = f"explode(sequence(0, {fold_count - 1}))"
    return (
        train_with_folds.drop("target")
        .select("*", *aliased_columns(side="'train'"))
        .unionByName(
            test.select("*", *aliased_columns(side="'test'", fold=explode_folds))
        )
    )


def _get_categorical_fields_in_any_fit(
    train_with_folds: DataFrame, kinds: Sequence[FitFeatureKinds]
) -> list[StructField]:
    return [
        f
        for f in get_feature_fields(train_with_folds)
        if any(f.name not in fit.numerical for fit in kinds)
    ]


def _count_categories(
    train_with_folds: DataFrame,
    kinds: Sequence[FitFeatureKinds],
    fields: Sequence[StructField],
) -> DataFrame:
    """Count training rows per fit, feature and category, and flag whether any is non-missing."""
    counts_per_fold = (
        unpivot_text(train_with_folds, fields, keep=["fold"])
        .groupBy("fold", "column_no", "text")
        .agg(*aliased_columns(size="count(*)"))
    )
    return (
        replicate_per_fit(counts_per_fold, len(kinds))
        .filter(f"NOT {is_numerical_in_fit(kinds, fields)}")
        .groupBy(
            "fold",
            "column_no",
            *aliased_columns(category=f"coalesce(text, {_MISSING_MARKER_SQL})"),
        )
        .agg(*aliased_columns(row_count="sum(size)", is_value="count(text) > 0"))
    )
