"""Settings for a modelling stage. The defaults define the baseline models."""

from __future__ import annotations

import tomllib
from collections.abc import Mapping
from dataclasses import dataclass, field, replace
from pathlib import Path
from typing import Literal

SEED = 42
FOLD_COUNT = 5
# Fold checks use a 64-bit bitmask with one bit per fold.
MAX_FOLDS = 64
# A numeric feature with at most this many distinct values is treated as categorical.
CATEGORICAL_LIMIT = 20


@dataclass(frozen=True)
class TreeSettings:
    """Hyperparameters for one family of gradient-boosted trees.

    ``categories`` selects the categorical encoding: ``native`` uses unordered categories and
    treats unseen values as missing, ``text`` uses unordered categories and treats missing
    as its own category, and ``ordinal`` encodes categories as numbers.
    """

    categories: Literal["native", "text", "ordinal"]
    depth: int
    min_leaf_rows: int
    row_share: float = 1.0
    feature_share: float = 1.0
    rate: float = 0.03
    round_limit: int = 5000
    patience: int = 200
    bins: int = 64

    def __post_init__(self):
        if min(self.round_limit, self.patience) < 1:
            raise ValueError("round_limit and patience must be at least 1")


# Spark limits trees by depth and rows per leaf. Depth 6 approximates 63 leaves. A row adds at
# most 1/4 to the log loss Hessian, so 40 rows approximate a minimum leaf weight of 10. Spark has
# no L2 regularization on leaves. The 20-row minimum for ``gbt_text`` is not equivalent to it; it
# only prevents its deep trees from overfitting to single rows.
TREE_FAMILIES = {
    "gbt_native": TreeSettings(
        "native", 6, min_leaf_rows=100, row_share=0.9, feature_share=0.9
    ),
    "gbt_text": TreeSettings("text", 8, min_leaf_rows=20, round_limit=1500),
    "gbt_ordinal": TreeSettings(
        "ordinal", 7, min_leaf_rows=40, row_share=0.9, feature_share=0.9
    ),
}
TREE_MODELS = tuple(TREE_FAMILIES)
PREDICTIVE_MODELS = ("logistic", *TREE_MODELS)
MODELS = ("dummy", *PREDICTIVE_MODELS)


@dataclass(frozen=True)
class Settings:
    """Configuration options for a stage.

    ``id_column`` and ``target_column`` are inferred from the headers; if set, they must match
    the inferred names. ``concurrency`` is the number of experiments, and of folds per experiment,
    that submit Spark jobs at once. The last three fields are only recorded in the ledger.
    """

    seed: int = SEED
    fold_count: int = FOLD_COUNT
    shuffle: bool = True
    categorical_limit: int = CATEGORICAL_LIMIT
    logistic_iterations: int = 1000
    trees: Mapping[str, TreeSettings] = field(default_factory=TREE_FAMILIES.copy)
    full_refit: bool = True
    concurrency: int = 6
    id_column: str | None = None
    target_column: str | None = None
    config_path: str | None = None
    git_commit: str | None = None
    git_dirty: bool | None = None

    def __post_init__(self):
        if not 2 <= self.fold_count <= MAX_FOLDS:
            raise ValueError(f"fold_count must lie between 2 and {MAX_FOLDS}")

    @property
    def fold_version(self) -> str:
        """The name used to store the fold table and reference it in the ledger."""
        return f"folds_s{self.seed}" if self.shuffle else "folds_ordered"

    def with_round_limit(self, max_rounds: int) -> Settings:
        """Return a copy with every tree family capped at ``max_rounds`` boosting rounds."""
        trees = {
            model: replace(family, round_limit=min(max_rounds, family.round_limit))
            for model, family in self.trees.items()
        }
        return replace(self, trees=trees)

    @classmethod
    def from_file(cls, path: str | Path) -> Settings:
        """Load a TOML file that overrides the defaults, or the parent file named by ``extends``."""
        path = Path(path)
        overrides = tomllib.loads(path.read_text(encoding="utf-8"))
        parent = overrides.pop("extends", None)
        base = cls.from_file(path.parent / parent) if parent else cls()
        trees = dict(base.trees)
        for model, tree_overrides in overrides.pop("trees", {}).items():
            trees[model] = replace(trees[model], **tree_overrides)
        return replace(base, **overrides, trees=trees, config_path=str(path))
