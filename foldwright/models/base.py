"""Base class and persistence helpers for fitted models."""

from __future__ import annotations

from abc import ABC, abstractmethod
from dataclasses import asdict
from typing import Any

from pyspark.sql import DataFrame

from foldwright.operators.encoders import CategoryVocabulary, Encoder
from foldwright.sources.storage import Location

# The feature vector column passed to Spark ML estimators.
VECTOR_COLUMN = "_vector"
MODEL_METADATA_FILE = "model.json"


class Model(ABC):
    """A classifier together with its fitted preprocessing."""

    @abstractmethod
    def score(self, df: DataFrame, output: str = "prediction") -> DataFrame:
        """Add a column with each row's predicted probability of label 1."""

    @abstractmethod
    def save(self, folder: Location) -> None:
        """Write all artifacts needed for scoring to a new folder."""

    @property
    def rounds(self) -> int | None:
        """The number of trees, for tree-based models."""
        return None

    def importances(self) -> dict[str, float]:
        """Return each feature's fraction of the total split gain, for tree-based models."""
        return {}


def save_encoder(encoder: Encoder, folder: Location) -> dict[str, Any]:
    """Write a single-fit encoder's large vocabularies, and return the rest as model metadata."""
    if encoder.table is not None:
        encoder.table.write.parquet((folder / "dictionaries").uri)
    (vocabularies,) = encoder.fits
    return {
        "features": encoder.features,
        "dictionaries": {name: asdict(entry) for name, entry in vocabularies.items()},
    }


def load_encoder(metadata: dict[str, Any], folder: Location) -> Encoder:
    """Load an encoder saved by :func:`save_encoder`."""
    table_location = folder / "dictionaries"
    return Encoder(
        metadata["features"],
        [
            {
                name: CategoryVocabulary(**entry)
                for name, entry in metadata["dictionaries"].items()
            }
        ],
        (
            folder.spark.read.parquet(table_location.uri)
            if table_location.exists()
            else None
        ),
    )
