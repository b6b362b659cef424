"""Similarity settings and MinHash LSH banding for near-duplicate detection."""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple


class Banding(NamedTuple):
    """LSH parameters. Two sets are a candidate pair if they match on all ``rows`` of any band."""

    bands: int
    rows: int

    @classmethod
    def for_recall(cls, threshold: float, recall: float, max_hashes: int) -> Banding:
        """Return the most selective banding that achieves ``recall`` at the similarity threshold.

        Recall is higher for pairs above the threshold.
        """
        if not (0 < threshold <= 1 and 0 < recall < 1):
            raise ValueError(
                "the threshold must lie in (0, 1] and the recall in (0, 1)"
            )
        for rows in range(max_hashes, 0, -1):
            for bands in range(1, max_hashes // rows + 1):
                if cls(bands, rows).recall(threshold) >= recall:
                    return cls(bands, rows)
        raise ValueError(
            f"{max_hashes} hashes cannot reach a recall of {recall} at {threshold}"
        )

    @property
    def hashes(self) -> int:
        return self.bands * self.rows

    def recall(self, similarity: float) -> float:
        """Return the probability that a pair with this similarity becomes a candidate."""
        return 1 - math.pow(1 - similarity**self.rows, self.bands)


@dataclass(frozen=True)
class Similarity:
    """Settings for matching texts by the similarity of their shingles of length ``shingle``.

    A pair exactly at ``threshold`` is found with probability ``recall``, using a signature of at
    most ``max_hashes`` hashes. Pairs below the threshold are never matched.
    """

    shingle: int
    threshold: float
    recall: float
    max_hashes: int
    seed: int = 0

    @cached_property
    def banding(self) -> Banding:
        return Banding.for_recall(self.threshold, self.recall, self.max_hashes)
