"""Proportional allocation: exact shares with caps, and integer apportionment."""

from __future__ import annotations

import heapq
from collections.abc import Sequence
from fractions import Fraction

import numpy as np


def allocate_capped_shares(
    total: float, weights: Sequence[float], limits: Sequence[float]
) -> list[float]:
    """Allocate a total by weight, redistributing any excess over a limit to the other entries."""
    shares = [0.0] * len(weights)
    remaining = Fraction(total)
    remaining_weight = sum(map(Fraction, weights))
    eligible_indices = [i for i, weight in enumerate(weights) if weight > 0]
    for i in sorted(
        eligible_indices, key=lambda i: Fraction(limits[i]) / Fraction(weights[i])
    ):
        share = min(
            remaining * Fraction(weights[i]) / remaining_weight, Fraction(limits[i])
        )
        shares[i] = float(share)
        remaining = remaining - share
        remaining_weight = remaining_weight - Fraction(weights[i])
    return shares


def sainte_lague(votes: Sequence[float] | np.ndarray, seats: int) -> np.ndarray:
    """Apportion seats by the highest Sainte-Laguë quotient, ``votes / (2 * allocated + 1)``.

    Ties go to the lower index, and no seats are allocated if there are no votes. Guaranteed seats
    are allocated up front, which leaves about one iteration per party.
    """
    votes = np.asarray(votes, dtype=float)
    if not seats or not votes.any():
        return np.zeros(len(votes), np.int64)
    allocated = np.floor(votes / votes.sum() * max(seats - len(votes), 0) + 0.5).astype(
        np.int64
    )
    heap = [
        (-quotient, i)
        for i, quotient in enumerate((votes / (2 * allocated + 1)).tolist())
    ]
    heapq.heapify(heap)
    for _ in range(seats - allocated.sum()):
        winner = heap[0][1]
        allocated[winner] += 1
        heapq.heapreplace(heap, (-votes[winner] / (2 * allocated[winner] + 1), winner))
    return allocated
