"""A counting quotient filter over 63-bit fingerprints, based on Pandey et al. (2017)."""

from __future__ import annotations

import struct
from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np

from foldwright.llm.batches import start_offsets

FINGERPRINT_BITS = 63
_MAX_LOAD_FACTOR = 0.9
_HEADER = struct.Struct("<BQ")


@dataclass(frozen=True)
class QuotientFilter:
    """A multiset of fingerprints, each split into a quotient and a remainder.

    The quotient is the index of the home slot. Remainders with the same quotient form a sorted run,
    starting at that slot or the next free one. ``occupied`` flags the quotients that have a run,
    and ``run_ends`` flags the last remainder of each run. A remainder that occurs more than once
    is followed by a slot holding its count, flagged in ``counters``.
    """

    quotient_bits: int
    slots: np.ndarray
    occupied: np.ndarray
    run_ends: np.ndarray
    counters: np.ndarray

    @classmethod
    def of(cls, fingerprints: np.ndarray) -> QuotientFilter:
        """Build a filter from fingerprints, counting the occurrences of each."""
        return cls._from_sorted(*np.unique(fingerprints, return_counts=True))

    @classmethod
    def merge(cls, filters: Iterable[QuotientFilter]) -> QuotientFilter:
        """Merge filters of any size, summing their counts.

        Each filter's entries are already sorted, so they merge like sorted lists. Resizing is
        lossless because it only moves bits from the remainder to the quotient.
        """
        fingerprints, counts = map(
            np.concatenate, zip(*(qf.entries() for qf in filters))
        )
        order = np.argsort(fingerprints, kind="stable")
        fingerprints = fingerprints[order]
        counts = counts[order]
        group_starts = np.flatnonzero(np.diff(fingerprints, prepend=-1))
        return cls._from_sorted(
            fingerprints[group_starts], np.add.reduceat(counts, group_starts)
        )

    def entries(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct fingerprints in ascending order, and their counts."""
        runs_ended = start_offsets(self.run_ends.astype(np.int64))
        positions = np.flatnonzero(
            (np.cumsum(self.occupied) > runs_ended) & ~self.counters
        )
        quotients = np.flatnonzero(self.occupied)[runs_ended[positions]]
        fingerprints = (
            quotients << (FINGERPRINT_BITS - self.quotient_bits) | self.slots[positions]
        )
        return fingerprints, np.where(
            self.counters[positions + 1], self.slots[positions + 1], 1
        )

    def to_bytes(self) -> bytes:
        bitmaps = np.packbits([self.occupied, self.run_ends, self.counters])
        header = _HEADER.pack(self.quotient_bits, len(self.slots))
        return header + self.slots.astype("<i8").tobytes() + bitmaps.tobytes()

    @classmethod
    def from_bytes(cls, data: bytes) -> QuotientFilter:
        quotient_bits, num_slots = _HEADER.unpack_from(data)
        slots = np.frombuffer(data, "<i8", num_slots, _HEADER.size)
        bitmaps = np.frombuffer(data, np.uint8, offset=_HEADER.size + slots.nbytes)
        return cls(
            quotient_bits,
            slots,
            *np.unpackbits(bitmaps, count=3 * num_slots).reshape(3, -1) > 0,
        )

    @classmethod
    def _from_sorted(
        cls, fingerprints: np.ndarray, counts: np.ndarray
    ) -> QuotientFilter:
        is_repeated = counts > 1
        slots_per_entry = 1 + is_repeated
        quotient_bits = max(
            1, int(slots_per_entry.sum() / _MAX_LOAD_FACTOR).bit_length()
        )
        quotients, remainders = np.divmod(
            fingerprints, 1 << (FINGERPRINT_BITS - quotient_bits)
        )
        packed_offsets = start_offsets(slots_per_entry)
        positions = packed_offsets + np.maximum.accumulate(quotients - packed_offsets)

        num_slots = max(1 << quotient_bits, positions.max(initial=0) + 2)
        slots = np.zeros(num_slots, np.int64)
        occupied, run_ends, counters = np.zeros((3, num_slots), bool)
        slots[positions] = remainders
        slots[positions[is_repeated] + 1] = counts[is_repeated]
        counters[positions[is_repeated] + 1] = True
        occupied[quotients] = True
        run_ends[positions[np.diff(quotients, append=-1) != 0]] = True
        return cls(quotient_bits, slots, occupied, run_ends, counters)
