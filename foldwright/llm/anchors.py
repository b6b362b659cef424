"""Content-defined chunking of texts into phrases, with boundaries based only on nearby bytes.

A window is a span of ``window`` bytes. Its anchor is the smallest hash among its k-grams (a
minimizer), so identical windows have the same anchor regardless of position. Consecutive windows
usually share an anchor, and each such run forms one phrase.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from foldwright.llm.batches import start_offsets, widen_windows

MIN_WINDOW = 8
# In periodic text an anchor can repeat indefinitely, so cap the number of windows per phrase.
MAX_PHRASE_WINDOWS = 256

# An odd multiplier derived from the golden ratio, which mixes bits well.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class Phrases(NamedTuple):
    """Parallel arrays of each phrase's text index, start byte offset, window count and anchor."""

    owners: np.ndarray
    starts: np.ndarray
    windows: np.ndarray
    anchors: np.ndarray

    @classmethod
    def of(cls, texts: Sequence[bytes], window: int) -> Phrases:
        """Split texts so that every window belongs to exactly one phrase."""
        sizes = np.array([len(text) for text in texts], np.int64)
        text_starts = start_offsets(sizes)
        anchors = _window_anchors(b"".join([*texts, bytes(window)]), window)
        is_boundary = np.append(True, anchors[1:] != anchors[:-1])
        is_boundary[text_starts] = True
        boundaries = np.flatnonzero(is_boundary)
        lengths = np.diff(boundaries, append=len(anchors))
        if (oversized := np.flatnonzero(lengths > MAX_PHRASE_WINDOWS)).size:
            for boundary, length in zip(boundaries[oversized], lengths[oversized]):
                is_boundary[boundary : boundary + length : MAX_PHRASE_WINDOWS] = True
            boundaries = np.flatnonzero(is_boundary)
            lengths = np.diff(boundaries, append=len(anchors))
        text_indices = np.searchsorted(text_starts, boundaries, "right") - 1
        starts = boundaries - text_starts[text_indices]
        window_counts = np.minimum(lengths, sizes[text_indices] - window + 1 - starts)
        # Minimizers are skewed toward low values, so rehash to restore a uniform distribution.
        rehashed_anchors = (
            anchors[boundaries].view(np.uint64) * _HASH_MULTIPLIER
        ).view(np.int64)
        return cls(text_indices, starts, window_counts, rehashed_anchors).select(
            window_counts > 0
        )

    def select(self, selector: np.ndarray) -> Phrases:
        return Phrases(*(column[selector] for column in self))


def _window_anchors(content: bytes, window: int) -> np.ndarray:
    """Compute the anchor of every window, using k-grams about two thirds of the window size."""
    kgram_size = max(MIN_WINDOW, window * 2 // 3 // 8 * 8)
    uint64_view = np.ndarray(len(content) - 7, "<u8", content, strides=(1,))
    hashes = widen_windows(
        _mix_hashes(uint64_view * _HASH_MULTIPLIER),
        8,
        kgram_size,
        lambda a, b: _mix_hashes(a * _HASH_MULTIPLIER + b),
    )
    return widen_windows(hashes.view(np.int64), 1, window - kgram_size + 1, np.minimum)


def _mix_hashes(hashes: np.ndarray) -> np.ndarray:
    hashes ^= hashes >> np.uint64(32)
    return hashes
