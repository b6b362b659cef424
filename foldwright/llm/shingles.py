"""Word and character shingles (n-grams), with MinHash LSH bands and exact intersection counts."""

from __future__ import annotations

import itertools
import zlib
from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd

from foldwright.llm.banding import Banding
from foldwright.llm.batches import ranges, start_offsets, widen_windows

# Shingles per matrix product when computing overlaps. Bounds the size of the incidence matrix.
_SHINGLES_PER_PRODUCT = 8192
_EMPTY = np.iinfo(np.uint64).max


class Shingles(NamedTuple):
    """A batch of texts as a flat symbol array, where ``width`` consecutive symbols form a shingle.

    Texts shorter than ``width`` are padded to produce exactly one shingle.
    """

    symbols: np.ndarray
    lengths: np.ndarray
    width: int

    @classmethod
    def of_words(
        cls, texts: Sequence[list[bytes]], width: int, exact: bool = True
    ) -> Shingles:
        """Build word shingles from batch-local ids if ``exact``, else hashes stable across batches."""
        padded = [words + [b""] * (width - len(words)) for words in texts]
        words = list(itertools.chain.from_iterable(padded))
        if exact:
            symbols, _ = pd.factorize(np.array(words, object))
        else:
            symbols = np.fromiter(map(zlib.crc32, words), np.uint32, len(words))
        return cls(symbols, np.array([len(words) for words in padded], np.int64), width)

    @classmethod
    def of_characters(cls, lines: Sequence[str], width: int) -> Shingles:
        padded = [line.ljust(width, "\n") for line in lines]
        symbols = np.frombuffer("".join(padded).encode("utf-32-le"), "<u4")
        return cls(symbols, np.array([len(line) for line in padded], np.int64), width)

    def bands(self, banding: Banding, seed: int) -> np.ndarray:
        """Return one row per text with a 64-bit hash of each band of its MinHash signature."""
        rng = np.random.RandomState(seed)
        hashes = self._hashes(rng).astype(np.uint32)
        offsets = start_offsets(self._counts)
        # Multiplying by an odd number permutes the 32-bit integers.
        multipliers = _random_odd_integers(rng, banding.hashes, np.uint32)
        signatures = np.array(
            [
                np.minimum.reduceat(hashes * multiplier, offsets)
                for multiplier in multipliers
            ]
        )
        return _band_hashes(signatures.T, banding, rng)

    def one_permutation_bands(self, banding: Banding, seed: int) -> np.ndarray:
        """Compute band hashes like :meth:`bands`, but with one hash per shingle (Li et al., 2012).

        Each shingle is hashed to one bin, and each bin keeps its minimum hash. Empty bins are
        densified by probing the other bins in a per-bin random order (Shrivastava, 2017).
        """
        rng = np.random.RandomState(seed)
        num_bins = banding.hashes
        hashes = self._hashes(rng)
        bin_indices = (hashes.view(np.int64) & 0xFFFF) * num_bins >> 16
        bin_indices += np.repeat(np.arange(len(self.lengths)) * num_bins, self._counts)
        bins = np.full((len(self.lengths), num_bins), _EMPTY, np.uint64)
        np.minimum.at(bins.ravel(), bin_indices, hashes)

        signatures, (text_ids, empty_bins) = bins.copy(), np.nonzero(bins == _EMPTY)
        for probe_bins in rng.rand(num_bins, num_bins).argsort(axis=0):
            signatures[text_ids, empty_bins] = fill_values = bins[
                text_ids, probe_bins[empty_bins]
            ]
            text_ids = text_ids[fill_values == _EMPTY]
            empty_bins = empty_bins[fill_values == _EMPTY]
        return _band_hashes(signatures, banding, rng)

    def overlaps(self) -> np.ndarray:
        """Return the pairwise intersection sizes of the shingle sets, with set sizes on the diagonal.

        Shingle ids are derived directly from the symbols, so hash collisions cannot inflate counts.
        """
        num_texts = len(self.lengths)
        factorized = self._replace(symbols=pd.factorize(self.symbols)[0])
        shingle_ids, _ = pd.factorize(factorized._combined(np.int64, _encode_pairs))
        text_ids = np.repeat(np.arange(num_texts), self._counts)
        postings = np.sort(shingle_ids * num_texts + text_ids)
        shingle_ids, text_ids = np.divmod(
            postings[np.diff(postings, prepend=-1) > 0], num_texts
        )
        set_sizes = np.bincount(text_ids)

        is_shared = np.bincount(shingle_ids) > 1
        columns = start_offsets(is_shared.astype(np.int64))
        shared_mask = is_shared[shingle_ids]
        columns = columns[shingle_ids[shared_mask]]
        text_ids = text_ids[shared_mask]
        result = np.zeros((num_texts, num_texts), np.int64)
        for start in range(0, np.count_nonzero(is_shared), _SHINGLES_PER_PRODUCT):
            block = slice(
                *np.searchsorted(columns, [start, start + _SHINGLES_PER_PRODUCT])
            )
            incidence = np.zeros(
                (num_texts, columns[block][-1] + 1 - start), np.float32
            )
            incidence[text_ids[block], columns[block] - start] = 1
            result += (incidence @ incidence.T).astype(np.int64)
        np.fill_diagonal(result, set_sizes)
        return result

    @property
    def _counts(self) -> np.ndarray:
        return self.lengths - self.width + 1

    def _hashes(self, rng: np.random.RandomState) -> np.ndarray:
        left_multiplier, mix_multiplier = _random_odd_integers(rng, 2, np.uint64)

        def mix(left: np.ndarray, right: np.ndarray) -> np.ndarray:
            mixed = left * left_multiplier
            mixed += right
            mixed *= mix_multiplier
            mixed ^= mixed >> np.uint64(32)
            return mixed

        hashes = self._combined(np.uint64, mix)
        return hashes if self.width > 1 else mix(hashes, left_multiplier)

    def _combined(self, dtype: type, combine: Callable[..., np.ndarray]) -> np.ndarray:
        """Compute one value per shingle by combining progressively wider windows of symbols."""
        values = widen_windows(self.symbols.astype(dtype), 1, self.width, combine)
        return values[ranges(start_offsets(self.lengths), self._counts)]


def _encode_pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Encode each distinct pair as a unique integer, factorising inputs only if it could overflow."""
    left, right = (
        pd.factorize(values)[0] if values.max() >> 31 else values
        for values in (left, right)
    )
    return left * (right.max() + 1) + right


def _band_hashes(
    signatures: np.ndarray, banding: Banding, rng: np.random.RandomState
) -> np.ndarray:
    weighted = signatures * _random_odd_integers(rng, banding.hashes, np.uint64)
    return weighted.reshape(-1, *banding).sum(axis=2).view(np.int64)


def _random_odd_integers(
    rng: np.random.RandomState, count: int, dtype: type
) -> np.ndarray:
    return rng.randint(0, np.iinfo(dtype).max, count, dtype) | dtype(1)
