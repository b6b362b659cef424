"""Fuzzy matching of lexicon entries in text.

The entries form a trie, which is intersected with a Levenshtein automaton. Each state of the
product automaton is the set of trie nodes reachable from the input so far, each with its minimum
edit distance. States and transitions are computed lazily and cached in a table, so matching can be
vectorized with NumPy across all words in a batch.
"""

from __future__ import annotations

import sys
from collections.abc import Sequence
from dataclasses import dataclass, field
from functools import cache
from typing import NamedTuple

import numpy as np

from foldwright.llm.batches import start_offsets

# Characters that mask a letter, as in "st*pid". Part of a word only when between alphanumerics.
MASKS = "*@$!"
# Spark SQL regex that matches the same words as ``TokenizedBatch.of``.
WORD_PATTERN = rf"[\p{{L}}\p{{N}}]++(?:[{MASKS}][\p{{L}}\p{{N}}]++)*+"

NO_ENTRY = -1
# The transition table is reset when it exceeds this number of cells.
MAX_TABLE_CELLS = 1 << 23

_UNKNOWN, _DEAD, _START = -1, 0, 1


class LexiconEntry(NamedTuple):
    """A word that matches with up to ``edits`` edits, or a stem that matches with any suffix."""

    text: str
    edits: int = 0
    is_stem: bool = False


class TokenizedBatch(NamedTuple):
    """Lowercased code points for a batch of texts, with each word's offsets and text index."""

    codes: np.ndarray
    starts: np.ndarray
    stops: np.ndarray
    owners: np.ndarray
    text_starts: np.ndarray

    @classmethod
    def of(cls, texts: Sequence[str]) -> TokenizedBatch:
        lowered = [f" {text.lower()} " for text in texts]
        codes = np.frombuffer("".join(lowered).encode("utf-32-le"), "<u4")
        char_classes = _character_classes().take(codes)
        in_word = char_classes == 1
        in_word[1:-1] |= (char_classes[1:-1] == 2) & in_word[:-2] & in_word[2:]
        boundaries = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
        text_starts = start_offsets(np.array([len(text) for text in lowered]))
        text_indices = np.searchsorted(text_starts, boundaries[::2], "right") - 1
        return cls(codes, boundaries[::2], boundaries[1::2], text_indices, text_starts)


@dataclass(eq=False)
class _TrieNode:
    """A trie node. ``slack`` is the maximum edit distance allowed by any entry in its subtree."""

    children: dict[int, _TrieNode] = field(default_factory=dict)
    entry: int = NO_ENTRY
    slack: int = 0
    # Wildcard transition that consumes any suffix after a complete stem.
    ending: _TrieNode | None = None


class LexiconMatcher:
    """Matches words to a lexicon, ranked by fewest edits, whole words before stems, then order."""

    def __init__(self, entries: Sequence[LexiconEntry]):
        self._entries = entries
        alphabet = sorted({ord(char) for entry in entries for char in entry.text})
        # Characters that appear in no entry all map to symbol 0.
        self._symbols = np.zeros(sys.maxunicode + 1, np.int32)
        self._symbols[alphabet] = np.arange(1, len(alphabet) + 1)
        self._width = len(alphabet) + 1
        self._root = _TrieNode()
        for entry_index in reversed(range(len(entries))):
            self._insert(entry_index)
        self._reset()

    def match(self, words: TokenizedBatch) -> tuple[np.ndarray, np.ndarray]:
        """Return the matching entry index (or ``NO_ENTRY``) and edit distance for each word."""
        if self._table.size > MAX_TABLE_CELLS:
            self._reset()
        final_states = np.full(len(words.starts), _DEAD)
        active = np.arange(len(final_states))
        positions = words.starts
        states = np.full(len(final_states), _START)
        while len(active):
            states = self._advance(states, self._symbols[words.codes[positions]])
            positions = positions + 1
            at_end = positions == words.stops[active]
            final_states[active[at_end]] = states[at_end]
            remaining = np.flatnonzero(~at_end & (states != _DEAD))
            active = active[remaining]
            positions = positions[remaining]
            states = states[remaining]
        return self._accepts[final_states, 0], self._accepts[final_states, 1]

    def _insert(self, entry_index: int) -> None:
        entry = self._entries[entry_index]
        node = self._root
        node.slack = max(node.slack, entry.edits)
        for char in entry.text:
            node = node.children.setdefault(int(self._symbols[ord(char)]), _TrieNode())
            node.slack = max(node.slack, entry.edits)
        if entry.is_stem:
            node.ending = _TrieNode(entry=entry_index)
            node.ending.ending = node.ending
        else:
            node.entry = entry_index

    def _reset(self) -> None:
        self._states: list[frozenset[tuple[_TrieNode, int]]] = []
        self._numbers: dict[frozenset[tuple[_TrieNode, int]], int] = {}
        self._table = np.full((1, self._width), _UNKNOWN, np.int32)
        self._accepts = np.zeros((1, 2), np.int32)
        self._state_for([])
        self._state_for([(self._root, 0)])

    def _advance(self, states: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        cells = states * self._width + symbols
        for cell in np.unique(cells[self._table.take(cells) == _UNKNOWN]).tolist():
            state, symbol = divmod(cell, self._width)
            next_state = self._state_for(self._moves(state, symbol))
            self._table[state, symbol] = next_state
        return self._table.take(cells)

    def _moves(self, state: int, symbol: int) -> list[tuple[_TrieNode, int]]:
        """Return the match, substitution, insertion and stem-suffix transitions for a symbol."""
        transitions = []
        for node, edits in self._states[state]:
            if symbol in node.children:
                transitions.append((node.children[symbol], edits))
            if edits < node.slack:
                transitions += [
                    (target, edits + 1) for target in (node, *node.children.values())
                ]
            if node.ending:
                transitions.append((node.ending, edits))
        return transitions

    def _state_for(self, transitions: list[tuple[_TrieNode, int]]) -> int:
        """Get or create the id of the state reached by these transitions, allowing deletions."""
        reached: dict[_TrieNode, int] = {}
        while transitions:
            node, edits = transitions.pop()
            if edits < reached.get(node, node.slack + 1):
                reached[node] = edits
                if edits < node.slack:
                    transitions += [
                        (child, edits + 1) for child in node.children.values()
                    ]
        state = frozenset(reached.items())
        if state not in self._numbers:
            if len(self._states) == len(self._table):
                self._table = np.vstack(
                    [self._table, np.full_like(self._table, _UNKNOWN)]
                )
                self._accepts = np.vstack([self._accepts, self._accepts])
            self._accepts[len(self._states)] = self._best_entry(reached)
            self._numbers[state] = len(self._states)
            self._states.append(state)
        return self._numbers[state]

    def _best_entry(self, reached: dict[_TrieNode, int]) -> tuple[int, int]:
        accepted = [
            (edits, self._entries[node.entry].is_stem, node.entry)
            for node, edits in reached.items()
            if node.entry != NO_ENTRY and edits <= self._entries[node.entry].edits
        ]
        edits, _, entry_index = min(accepted, default=(0, False, NO_ENTRY))
        return entry_index, edits


@cache
def _character_classes() -> np.ndarray:
    """Build a code point lookup table: 1 for alphanumerics, 2 for mask characters, else 0."""
    characters = map(chr, range(sys.maxunicode + 1))
    char_classes = np.fromiter(map(str.isalnum, characters), np.uint8)
    char_classes[list(map(ord, MASKS))] = 2
    return char_classes
