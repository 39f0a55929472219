"""An Aho-Corasick automaton (1975) whose symbols are whole words.

A character-level trie takes about 5,000 bytes per benchmark word, because every word is in many
n-grams. This word-level trie takes about 200, in a few flat arrays, so a large benchmark can be
matched in one scan.
"""

from __future__ import annotations

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from tallyard.llm.kernels.arrays import lengths_to_offsets, segment_ids

# Bytes per state: incoming edge, failure link, output link and depth.
STATE_BYTES = 20
_LANE_WORDS = 64


class WordAutomaton:
    """Matches the patterns ``symbols[first[i]:first[i] + lengths[i]]``. Symbols must be positive.

    States are numbered breadth-first from the root, 0. This keeps their incoming edges sorted, so
    a transition is a binary search. Pattern ``i`` ends in state ``finals[i]``.
    """

    def __init__(self, symbols: np.ndarray, first: np.ndarray, lengths: np.ndarray):
        self._alphabet = np.int64(symbols.max(initial=0) + 1)
        self.finals = np.zeros(len(first), np.int64)
        levels = [np.array([-1])]
        for depth in range(lengths.max(initial=0)):
            active_patterns = np.flatnonzero(lengths > depth)
            edge_keys = (
                self.finals[active_patterns] * self._alphabet
                + symbols[first[active_patterns] + depth]
            )
            edges, children = np.unique(edge_keys, return_inverse=True)
            self.finals[active_patterns] = children + sum(map(len, levels))
            levels.append(edges)

        level_sizes = np.array([*map(len, levels)])
        self._edges = np.concatenate(levels)
        self.depths = segment_ids(level_sizes).astype(np.int32)
        self._failure, self._output = np.zeros((2, len(self._edges)), np.int32)
        self._output[self.finals] = self.finals
        level_offsets = lengths_to_offsets(level_sizes)
        for level in map(slice, level_offsets[2:], level_offsets[3:]):
            parents, edge_symbols = np.divmod(self._edges[level], self._alphabet)
            self._failure[level] = self._step(self._failure[parents], edge_symbols)
            inherited_outputs = self._output[self._failure[level]]
            self._output[level] = np.maximum(self._output[level], inherited_outputs)

    def matches(self, symbols: np.ndarray) -> np.ndarray:
        """Return the last position and final state of every match. Symbol 0 is out of vocabulary.

        The text is scanned in vectorised lanes. Each overlaps the previous one by the longest
        pattern length, which is the most context that a state can depend on.
        """
        overlap = int(self.depths[-1])
        padded = np.pad(symbols, (overlap, _LANE_WORDS))
        lanes = sliding_window_view(padded, overlap + _LANE_WORDS)[
            ::_LANE_WORDS
        ].T.copy()
        states = np.zeros(lanes.shape, np.int32)
        for position, words in enumerate(lanes):
            states[position] = self._step(states[position - 1], words)

        outputs = self._output[states[overlap:].T.ravel()]
        matches = [np.array([np.flatnonzero(outputs), outputs[outputs > 0]])]
        while matches[-1].size:
            suffix_outputs = self._output[self._failure[matches[-1][1]]]
            matches.append(
                np.array([matches[-1][0], suffix_outputs])[:, suffix_outputs > 0]
            )
        return np.hstack(matches)

    def _step(self, states: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        next_states = np.zeros(len(states), np.int32)
        pending = np.flatnonzero(symbols)
        states = states[pending]
        while len(pending):
            edge_keys = states * self._alphabet + symbols[pending]
            children = np.searchsorted(self._edges, edge_keys, "right") - 1
            has_edge = self._edges[children] == edge_keys
            next_states[pending] = children * has_edge
            needs_fallback = ~has_edge & (states > 0)
            pending = pending[needs_fallback]
            states = self._failure[states[needs_fallback]]
        return next_states
