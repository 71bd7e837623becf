"""Subword segmentation lattices and the forward-backward algorithm over them."""

from base64 import b64decode
from collections.abc import Iterable
from itertools import pairwise
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa

from tillhouse.llm.words import sizes_to_offsets, get_bytes_and_offsets


class Vocabulary:
    """Subword pieces stored in a reversed byte trie. Always includes all 256 single bytes."""

    def __init__(self, pieces: Iterable[bytes]):
        pieces = dict.fromkeys([*pieces, *(bytes([byte]) for byte in range(256))])
        transitions, terminal_nodes = {}, []
        for piece in pieces:
            node = 0
            for byte in reversed(piece):
                node = transitions.setdefault(256 * node + byte, len(transitions) + 1)
            terminal_nodes.append(node)
        self.size = len(pieces)
        self._steps = pd.Index(list(transitions))
        self._piece_at = np.full(len(transitions) + 1, -1, np.int32)
        self._piece_at[terminal_nodes] = np.arange(self.size)

    @classmethod
    def from_ranks(cls, path: str) -> "Vocabulary":
        """Load a vocabulary from a ``.tiktoken`` file with one base64-encoded piece per line."""
        lines = Path(path).read_bytes().splitlines()
        return cls(filter(None, (b64decode(line.split()[0]) for line in lines if line)))

    def step(
        self, nodes: np.ndarray, byte_values: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Step one byte left and return the trie nodes (0 if none) and piece ids (-1 if none)."""
        nodes = self._steps.get_indexer(256 * nodes + byte_values) + 1
        return nodes, self._piece_at[nodes]


class SegmentationLattice:
    """A lattice of all segmentations of a batch of words, each prefixed with a space.

    A node is the position after a byte, and an arc is a piece that ends there. Node 0 is the
    shared start node. The others are numbered by depth, so each step of the forward algorithm is
    vectorized across all words.
    """

    def __init__(self, words: pa.Array, vocabulary: Vocabulary):
        data, offsets = get_bytes_and_offsets(words)
        data = np.insert(data, offsets[:-1], 0x20)
        offsets = offsets + np.arange(len(offsets))
        depth = np.arange(len(data)) - np.repeat(offsets[:-1], np.diff(offsets))
        positions = np.argsort(depth, kind="stable")
        node_after = np.empty(len(data), np.int32)
        node_after[positions] = np.arange(1, len(data) + 1)
        node_before = np.where(depth > 0, np.roll(node_after, 1), 0)

        arcs = [np.empty((3, 0), np.int32)]
        ends = node_after[positions]
        trie_nodes = np.zeros(len(data), np.int64)
        while len(positions):
            trie_nodes, piece_ids = vocabulary.step(trie_nodes, data[positions])
            starts = node_before[positions]
            arcs.append(
                np.stack([ends, starts, piece_ids]).compress(piece_ids >= 0, axis=1)
            )
            active = np.flatnonzero((trie_nodes > 0) & (starts > 0))
            ends = ends[active]
            positions = positions[active] - 1
            trie_nodes = trie_nodes[active]
        arcs = np.concatenate(arcs, axis=1)
        arc_order = np.argsort(arcs[0], kind="stable")
        self._ends, self._starts, self._pieces = arcs.take(arc_order, axis=1)
        self._first_arc = sizes_to_offsets(np.bincount(self._ends, minlength=1))
        self._steps = list(pairwise(1 + sizes_to_offsets(np.bincount(depth))))
        self._last_nodes = node_after[offsets[1:] - 1]

    def log_likelihoods(self, log_probabilities: np.ndarray) -> np.ndarray:
        """Return each word's log-likelihood, marginalized over all its segmentations."""
        return self._forward(log_probabilities)[self._last_nodes]

    def expected_counts(
        self, log_probabilities: np.ndarray, weights: np.ndarray
    ) -> np.ndarray:
        """Return the expected count of each piece, given the word frequencies in ``weights``."""
        log_alpha = self._forward(log_probabilities)
        arc_scores = log_alpha[self._starts] + log_probabilities[self._pieces]
        arc_counts = np.exp(arc_scores - log_alpha[self._ends])
        node_counts = np.zeros(len(log_alpha))
        node_counts[self._last_nodes] = weights
        for start, stop in reversed(self._steps):
            arcs = slice(self._first_arc[start], self._first_arc[stop])
            arc_counts[arcs] *= node_counts[self._ends[arcs]]
            node_counts[self._starts[arcs]] += arc_counts[arcs]
        return np.bincount(self._pieces, arc_counts, len(log_probabilities))

    def _forward(self, log_probabilities: np.ndarray) -> np.ndarray:
        log_alpha = np.zeros(len(self._first_arc) - 1)
        for start, stop in self._steps:
            arcs = slice(self._first_arc[start], self._first_arc[stop])
            arc_scores = (
                log_alpha[self._starts[arcs]] + log_probabilities[self._pieces[arcs]]
            )
            arc_offsets = self._first_arc[start:stop] - arcs.start
            log_alpha[start:stop] = np.logaddexp.reduceat(arc_scores, arc_offsets)
        return log_alpha
