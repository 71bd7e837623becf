"""Executor-side MinHash sketches, candidate pairs and exact Jaccard checks on word shingles."""

from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property
from itertools import accumulate, pairwise
from math import comb

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tillhouse.llm.words import (
    to_binary_array,
    get_bytes_and_offsets,
    extend_hashes,
    split_words,
)

SKETCH_DDL = (
    "size long, digest binary, signature array<long>, marks binary, parity binary"
)

# A parity bitmap uses four to eight bits per shingle, clamped to these powers of two.
_MIN_PARITY_BITS = 1 << 12
_MAX_PARITY_BITS = 1 << 17
# Batch sizes for shingles, signature coordinates and bitmap bytes.
_SHINGLE_STRIDE = 256
_COORDINATE_STRIDE = 64
_PARITY_STRIDE = 1 << 20


@dataclass(frozen=True)
class MinHashConfig:
    """Similarity threshold and MinHash parameters for near-duplicate detection.

    Two texts are near duplicates if the Jaccard similarity of their shingle sets is at least
    ``similarity``. A pair exactly at the threshold fails to reach ``min_collisions`` with
    probability at most ``miss_rate``; false negatives are far rarer for more similar pairs.
    """

    similarity: float = 0.8
    shingle_words: int = 5
    coordinates: int = 128
    miss_rate: float = 1e-9

    def __post_init__(self):
        if not 0 < self.similarity <= 1 or self.min_collisions < 1:
            raise ValueError(
                "similarity must be at most 1, and high enough for the coordinates"
            )

    @cached_property
    def min_collisions(self) -> int:
        """The minimum number of coordinates in which two signatures must match."""
        n, p = self.coordinates, self.similarity
        binomial_cdf = accumulate(
            comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n + 1)
        )
        return sum(probability <= self.miss_rate for probability in binomial_cdf)

    def links(self, text_a: str, text_b: str) -> bool:
        """Return whether the exact Jaccard similarity of unhashed shingles meets the threshold."""
        a = self._shingles(text_a)
        b = self._shingles(text_b)
        overlap = len(a & b)
        return overlap > 0 and overlap >= Fraction(str(self.similarity)) * (
            len(a) + len(b) - overlap
        )

    def sketch(self, texts: pa.Array) -> pa.StructArray:
        """Compute each shingle set's ``size``, 128-bit ``digest`` and MinHash ``signature``.

        Also returns ``marks``, the low byte of each coordinate, and ``parity``, a bitmap in which
        each shingle flips one bit. The Hamming distance between two bitmaps is a lower bound on
        the size of their sets' symmetric difference.
        """
        words = split_words(pc.ascii_lower(texts))
        word_hashes = words.hashes()[words.codes]
        shingle_hashes = _window_hashes(word_hashes, self.shingle_words)
        seeds = (
            xxhash.xxh3_64_intdigest(b"", seed) | 1 for seed in range(self.coordinates)
        )
        permutations = np.fromiter(seeds, np.uint64)

        sizes, digests, parities = [], [], []
        signatures = np.full(
            (len(texts), self.coordinates), np.iinfo(np.uint64).max, np.uint64
        )
        for row, (start, stop) in enumerate(pairwise(words.bounds.tolist())):
            if stop - start >= self.shingle_words:
                shingles = np.sort(
                    shingle_hashes[start : stop - self.shingle_words + 1]
                )
                shingles = shingles[np.append(True, shingles[1:] != shingles[:-1])]
            else:
                shingles = _window_hashes(word_hashes[start:stop], stop - start)
            for offset in range(0, len(shingles), _SHINGLE_STRIDE):
                permuted = (
                    shingles[offset : offset + _SHINGLE_STRIDE, None] * permutations
                )
                np.minimum(signatures[row], permuted.min(axis=0), out=signatures[row])
            parities.append(_parity_bitmap(shingles))
            sizes.append(len(shingles))
            digests.append(xxhash.xxh3_128_digest(shingles.tobytes()))

        row_offsets = np.arange(len(texts) + 1)
        values = signatures.ravel()
        columns = {
            "size": pa.array(sizes, pa.int64()),
            "digest": pa.array(digests, pa.binary()),
            "signature": pa.ListArray.from_arrays(
                row_offsets * self.coordinates, values.view(np.int64)
            ),
            "marks": to_binary_array(
                values.astype(np.uint8), row_offsets * self.coordinates
            ),
            "parity": pa.array(parities, pa.binary()),
        }
        return pa.StructArray.from_arrays(list(columns.values()), list(columns))

    def likely_pairs(self, members: pa.StructArray, split: int) -> np.ndarray:
        """Return index pairs of candidate near duplicates within a tile, most similar first.

        If ``split`` is nonzero, ``members[:split]`` are compared only with ``members[split:]``.
        Pairs in the same ``component`` are skipped, and a pair is pruned as soon as it can no
        longer reach ``min_collisions``.
        """
        size, component = (
            members.field(name).to_numpy() for name in ("size", "component")
        )
        low_bytes = get_bytes_and_offsets(members.field("marks"))[0].reshape(
            len(members), -1
        )
        is_cross_component = component[: split or None, None] != component[split:]
        a, b = np.nonzero(is_cross_component if split else np.triu(is_cross_component))
        b = b + split
        mismatch_budget = np.full(len(a), self.coordinates - self.min_collisions)
        for offset in range(0, self.coordinates, _COORDINATE_STRIDE):
            chunk = low_bytes[:, offset : offset + _COORDINATE_STRIDE]
            mismatch_budget -= np.count_nonzero(chunk[a] != chunk[b], axis=1)
            a = a[mismatch_budget >= 0]
            b = b[mismatch_budget >= 0]
            mismatch_budget = mismatch_budget[mismatch_budget >= 0]

        min_distance = _hamming_distances(members.field("parity").to_pylist(), a, b)
        min_distance = np.maximum(min_distance, np.abs(size[a] - size[b]))
        max_similarity = (size[a] + size[b] - min_distance) / (
            size[a] + size[b] + min_distance
        )
        candidates = np.flatnonzero(max_similarity >= self.similarity - 1e-9)
        ranked_candidates = candidates[
            np.argsort(-max_similarity[candidates], kind="stable")
        ]
        return np.stack([a[ranked_candidates], b[ranked_candidates]], axis=1)

    def _shingles(self, text: str) -> set[tuple[bytes, ...]]:
        words = text.encode().lower().split()
        return set(
            zip(
                *(words[shift:] for shift in range(min(self.shingle_words, len(words))))
            )
        )


def select_spanning_pairs(pairs: np.ndarray, n_nodes: int) -> np.ndarray:
    """Select the pairs that form a spanning forest, in input order (Kruskal's algorithm)."""
    parent = list(range(n_nodes))
    selected_indices = []

    def find_root(node: int) -> int:
        while parent[node] != node:
            parent[node] = node = parent[parent[node]]
        return node

    for index, (a, b) in enumerate(pairs.tolist()):
        if (a := find_root(a)) != (b := find_root(b)):
            parent[a] = b
            selected_indices.append(index)
            if len(selected_indices) == n_nodes - 1:
                break
    return pairs[selected_indices]


def _parity_bitmap(shingles: np.ndarray) -> bytes:
    n_bits = min(
        max(4 << len(shingles).bit_length(), _MIN_PARITY_BITS), _MAX_PARITY_BITS
    )
    flip_counts = np.bincount(shingles.view(np.int64) & (n_bits - 1), minlength=n_bits)
    return np.packbits(flip_counts.astype(np.uint8) & 1).tobytes()


def _hamming_distances(
    bitmaps: list[bytes], a: np.ndarray, b: np.ndarray
) -> np.ndarray:
    """Return each pair's Hamming distance, XOR-folding the wider bitmap to the narrower width."""
    sizes = np.fromiter(map(len, bitmaps), np.int64)
    widths = np.minimum(sizes[a], sizes[b])
    distances = np.zeros(len(a), np.int64)
    for width in np.unique(widths):
        folded = np.zeros((len(bitmaps), width // 8), np.uint64)
        for index in np.flatnonzero(sizes >= width):
            segments = np.frombuffer(bitmaps[index], np.uint64).reshape(-1, width // 8)
            folded[index] = np.bitwise_xor.reduce(segments)
        pairs, stride = np.flatnonzero(widths == width), _PARITY_STRIDE // width
        for batch in (
            pairs[offset : offset + stride] for offset in range(0, len(pairs), stride)
        ):
            distances[batch] = np.bitwise_count(
                folded[a[batch]] ^ folded[b[batch]]
            ).sum(axis=1)
    return distances


def _window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    windows = hashes
    for shift in range(1, width):
        windows = extend_hashes(windows[:-1], hashes[shift:])
    return windows
