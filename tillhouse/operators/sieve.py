"""Find the stored rows that may match incoming keys, without shuffling the whole stored table.

A load fills the latest months and restates a few rows in many older ones. Partitions with few
incoming rows ("quiet") are filtered against the broadcast incoming keys, or against a Bloom filter
built from them. The remaining ("busy") partitions are shuffled.
"""

from collections.abc import Callable, Collection, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Maximum number of keys to broadcast. Keys are always counted first.
MAX_BROADCAST_KEYS = 500_000
# Bloom filter sizing: words that fit in the space of one broadcast key, and key capacity per word.
_WORDS_PER_BROADCAST_KEY = 4
_KEYS_PER_WORD = 8

RowFilter = Callable[[DataFrame], DataFrame]
PartitionReader = Callable[[Sequence[int], RowFilter | None], DataFrame]


def count_by_partition(
    df: DataFrame, partition: str, predicate: str = "true"
) -> dict[int, int]:
    """Count the rows matching ``predicate`` for each value of the ``partition`` expression."""
    return dict(
        df.groupBy(F.expr(partition)).agg(F.count_if(F.expr(predicate))).collect()
    )


def can_broadcast(count: int) -> bool:
    """Return whether ``count`` keys fit within the broadcast limit."""
    return count <= MAX_BROADCAST_KEYS


def broadcast_if_small(keys: DataFrame, count: int | None = None) -> DataFrame:
    """Add a broadcast hint if ``keys`` is small enough. Runs a count unless ``count`` is given."""
    count = keys.count() if count is None else count
    return F.broadcast(keys) if can_broadcast(count) else keys


class KeyFilter:
    """Null-safe key membership filter that doesn't shuffle the filtered rows.

    Small key sets are broadcast. Large ones use a Bloom filter, broadcast as a bounded table of
    64-bit words. That allows false positives, but they are the same keys in every table.
    """

    def __init__(self, keys: DataFrame, count: int | None = None):
        count = keys.count() if count is None else count
        if can_broadcast(count):
            self._lookup = _prefix_columns(keys)
            self._is_found = _null_safe_join_condition(keys.columns)
            return
        num_words = 1 + min(
            2 * count // _KEYS_PER_WORD, _WORDS_PER_BROADCAST_KEY * MAX_BROADCAST_KEYS
        )
        key_hash = f"xxhash64({', '.join(keys.columns)})"
        word_index = f"pmod({key_hash}, {num_words})"
        bit_positions = (
            f"int(shiftright({key_hash}, {shift}) & 63)" for shift in (40, 46, 52)
        )
        bitmask = " | ".join(f"shiftleft(1L, {position})" for position in bit_positions)
        self._lookup = keys.groupBy(F.expr(f"{word_index} AS _word")).agg(
            F.expr(f"bit_or({bitmask}) AS _bits")
        )
        self._is_found = F.expr(f"{word_index} = _word AND (({bitmask}) & ~_bits) = 0")

    def passing(self, df: DataFrame) -> DataFrame:
        """Return all rows that match a key, possibly with a few false positives."""
        return df.join(F.broadcast(self._lookup), self._is_found, "left_semi")

    def failing(self, df: DataFrame) -> DataFrame:
        """Return the complement of ``passing``. None of these rows matches a key."""
        return df.join(F.broadcast(self._lookup), self._is_found, "left_anti")


class PartitionSplitter:
    """Splits the ``partitions`` affected by incoming rows into those to filter and to shuffle.

    Only the keys of rows that satisfy the SQL ``predicate`` are looked up. Matching is null-safe.
    """

    def __init__(
        self,
        incoming: DataFrame,
        key: Sequence[str],
        partition: str,
        stored_partitions: Collection[int],
        predicate: str = "true",
    ):
        counts = count_by_partition(incoming, partition, predicate)
        incoming = incoming.filter(predicate)
        sorted_partitions = sorted(
            filter(counts.get, set(stored_partitions)), key=counts.get
        )
        cumulative_counts = accumulate(map(counts.get, sorted_partitions))
        capacity = MAX_BROADCAST_KEYS * _WORDS_PER_BROADCAST_KEY * _KEYS_PER_WORD
        self.partitions = sorted(counts)
        self._quiet = [
            p
            for p, total in zip(sorted_partitions, cumulative_counts)
            if total <= capacity
        ]
        self._busy = sorted_partitions[len(self._quiet) :]
        self._incoming = incoming
        self._key = key
        self._partition = partition
        self._counts = counts

    def matching(self, reader: PartitionReader) -> DataFrame:
        """Return the stored rows that share a key with an incoming row."""
        df = reader(self._quiet, self._sift(self._quiet))
        if not self._busy and can_broadcast(self._count(self._quiet)):
            return df
        # Force a sort-merge join: keys compress so well that Spark, estimating from file size,
        # would broadcast millions of them.
        keys = _prefix_columns(self._keys(self._quiet + self._busy)).hint("merge")
        return df.union(reader(self._busy, None)).join(
            keys, _null_safe_join_condition(self._key), "left_semi"
        )

    def concerned(self, reader: PartitionReader) -> DataFrame:
        """Return ``matching`` plus all rows of false-positive keys, for jobs that join anyway."""
        return reader(self.partitions, self._sift(self.partitions))

    def _sift(self, partitions: Sequence[int]) -> RowFilter:
        return KeyFilter(self._keys(partitions), self._count(partitions)).passing

    def _count(self, partitions: Sequence[int]) -> int:
        return sum(map(self._counts.get, partitions))

    def _keys(self, partitions: Sequence[int]) -> DataFrame:
        return self._incoming.filter(F.expr(self._partition).isin(partitions)).select(
            *self._key
        )


def _prefix_columns(keys: DataFrame) -> DataFrame:
    return keys.toDF(*(f"_{name}" for name in keys.columns))


def _null_safe_join_condition(key: Sequence[str]) -> Column:
    return F.expr(" AND ".join(f"{name} <=> _{name}" for name in key))
