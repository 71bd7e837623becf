"""Array expressions that Spark doesn't provide as built-in functions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

_STRIDE = 64


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if a lambda uses it per element."""
    return F.transform(F.array(value), body)[0]


def cumulative_scan(
    array_col: Column, combine: Callable[[Column, Column], Column]
) -> Column:
    """Return the prefix scan of an int array: 0, followed by each running result of ``combine``.

    Appending to an array copies it, so elements are processed in small chunks.
    """

    def scan_element(acc: Column, x: Column) -> Column:
        return F.concat(acc, F.array(combine(F.element_at(acc, -1), x)))

    def scan_chunk(acc: Column, chunk: Column) -> Column:
        scanned = F.aggregate(
            chunk, F.slice(F.element_at(acc, -1), -1, 1), scan_element
        )
        return F.concat(acc, F.array(F.slice(scanned, 2, _STRIDE)))

    def scan_array(values: Column) -> Column:
        chunk_starts = F.sequence(
            F.lit(1), F.greatest(F.size(values), F.lit(1)), F.lit(_STRIDE)
        )
        chunks = F.transform(
            chunk_starts, lambda start: F.slice(values, start, _STRIDE)
        )
        return F.flatten(F.aggregate(chunks, F.array(F.array(F.lit(0))), scan_chunk))

    return let(array_col, scan_array)
