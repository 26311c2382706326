"""Array expressions that scale to a hundred thousand elements per document."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

_CHUNK_SIZE = 128


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once. Inside a lambda, Spark would re-evaluate it per element."""
    return F.transform(F.array(value), lambda bound_value: func(bound_value))[0]


def exclusive_scan(
    values: Column, combine: Callable[[Column, Column], Column]
) -> Column:
    """Compute the exclusive prefix scan (e.g. prefix sum) of an array of non-negative integers, starting from 0.

    Appending to an array copies it, so the scan runs across chunk totals first and then within each chunk.
    """

    def scan(elements: Column, initial: Column) -> Column:
        def append_total(acc: Column, value: Column) -> Column:
            return F.concat(acc, F.array(combine(F.element_at(acc, -1), value)))

        return F.slice(
            F.aggregate(elements, F.array(initial), append_total), 1, F.size(elements)
        )

    def split_into_chunks(elements: Column) -> Column:
        starts = F.sequence(F.lit(1), F.size(elements) + 1, F.lit(_CHUNK_SIZE))
        return F.transform(starts, lambda start: F.slice(elements, start, _CHUNK_SIZE))

    def scan_chunks(chunks: Column) -> Column:
        chunk_totals = F.transform(
            chunks,
            lambda chunk: F.aggregate(chunk, F.lit(0), lambda acc, x: combine(acc, x)),
        )
        return F.flatten(
            F.zip_with(
                chunks,
                bind_once(chunk_totals, lambda totals: scan(totals, F.lit(0))),
                scan,
            )
        )

    return bind_once(bind_once(values, split_into_chunks), scan_chunks)
