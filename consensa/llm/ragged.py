"""Helpers for ragged arrays: variable-length lists stored within a task as a flat values array plus offsets."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


class SparseRows(NamedTuple):
    """A CSR sparse matrix: row ``i`` is the slice ``bounds[i]:bounds[i + 1]`` of ``terms`` and ``weights``."""

    terms: np.ndarray
    weights: np.ndarray
    bounds: np.ndarray


def lengths_to_offsets(lengths) -> np.ndarray:
    """Return the start offset of each list, followed by the end offset of the last one."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each element in the flat array."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(starts[i], starts[i] + lengths[i])`` for all ``i``."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def count_terms(row_indices: np.ndarray, terms: np.ndarray, n_rows: int) -> SparseRows:
    """Count term occurrences per row, with each row's terms in ascending order. Terms must be below 2**32."""
    packed_keys, counts = np.unique(row_indices << 32 | terms, return_counts=True)
    return SparseRows(
        packed_keys & 0xFFFFFFFF,
        counts,
        np.searchsorted(packed_keys, np.arange(n_rows + 1) << 32),
    )


def to_list_array(values, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def sparse_to_arrow(matrix: SparseRows) -> pa.StructArray:
    """Convert a sparse matrix to an Arrow struct array with ``terms`` and ``weights`` fields."""
    list_arrays = [
        to_list_array(matrix.terms, matrix.bounds),
        to_list_array(matrix.weights, matrix.bounds),
    ]
    return pa.StructArray.from_arrays(list_arrays, ["terms", "weights"])


def sparse_from_arrow(table: pa.Table) -> SparseRows:
    """Build a sparse matrix from the ``terms`` and ``weights`` list columns of an Arrow table."""
    terms, weights = (
        pc.list_flatten(table[name]).to_numpy() for name in ("terms", "weights")
    )
    return SparseRows(
        terms,
        weights,
        lengths_to_offsets(pc.list_value_length(table["terms"]).to_numpy()),
    )
