"""Vectorised tokenisation and 64-bit hashing of words and n-grams, applied to batches of texts within a task."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from consensa.llm.ragged import lengths_to_offsets, concat_ranges

# Process Arrow batches in slices of about this many bytes of text to bound the size of a task's temporary arrays.
_SLICE_BYTES = 1 << 20
# The constants of the SplitMix64 generator.
_GOLDEN, _MIX_1, _MIX_2 = map(
    np.uint64, (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)
)
_LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


def make_translation_table(separators: Iterable[int]) -> bytes:
    """Build a ``bytes.translate`` table that lower-cases A-Z and maps each of ``separators`` to a space."""
    separators = bytes(separators)
    return bytes.maketrans(separators, b" " * len(separators)).lower()


# These tables split on ASCII whitespace, non-alphanumeric ASCII and non-alphabetic ASCII characters, respectively.
WHITESPACE_TABLE = make_translation_table(b" \t\n\v\f\r")
ALPHANUMERIC_TABLE = make_translation_table(
    code for code in range(128) if not chr(code).isalnum()
)
ALPHABETIC_TABLE = make_translation_table(
    code for code in range(128) if not chr(code).isalpha()
)


class HashedWords(NamedTuple):
    """Word hashes for a batch of texts. The words of text ``i`` are ``hashes[bounds[i]:bounds[i + 1]]``."""

    hashes: np.ndarray
    bounds: np.ndarray


def to_utf8_bytes(text: Column | str) -> Column:
    """Cast a text column to UTF-8 bytes, treating null as empty."""
    return F.coalesce(text, F.lit("")).cast("binary")


def apply_text_udf(
    batch_fn: Callable[[list[bytes]], pa.Array],
    return_type: str,
    text: Column | str = "text",
) -> Column:
    """Apply ``batch_fn`` as an Arrow UDF. It receives a list of whole texts as bytes and returns one value per text."""

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            slice_ids = (
                np.cumsum(pc.binary_length(batch).to_numpy(), dtype=np.int64)
                // _SLICE_BYTES
            )
            starts = np.flatnonzero(np.diff(slice_ids, prepend=-1))
            for start, end in pairwise([*starts, len(batch)]):
                yield batch_fn(batch[start:end].to_pylist())

    return F.arrow_udf(process_batches, return_type)(to_utf8_bytes(text))


def to_lowercase(text: bytes) -> bytes:
    """Lower-case UTF-8 text, including non-ASCII characters."""
    return text.decode(errors="replace").lower().encode()


def hash_words(texts: Sequence[bytes], table: bytes) -> HashedWords:
    """Translate the texts with ``table``, split them on spaces and hash each word."""
    joined = b" ".join([b"", *texts, b" " * 8]).translate(table)
    in_word = np.frombuffer(joined, np.uint8) != ord(" ")
    boundaries = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
    starts = boundaries[::2]
    lengths = boundaries[1::2] - boundaries[::2]
    text_starts = lengths_to_offsets([len(text) + 1 for text in texts])
    return HashedWords(
        _hash_spans(joined, starts, lengths), np.searchsorted(starts, text_starts)
    )


def hash_ngrams(words: HashedWords, width: int) -> np.ndarray:
    """Hash the n-gram of ``width`` words starting at each word, truncated at the end of its text."""
    n_remaining = count_remaining_words(words)
    ngrams = words.hashes.copy()
    for offset in range(1, width):
        np.copyto(
            ngrams[:-offset],
            mix64(ngrams[:-offset]) + words.hashes[offset:],
            where=n_remaining[:-offset] > offset,
        )
    return mix64(ngrams)


def count_remaining_words(words: HashedWords) -> np.ndarray:
    """Count the words from each word to the end of its text, inclusive."""
    return np.repeat(words.bounds[1:], np.diff(words.bounds)) - np.arange(
        len(words.hashes)
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to 64-bit integers."""
    values = values + _GOLDEN
    for shift, factor in ((30, _MIX_1), (27, _MIX_2)):
        values ^= values >> np.uint64(shift)
        values *= factor
    return values ^ values >> np.uint64(31)


def _hash_spans(data: bytes, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Hash variable-length byte spans in 8-byte chunks. Most words fit in the first chunk."""
    uint64_view = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    hashes = (
        mix64(uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
        + lengths.astype(np.uint64) * _GOLDEN
    )
    long_spans = np.flatnonzero(lengths > 8)
    n_extra_chunks = (lengths[long_spans] - 1) // 8
    span_idx = np.repeat(long_spans, n_extra_chunks)
    offset = 8 * concat_ranges(np.ones_like(n_extra_chunks), n_extra_chunks)
    extra_chunks = (
        uint64_view[starts[span_idx] + offset]
        & _LOW_BYTE_MASKS[np.minimum(lengths[span_idx] - offset, 8)]
    )
    np.add.at(hashes, span_idx, mix64(mix64(extra_chunks) + offset.astype(np.uint64)))
    return hashes
