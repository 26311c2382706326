"""Detect benchmark contamination in training text by winnowing (Schleimer, Wilkerson and Aiken, SIGMOD 2003).

Documents and benchmark items are fingerprinted with the minimum n-gram hash of each sliding window of words. A shared
window selects the same n-gram on both sides, so joining on fingerprints has no false negatives. Each fingerprint stores
the context words covered by its windows, and matches are extended over that context, so no text is shuffled. Document
fingerprints are prefiltered with a Bloom filter of the benchmark's, which drops nearly all of them before the shuffle;
false positives only add rows to the join.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from consensa.llm.frames import checkpoint_and_clean_shuffles, document_key
from consensa.llm.ragged import to_list_array
from consensa.llm.words import (
    ALPHANUMERIC_TABLE,
    HashedWords,
    apply_text_udf,
    hash_ngrams,
    hash_words,
    count_remaining_words,
)
from consensa.operators.joins import salted_join

_FILTER_BITS_PER_FINGERPRINT = 1024
_MAX_FILTER_BITS = 1 << 28
_FINGERPRINTS_SCHEMA = "struct<n_words: long, marks: array<struct<fingerprint: long, width: int, at: long, around: array<long>>>>"

# N-gram word positions within a batch of texts, their hashes, and the minimum match length in words.
NGrams = tuple[np.ndarray, np.ndarray, int]


def find_overlaps(
    documents: DataFrame, benchmark: DataFrame, window: int = 10, gram: int = 6
) -> DataFrame:
    """Find document spans that share at least ``window`` consecutive words with a ``benchmark`` (``item_id``, ``text``).

    An item shorter than ``window`` must match in full. Words are runs of ASCII letters, digits and non-ASCII characters,
    with A-Z lower-cased, and are compared by 64-bit hash. The n-gram size ``gram`` affects performance but not results.

    Returns per row: ``key``, ``doc_id``, ``n_words``, ``n_hit``, the matched ``spans`` (``start`` and exclusive ``end``,
    in words) and the sorted matching ``item_ids``. Null and empty texts have no words, in either input. Rows with null
    or duplicate ids are evaluated on their own text. Item ids are deduplicated; an item with a null id still matches
    but is not listed. An empty benchmark produces no matches, and an empty ``documents`` produces no rows.
    """
    if not 1 <= gram <= window:
        raise ValueError(
            "a gram must have at least one word, and at most those of a window"
        )
    item_fingerprints = apply_text_udf(
        lambda texts: _fingerprint_items(texts, window, gram), _FINGERPRINTS_SCHEMA
    )
    items_df = checkpoint_and_clean_shuffles(
        benchmark.select("item_id", F.inline(item_fingerprints["marks"]))
        .drop("at")
        .distinct(),
        "prints",
    )
    short_widths = [
        width
        for (width,) in items_df.select("width").distinct().collect()
        if width < window
    ]
    bloom_filter = documents.sparkSession.sparkContext.broadcast(
        _build_bloom_filter(items_df)
    )
    doc_fingerprints = apply_text_udf(
        lambda texts: _fingerprint_documents(
            texts, window, gram, short_widths, bloom_filter.value
        ),
        _FINGERPRINTS_SCHEMA,
    )
    keyed_df = documents.select(
        document_key(documents).alias("key"), doc_fingerprints.alias("found")
    )
    fingerprinted_df = checkpoint_and_clean_shuffles(
        keyed_df.select("key", "found.*"), "marks"
    )

    renamed_items_df = items_df.withColumnsRenamed(
        {"around": "item_around", "width": "item_width"}
    )
    candidates_df = salted_join(
        fingerprinted_df.select("key", F.inline("marks")),
        renamed_items_df,
        "fingerprint",
        "inner",
    )
    overlaps_df = (
        _extend_matches(candidates_df, window, gram)
        .groupBy("key")
        .agg(
            F.collect_set(F.struct("start", "end")).alias("runs"),
            F.array_sort(F.collect_set("item_id")).alias("item_ids"),
        )
    )
    matched_positions = F.flatten(
        F.transform("runs", lambda span: F.sequence(span["start"], span["end"] - 1))
    )
    overlaps_df = overlaps_df.select(
        "key",
        "item_ids",
        F.sort_array(F.array_distinct(matched_positions)).alias("hit"),
    )
    overlaps_df = overlaps_df.select(
        "key",
        "item_ids",
        F.size("hit").alias("n_hit"),
        _positions_to_spans(F.col("hit")).alias("spans"),
    )
    return (
        fingerprinted_df.drop("marks")
        .join(overlaps_df, "key", "left")
        .select(
            "key",
            "key.doc_id",
            "n_words",
            F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
            F.coalesce("spans", F.array()).alias("spans"),
            F.coalesce("item_ids", F.array()).alias("item_ids"),
        )
    )


def remove_contaminated(
    documents: DataFrame, benchmark: DataFrame, window: int = 10
) -> DataFrame:
    """Drop documents for which ``find_overlaps`` finds a match, preserving all input columns."""
    contaminated_df = (
        find_overlaps(documents, benchmark, window)
        .filter(F.col("n_hit") > 0)
        .select("key")
    )
    return documents.join(
        contaminated_df, document_key(documents) == contaminated_df["key"], "left_anti"
    )


def _extend_matches(candidates_df: DataFrame, window: int, gram: int) -> DataFrame:
    """Extend each candidate in both directions while words match, keeping those that cover a full window or short item."""
    context_size = window - gram

    def words_match(position: int) -> Column:
        return F.coalesce(
            F.col("around")[position] == F.col("item_around")[position], F.lit(False)
        )

    def match_length(positions: range) -> Column:
        return F.coalesce(
            *[
                F.when(~words_match(position), n)
                for n, position in enumerate(positions)
            ],
            F.lit(len(positions)),
        )

    start = F.col("at") - match_length(range(context_size - 1, -1, -1))
    end = F.col("at") + match_length(range(context_size, context_size + window))
    spans_df = candidates_df.select(
        "key", "item_id", "item_width", start.alias("start"), end.alias("end")
    )
    return spans_df.filter(F.col("end") - F.col("start") >= F.col("item_width"))


def _positions_to_spans(positions: Column) -> Column:
    """Merge sorted positions into contiguous [start, end) spans."""
    starts = F.filter(
        positions, lambda position, i: ~F.get(positions, i - 1).eqNullSafe(position - 1)
    )
    inclusive_ends = F.filter(
        positions, lambda position, i: ~F.get(positions, i + 1).eqNullSafe(position + 1)
    )
    return F.zip_with(
        starts,
        inclusive_ends,
        lambda start, last: F.struct(start.alias("start"), (last + 1).alias("end")),
    )


def _build_bloom_filter(fingerprints_df: DataFrame) -> np.ndarray:
    """Build a single-hash Bloom filter, indexed by each fingerprint's low bits, as an int64 array of at most 32 MB."""
    n_bits = min(
        1
        << ((fingerprints_df.count() + 1) * _FILTER_BITS_PER_FINGERPRINT).bit_length(),
        _MAX_FILTER_BITS,
    )
    bits_df = fingerprints_df.select(
        F.col("fingerprint").bitwiseAND(n_bits - 1).alias("bit")
    )
    masks_df = bits_df.groupBy(F.shiftright("bit", 6).alias("at")).agg(
        F.expr("bit_or(shiftleft(1L, int(bit % 64))) AS mask")
    )
    bloom_filter = np.zeros(n_bits // 64, np.int64)
    masks = masks_df.toArrow()
    bloom_filter[masks["at"].to_numpy()] = masks["mask"].to_numpy()
    return bloom_filter


def _might_contain(hashes: np.ndarray, bloom_filter: np.ndarray) -> np.ndarray:
    bit_indexes = hashes.view(np.int64) & (64 * len(bloom_filter) - 1)
    return (bloom_filter[bit_indexes >> 6] >> (bit_indexes & 63) & 1).astype(bool)


def _fingerprint_items(texts: list[bytes], window: int, gram: int) -> pa.StructArray:
    """Fingerprint benchmark items by winnowing. Items too short to winnow are hashed in full."""
    words = hash_words(texts, ALPHANUMERIC_TABLE)
    lengths = np.diff(words.bounds)
    ngram_groups = [(*winnow(words, window, gram), window)]
    for width in np.unique(lengths[(lengths > 0) & (lengths < window)]).tolist():
        positions = words.bounds[:-1][lengths == width]
        ngram_groups.append((positions, hash_ngrams(words, width)[positions], width))
    return _build_fingerprints(words, ngram_groups, window, gram)


def _fingerprint_documents(
    texts: list[bytes],
    window: int,
    gram: int,
    short_widths: Sequence[int],
    bloom_filter: np.ndarray,
) -> pa.StructArray:
    """Fingerprint the winnowed n-grams and all n-grams of each short item length, keeping Bloom filter matches only."""
    words = hash_words(texts, ALPHANUMERIC_TABLE)
    ngram_groups = [(*winnow(words, window, gram), window)]
    for width in short_widths:
        positions = np.flatnonzero(count_remaining_words(words) >= width)
        ngram_groups.append((positions, hash_ngrams(words, width)[positions], width))
    candidates = [
        (positions[mask := _might_contain(hashes, bloom_filter)], hashes[mask], width)
        for positions, hashes, width in ngram_groups
    ]
    return _build_fingerprints(words, candidates, window, gram)


def winnow(words: HashedWords, window: int, gram: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions and hashes of the minimum-hash n-gram in each window of a text, taking the rightmost on ties."""
    hashes = hash_ngrams(words, gram)
    min_hashes = hashes.copy()
    offsets = np.zeros(len(hashes), np.int32)
    for step in range(1, window - gram + 1):
        np.putmask(offsets[:-step], hashes[step:] <= min_hashes[:-step], step)
        np.minimum(min_hashes[:-step], hashes[step:], out=min_hashes[:-step])
    window_starts = np.flatnonzero(count_remaining_words(words) >= window)
    min_positions = window_starts + offsets[window_starts]
    positions = min_positions[np.diff(min_positions, prepend=-1) > 0]
    return positions, hashes[positions]


def _build_fingerprints(
    words: HashedWords, ngram_groups: Sequence[NGrams], window: int, gram: int
) -> pa.StructArray:
    """Group the selected n-grams by text, each with the context words its windows cover, null-padded at text boundaries."""
    positions, hashes = (
        np.concatenate([ngrams[field] for ngrams in ngram_groups]) for field in (0, 1)
    )
    widths = np.concatenate(
        [
            np.full(len(group_positions), width, np.int32)
            for group_positions, _, width in ngram_groups
        ]
    )
    order = np.argsort(positions, kind="stable")
    positions = positions[order]
    text_indexes = np.searchsorted(words.bounds, positions, "right") - 1
    context_positions = positions[:, None] + np.arange(gram - window, window)
    out_of_bounds = (context_positions < words.bounds[text_indexes, None]) | (
        context_positions >= words.bounds[text_indexes + 1, None]
    )
    context_hashes = pa.array(
        words.hashes.view(np.int64).take(context_positions.ravel(), mode="clip"),
        mask=out_of_bounds.ravel(),
    )
    contexts = to_list_array(
        context_hashes, np.arange(len(positions) + 1) * context_positions.shape[1]
    )
    columns = [
        hashes[order].view(np.int64),
        widths[order],
        positions - words.bounds[text_indexes],
        contexts,
    ]
    fingerprints = pa.StructArray.from_arrays(
        columns, ["fingerprint", "width", "at", "around"]
    )
    fingerprints_by_text = to_list_array(
        fingerprints, np.searchsorted(positions, words.bounds)
    )
    return pa.StructArray.from_arrays(
        [np.diff(words.bounds), fingerprints_by_text], ["n_words", "marks"]
    )
