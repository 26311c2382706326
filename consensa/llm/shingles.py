"""Build each document's set of word shingles, ordered by ascending document frequency.

Exploding to one row per shingle would shuffle many times the size of the corpus. Instead, documents are partitioned
into blocks of bounded size, and counts are shuffled as packed arrays: each block sends its partial counts to each hash
range, each range sums them and returns the totals above one, and the block sorts its sets by those totals. Nothing is
broadcast, and a shingle that appears in every document costs one entry per block.

There are as many ranges as blocks, so in a very large corpus each block-to-range message is nearly empty. In that case
aggregation uses two levels: the blocks form a square grid, and each grid row sends its partial counts to relays that
each cover a contiguous span of ranges. A relay pre-aggregates the counts, forwards them to the ranges as one sender and
routes the totals back. Fan-out drops to about the square root of the number of blocks, which keeps the arrays long and
limits the entries for a common shingle. Both plans produce the same counts.

Counts are keyed by range and the low 32 bits of the hash. Colliding shingles share a count, which can only overestimate
their frequency: the ordering stays consistent across documents, and a count of one still guarantees uniqueness.
"""

import math
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from consensa.llm.frames import document_key, get_shuffle_partitions
from consensa.llm.ragged import lengths_to_offsets, to_list_array
from consensa.llm.words import (
    WHITESPACE_TABLE,
    HashedWords,
    hash_ngrams,
    hash_words,
    to_utf8_bytes,
    count_remaining_words,
)

_MIN_TASK_BYTES = 32 << 10
_PACKED_DTYPE = np.dtype("<u4")
_MAX_COUNT = 0xFFFFFFFF
_COUNTS_SCHEMA = "sender int, receiver int, ranges binary, lows binary, counts binary"
_PROFILE_SCHEMA = "doc_id long, text_hash long, size long, digest string, shared array<long>, typicality double"


def build_ordered_shingle_sets(
    documents: DataFrame,
    width: int,
    percent: int,
    block_bytes: int = 4 << 20,
    direct_blocks: int = 1 << 15,
) -> DataFrame:
    """Return each row's ``key`` and the ``size`` of its set of ``width``-word shingles.

    A set can only reach a similarity of ``percent`` if at least that percentage of its shingles occur in other rows.
    Such candidate sets also get a ``digest``, the 64-bit hashes of those ``shared`` shingles (rarest first), and a
    ``typicality`` score that is highest at the centre of a near-duplicate cluster. Other sets have a null digest.

    With more than ``direct_blocks`` blocks of ``block_bytes``, counts are aggregated through relays. This changes the
    query plan but not the result.
    """
    texts = documents.select(
        document_key(documents).alias("key"), to_utf8_bytes("text").alias("text")
    )
    n_bytes = texts.agg(F.sum(F.length("text") + 32)).first()[0] or 0
    # Assign blocks round-robin so that every task gets the same number; hashing would give some tasks twice as many.
    n_tasks = min(get_shuffle_partitions(documents), n_bytes // _MIN_TASK_BYTES + 1)
    n_blocks = n_tasks * max(math.ceil(n_bytes / block_bytes / n_tasks), 1)

    def repartition_and_group(df: DataFrame, id_col: str = "receiver") -> GroupedData:
        return df.repartitionById(n_tasks, id_col).groupBy(id_col)

    grid_width = math.isqrt(n_blocks - 1) + 1 if n_blocks > direct_blocks else None
    blocks = repartition_and_group(
        texts.withColumn(
            "block", F.pmod(F.xxhash64("key"), F.lit(n_blocks)).cast("int")
        ),
        "block",
    )
    partial_counts = repartition_and_group(
        blocks.applyInArrow(
            lambda block: _count_block_shingles(block, width, n_blocks, grid_width),
            _COUNTS_SCHEMA,
        )
    )
    if grid_width:
        relay_totals = repartition_and_group(
            partial_counts.applyInArrow(_pass_on, _COUNTS_SCHEMA)
        ).applyInArrow(_reduce_counts, _COUNTS_SCHEMA)
        global_counts = partial_counts.cogroup(
            repartition_and_group(relay_totals)
        ).applyInArrow(_relay_totals, _COUNTS_SCHEMA)
    else:
        global_counts = partial_counts.applyInArrow(_reduce_counts, _COUNTS_SCHEMA)
    profiles = blocks.cogroup(repartition_and_group(global_counts)).applyInArrow(
        lambda block, counts: _profile_block(block, counts, width, percent, n_blocks),
        _PROFILE_SCHEMA,
    )
    return profiles.select(
        F.struct("doc_id", "text_hash").alias("key"),
        "size",
        "digest",
        "shared",
        "typicality",
    )


def compute_shingle_sets(texts: list[bytes], width: int) -> HashedWords:
    """Return each text's sorted, distinct shingle hashes. A non-empty text under ``width`` words is one shingle."""
    words = hash_words(texts, WHITESPACE_TABLE)
    n_words = np.diff(words.bounds)
    is_shingle_start = count_remaining_words(words) >= width
    is_shingle_start[words.bounds[:-1][n_words > 0]] = True
    hashes = hash_ngrams(words, width)[is_shingle_start]
    offsets = lengths_to_offsets(np.maximum(n_words - width + 1, n_words > 0))
    for start, end in pairwise(offsets.tolist()):
        hashes[start:end].sort()
    is_first = np.ones(len(hashes) + 1, bool)
    is_first[1:-1] = hashes[1:] != hashes[:-1]
    is_first[offsets] = True
    return HashedWords(hashes[is_first[:-1]], lengths_to_offsets(is_first)[offsets])


def _to_count_keys(hashes: np.ndarray, n_ranges: int) -> np.ndarray:
    """Convert each hash to its aggregation key: the range id followed by the low 32 bits of the hash."""
    low_mask = np.uint64(0xFFFFFFFF)
    return (
        (hashes >> np.uint64(32)) * np.uint64(n_ranges) & ~low_mask | hashes & low_mask
    ).view(np.int64)


def _count_block_shingles(
    block: pa.Table, width: int, n_ranges: int, grid_width: int | None
) -> pa.Table:
    """Count a block's shingles, routing the counts to their ranges or, given ``grid_width``, its grid row's relays."""
    hashes = compute_shingle_sets(block["text"].to_pylist(), width).hashes
    keys, counts = np.unique(_to_count_keys(hashes, n_ranges), return_counts=True)
    block_id = block["block"][0]
    range_ids = keys >> 32
    return _pack_counts(
        block_id,
        (
            block_id.as_py() // grid_width * grid_width + range_ids // grid_width
            if grid_width
            else range_ids
        ),
        keys,
        counts,
    )


def _pass_on(tallies: pa.Table) -> pa.Table:
    """Pre-aggregate the partial counts at a relay and route the sums to their ranges."""
    _, keys, counts = _unpack_counts(tallies)
    keys, key_indices = np.unique(keys, return_inverse=True)
    return _pack_counts(
        tallies["receiver"][0], keys >> 32, keys, np.bincount(key_indices, counts)
    )


def _reduce_counts(tallies: pa.Table) -> pa.Table:
    """Sum a range's partial counts and route the totals above one back to the contributing senders."""
    senders, keys, counts = _unpack_counts(tallies)
    key_indices = np.unique(keys.astype(_PACKED_DTYPE), return_inverse=True)[1]
    return _pack_repeated_counts(
        tallies["receiver"][0],
        senders,
        keys,
        np.bincount(key_indices, counts)[key_indices],
    )


def _relay_totals(tallies: pa.Table, answers: pa.Table) -> pa.Table:
    """Route the global counts that a relay received (``answers``) back to the contributing blocks."""
    senders, keys, _ = _unpack_counts(tallies)
    return _pack_repeated_counts(
        tallies["receiver"][0], senders, keys, _lookup_totals(keys, answers)
    )


def _pack_repeated_counts(
    sender: pa.Scalar, receivers: np.ndarray, keys: np.ndarray, totals: np.ndarray
) -> pa.Table:
    is_repeated = totals > 1
    return _pack_counts(
        sender, receivers[is_repeated], keys[is_repeated], totals[is_repeated]
    )


def _lookup_totals(keys: np.ndarray, answers: pa.Table) -> np.ndarray:
    """Look up the global count of each key. Keys missing from ``answers`` have a count of one."""
    _, repeated_keys, totals = _unpack_counts(answers)
    key_indices = pc.index_in(keys, value_set=pa.array(repeated_keys))
    return np.append(totals, 1)[key_indices.fill_null(-1).to_numpy()]


def _profile_block(
    block: pa.Table, answers: pa.Table, width: int, percent: int, n_ranges: int
) -> pa.Table:
    hashes, offsets = compute_shingle_sets(block["text"].to_pylist(), width)
    counts = _lookup_totals(_to_count_keys(hashes, n_ranges), answers)
    sizes = np.diff(offsets)
    n_shared = np.diff(lengths_to_offsets(counts > 1)[offsets])
    is_candidate = (sizes > 0) & (100 * n_shared >= percent * sizes)

    digests = [None] * len(sizes)
    shared_hashes = [hashes[:0]]
    typicality = np.zeros(len(sizes))
    for row in np.flatnonzero(is_candidate):
        row_slice = slice(offsets[row], offsets[row + 1])
        digests[row] = xxhash.xxh3_128_hexdigest(hashes[row_slice])
        shared_hashes.append(
            hashes[row_slice][
                np.argsort(counts[row_slice], kind="stable")[-n_shared[row] :]
            ]
        )
        typicality[row] = np.log(counts[row_slice]).mean()
    shared_lists = to_list_array(
        np.concatenate(shared_hashes).view(np.int64),
        lengths_to_offsets(n_shared * is_candidate),
    )
    columns = [
        *block["key"].flatten(),
        sizes,
        pa.array(digests, pa.string()),
        shared_lists,
        typicality,
    ]
    return pa.table(
        columns, ["doc_id", "text_hash", "size", "digest", "shared", "typicality"]
    )


def _pack_counts(
    sender: pa.Scalar, receivers: np.ndarray, keys: np.ndarray, counts: np.ndarray
) -> pa.Table:
    """Serialise counts into one row of binary columns per receiver.

    Each receiver's entries must be contiguous and sorted by key. A row stores the range id of every entry, or a single
    range id if all its entries share it.
    """
    starts = np.flatnonzero(np.diff(receivers, prepend=-1))
    ends = np.append(starts, len(keys))[1:]

    def pack_slices(values: np.ndarray, stops: np.ndarray) -> pa.Array:
        values = values.astype(_PACKED_DTYPE)
        spans = zip(starts.tolist(), stops.tolist(), strict=True)
        return pa.array(
            [values[start:stop].tobytes() for start, stop in spans], pa.binary()
        )

    range_ids = keys >> 32
    return pa.table(
        {
            "sender": pa.repeat(sender, len(starts)),
            "receiver": receivers[starts].astype(np.int32),
            "ranges": pack_slices(
                range_ids,
                np.where(range_ids[starts] == range_ids[ends - 1], starts + 1, ends),
            ),
            "lows": pack_slices(keys, ends),
            "counts": pack_slices(np.minimum(counts, _MAX_COUNT), ends),
        }
    )


def _unpack_counts(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Deserialise packed counts into the sender, key and count of every entry."""
    columns = [table[name] for name in ("ranges", "lows", "counts")]
    range_ids, low_bits, counts = (
        np.frombuffer(b"".join(column.to_pylist()), _PACKED_DTYPE) for column in columns
    )
    n_range_ids, n_entries = (
        pc.binary_length(column).to_numpy() // _PACKED_DTYPE.itemsize
        for column in columns[:2]
    )
    range_ids = np.repeat(
        range_ids.astype(np.int64), np.repeat(n_entries // n_range_ids, n_range_ids)
    )
    return (
        np.repeat(table["sender"].to_numpy(), n_entries),
        range_ids << 32 | low_bits,
        counts,
    )
