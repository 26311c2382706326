"""Best-fit packing of documents into training sequences, separating duplicates and documents from the same source.

Pieces are hash-partitioned into pools of bounded size, so a dominant source or cluster is spread across all pools.
Identical rows would hash to the same pool, so they are first counted and split into numbered bundles. Each pool is
packed longest piece first. Its open bins are sorted by remaining capacity and track their sources and clusters in
bitmasks; the search starts at the first bin with enough space and continues until it finds one without a conflict.
"""

import math
from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from consensa.llm.frames import ModelBroadcast, checkpoint_and_clean_shuffles
from consensa.llm.words import WHITESPACE_TABLE, apply_text_udf, hash_words

_PIECE_SCHEMA = (
    "doc_id long, source string, cluster long, piece long, start long, n_tokens long"
)
_BUNDLES_PER_POOL = 8


def count_word_tokens(text: Column | str = "text") -> Column:
    """Estimate the token count without a tokenizer: whitespace-separated words, plus one end-of-document token."""
    return apply_text_udf(
        lambda texts: pa.array(np.diff(hash_words(texts, WHITESPACE_TABLE).bounds) + 1),
        "long",
        text,
    )


def count_model_tokens(
    spark: SparkSession, tokenizer_file: str, text: Column | str = "text"
) -> Column:
    """Count tokens using a ``tokenizers`` JSON file, without truncation or padding, plus one end-of-document token."""
    tokenizer = Tokenizer.from_str(
        spark.read.text(tokenizer_file, wholetext=True).first().value
    )
    tokenizer.no_truncation()
    tokenizer.no_padding()
    tokenizer_bc = ModelBroadcast(spark, tokenizer)

    def count_tokens(texts: list[bytes]) -> pa.Array:
        encodings = (
            tokenizer_bc.value.encode(
                raw.decode(errors="replace"), add_special_tokens=False
            )
            for raw in texts
        )
        return pa.array([len(tokens) + 1 for tokens in encodings], pa.int64())

    return apply_text_udf(count_tokens, "long", text)


def pack_documents(
    documents: DataFrame,
    capacity: int,
    *,
    length: Column | None = None,
    source: Column | None = None,
    cluster: Column | None = None,
    pool_pieces: int = 2048,
) -> DataFrame:
    """Pack documents into bins of ``capacity`` tokens, with no source or duplicate cluster repeated within a bin.

    ``length`` defaults to ``count_word_tokens``, ``source`` to the column of that name and ``cluster`` to the text,
    which separates exact duplicates; pass the ``component_id`` of a similarity join to separate near-duplicates too. A
    null source or cluster never conflicts. Only documents longer than a bin are split, into full pieces and a remainder.

    Returns one row per piece: ``doc_id``, ``source``, the hashed ``cluster``, the zero-based ``piece``, its ``start``
    in the document, ``n_tokens``, ``bin_id`` and ``bin_offset``. Bin ids are unique but not consecutive. A null or
    empty text, or a length that is null or below 1, takes one token. Every row is packed, even with a null or duplicate
    id. Ties between pieces are broken by id, and ties between bins by creation order. Empty input returns no rows.
    """
    if capacity < 1:
        raise ValueError("a bin must hold at least one token")
    cluster = F.col("text") if cluster is None else cluster
    lengths_df = documents.select(
        F.col("doc_id").cast("long"),
        (F.col("source") if source is None else source).cast("string").alias("source"),
        F.when(cluster.isNotNull(), F.xxhash64(cluster)).alias("cluster"),
        F.greatest(count_word_tokens() if length is None else length, F.lit(1))
        .cast("long")
        .alias("length"),
    )
    starts = F.posexplode(
        F.sequence(F.lit(0), F.col("length") - 1, F.lit(capacity))
    ).alias("piece", "start")
    n_tokens = F.least(F.col("length") - F.col("start"), F.lit(capacity))
    bundles_df = _bundle_duplicates(
        lengths_df, max(pool_pieces // _BUNDLES_PER_POOL, 1)
    )
    split_df = bundles_df.select("*", starts).withColumns(
        {"piece": F.col("piece").cast("long"), "n_tokens": n_tokens}
    )
    pieces_df = checkpoint_and_clean_shuffles(
        split_df.withColumn("lot", F.xxhash64(*split_df.columns)).drop(
            "length", "first_copy"
        ),
        "pieces",
    )
    n_pools = math.ceil(
        (pieces_df.agg(F.sum("n_copies")).first()[0] or 1) / pool_pieces
    )
    pools = (
        pieces_df.withColumn("pool", F.pmod("lot", F.lit(n_pools)))
        .drop("lot")
        .groupBy("pool")
    )
    return pools.applyInArrow(
        lambda pool: _pack_pool(pool, capacity),
        f"{_PIECE_SCHEMA}, bin_id long, bin_offset long",
    )


def pack_best_fit(
    sizes: Sequence[int], sources: Sequence, clusters: Sequence, capacity: int
) -> list[tuple[int, int]]:
    """Assign each piece in order to the tightest bin without a conflict, and return the (bin, offset) pairs."""
    # Each open bin is (free space, bin index, source bitmask, cluster bitmask).
    open_bins: list[tuple[int, int, int, int]] = []
    n_bins, placements = 0, []
    for size, source, cluster in zip(
        sizes, _conflict_bitmasks(sources), _conflict_bitmasks(clusters), strict=True
    ):
        for i in range(bisect_left(open_bins, (size,)), len(open_bins)):
            free_space, bin_index, source_mask, cluster_mask = open_bins[i]
            if not (source_mask & source or cluster_mask & cluster):
                del open_bins[i]
                break
        else:
            free_space = capacity
            bin_index = n_bins
            source_mask = 0
            cluster_mask = 0
            n_bins += 1
        placements.append((bin_index, capacity - free_space))
        if free_space > size:
            insort(
                open_bins,
                (
                    free_space - size,
                    bin_index,
                    source_mask | source,
                    cluster_mask | cluster,
                ),
            )
    return placements


def _bundle_duplicates(df: DataFrame, max_copies: int) -> DataFrame:
    """Group identical rows into bundles of ``n_copies`` (at most ``max_copies``), distinguished by ``first_copy``."""
    counts_df = df.groupBy(*df.columns).count()
    bundles_df = counts_df.withColumn(
        "first_copy",
        F.explode(F.sequence(F.lit(0), F.col("count") - 1, F.lit(max_copies))),
    )
    return bundles_df.withColumn(
        "n_copies", F.least(F.col("count") - F.col("first_copy"), F.lit(max_copies))
    ).drop("count")


def _pack_pool(bundles: pa.Table, capacity: int) -> pa.Table:
    pool = bundles.drop_columns("n_copies").take(
        np.repeat(np.arange(len(bundles)), bundles["n_copies"].to_numpy())
    )
    tie_breakers = [
        (column, "ascending") for column in ("doc_id", "piece", "cluster", "source")
    ]
    pool = pool.sort_by([("n_tokens", "descending"), *tie_breakers])
    placements = pack_best_fit(
        *(pool[column].to_pylist() for column in ("n_tokens", "source", "cluster")),
        capacity,
    )
    bin_indices, offsets = np.array(placements, np.int64).T
    bin_ids = pool["pool"].to_numpy() << 32 | bin_indices
    return (
        pool.drop_columns("pool")
        .append_column("bin_id", [bin_ids])
        .append_column("bin_offset", [offsets])
    )


def _conflict_bitmasks(values: Sequence) -> list[int]:
    """Assign a distinct bit to each repeated value. Unique and null values cannot conflict, so they map to 0."""
    repeated = [
        value
        for value, count in Counter(values).items()
        if count > 1 and value is not None
    ]
    bits = {value: 1 << i for i, value in enumerate(repeated)}
    return [bits.get(value, 0) for value in values]
