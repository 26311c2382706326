"""Exact top-k inner product search with term-at-a-time scoring.

Both inputs are deduplicated to one vector per id, then hash-partitioned by id: the corpus into segments and the
queries into blocks. A task holds one tile (a block-segment pair) with a bounded number of rows and entries, and nothing
is broadcast. Each tile builds an inverted index of its segment; each query then accumulates its terms' postings into a
dense score array and selects the top k with a partial sort. Spark merges the per-tile results. Every block is paired
with every segment, so larger tiles mean a smaller shuffle.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from consensa.llm.frames import checkpoint_and_clean_shuffles, get_shuffle_partitions
from consensa.llm.ragged import offsets_to_row_indices, sparse_from_arrow

# Smaller segments increase parallelism, but below this size per-call overhead outweighs the cost of scoring postings.
_MIN_SEGMENT_ROWS = 4096


def quantise_vectors(vectors: DataFrame, scale: int = 256) -> DataFrame:
    """Quantise dense ``embedding`` vectors to sparse integer form.

    Component ``x`` at index ``i`` becomes term ``i`` with weight floor(scale * x). Vectors that are null or contain a
    null or non-finite component are dropped. Vectors may differ in length.
    """
    embedding = F.col("embedding").cast("array<double>")
    finite_vectors = vectors.filter(F.forall(embedding, lambda x: F.abs(x) < math.inf))
    entries = F.transform(
        embedding,
        lambda x, i: F.struct(i.alias("term"), F.floor(x * scale).alias("weight")),
    )
    sparse_vectors = finite_vectors.select(
        "vec_id", F.filter(entries, lambda entry: entry["weight"] != 0).alias("entries")
    )
    return sparse_vectors.select(
        "vec_id",
        F.col("entries.term").alias("terms"),
        F.col("entries.weight").alias("weights"),
    )


def search_top_k(
    queries: DataFrame,
    corpus: DataFrame,
    k: int,
    tile_rows: int = 1 << 16,
    tile_entries: int = 1 << 21,
) -> DataFrame:
    """Return each query's top ``k`` rows by inner product: ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.

    Both inputs need ``vec_id`` and equal-length integer arrays ``terms`` and ``weights``; scores must fit in 64 bits.
    Every corpus row except those with the query's own id is a candidate, even with a zero or negative score, and ties
    are broken by the smaller id. Rows with a null id, array or element are dropped, and an empty vector scores 0. Rows
    are deduplicated by id, keeping the smallest vector. Empty input returns an empty DataFrame.

    ``tile_rows`` and ``tile_entries`` are approximate limits on the number of vectors and terms on each side of a
    tile. They do not affect the result.
    """
    queries = _prepare_vectors(queries)
    corpus = _prepare_vectors(corpus)
    n_blocks, n_segments = plan_tiles(queries, corpus, tile_rows, tile_entries)
    tiled_queries = queries.select(
        "*",
        _hash_partition_id(n_blocks).alias("block"),
        _explode_partition_ids(n_segments).alias("segment"),
    )
    tiled_corpus = corpus.select(
        "*",
        _explode_partition_ids(n_blocks).alias("block"),
        _hash_partition_id(n_segments).alias("segment"),
    )
    tiles = tiled_queries.groupBy("block", "segment").cogroup(
        tiled_corpus.groupBy("block", "segment")
    )
    hits = tiles.applyInArrow(
        lambda block, segment: _search_tile(block, segment, k),
        "query_id long, vec_id long, score long",
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return hits.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )


def plan_tiles(
    queries: DataFrame, corpus: DataFrame, tile_rows: int, tile_entries: int
) -> tuple[int, int]:
    """Return the fewest query blocks and corpus segments that satisfy the size limits and give every task a tile."""

    def choose_partition_count(vectors: DataFrame, target: float) -> int:
        n_rows, n_entries = vectors.agg(
            F.count("*"), F.coalesce(F.sum(F.size("terms")), F.lit(0))
        ).first()
        min_partitions = max(n_rows / tile_rows, n_entries / tile_entries, 1)
        return math.ceil(max(min_partitions, min(target, n_rows / _MIN_SEGMENT_ROWS)))

    n_blocks = choose_partition_count(queries, target=1)
    return n_blocks, choose_partition_count(
        corpus, target=2 * get_shuffle_partitions(corpus) / n_blocks
    )


def _prepare_vectors(vectors: DataFrame) -> DataFrame:
    column_types = {"vec_id": "long", "terms": "array<long>", "weights": "array<long>"}
    typed = vectors.select(
        *[
            F.col(name).cast(sql_type).alias(name)
            for name, sql_type in column_types.items()
        ]
    )
    non_null = typed.dropna().filter(~F.exists(F.concat("terms", "weights"), F.isnull))
    deduplicated = non_null.groupBy("vec_id").agg(
        F.min(F.struct("terms", "weights")).alias("vector")
    )
    return checkpoint_and_clean_shuffles(
        deduplicated.select("vec_id", "vector.*"), "vectors"
    )


def _hash_partition_id(n_partitions: int) -> Column:
    return F.pmod(F.xxhash64("vec_id"), F.lit(n_partitions)).cast("int")


def _explode_partition_ids(n_partitions: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(n_partitions - 1)))


def _search_tile(block: pa.Table, segment: pa.Table, k: int) -> pa.Table:
    segment = segment.sort_by("vec_id")
    vec_ids = segment["vec_id"].to_numpy()
    postings = _build_inverted_index(segment)
    queries = sparse_from_arrow(block)
    hits = [np.empty((3, 0), np.int64)]
    for query_id, start, end in zip(
        block["vec_id"].to_pylist(), queries.bounds, queries.bounds[1:]
    ):
        scores = np.zeros(len(vec_ids), np.int64)
        for term, weight in zip(
            queries.terms[start:end].tolist(), queries.weights[start:end].tolist()
        ):
            if term in postings:
                row_indices, weights = postings[term]
                np.add.at(scores, row_indices, weight * weights)
        top_indices = _top_k_indices(scores, k + 1)
        top_indices = top_indices[vec_ids[top_indices] != query_id][:k]
        hits.append(
            np.stack(
                [
                    np.full(len(top_indices), query_id),
                    vec_ids[top_indices],
                    scores[top_indices],
                ]
            )
        )
    return pa.table(list(np.hstack(hits)), ["query_id", "vec_id", "score"])


def _build_inverted_index(
    segment: pa.Table,
) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """Map each term to its postings: the indices of the rows that contain it, and their weights."""
    vectors = sparse_from_arrow(segment)
    order = np.argsort(vectors.terms, kind="stable")
    terms, starts = np.unique(vectors.terms[order], return_index=True)
    row_indices, weights = (
        np.split(values[order], starts[1:])
        for values in (offsets_to_row_indices(vectors.bounds), vectors.weights)
    )
    return dict(zip(terms.tolist(), zip(row_indices, weights)))


def _top_k_indices(scores: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of the ``k`` highest scores, best first, without a full sort. Ties go to the lower index."""
    indices = np.arange(len(scores))
    if len(scores) > k:
        kth_score = np.partition(scores, -k)[-k]
        indices = np.concatenate(
            [indices[scores > kth_score], indices[scores == kth_score]]
        )[:k]
    return indices[np.argsort(-scores[indices], kind="stable")]
