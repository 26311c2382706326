"""Exact Jaccard similarity join on word shingles, using grouped prefix filtering (Bouros, Ge and Mamoulis, VLDB 2012).

With shingles ordered rarest first, two similar sets must share a shingle in their prefixes. Identical sets are
deduplicated, sets with the same prefix and size are grouped, and group pairs are pruned by size and positional filters.
Only the remaining pairs are expanded into their members and verified. Shingles unique to one document cannot match, so
they count towards the prefix length but are not part of the group key.

The number of edges in a near-duplicate cluster is quadratic in its size, and clustering does not need them all. Each
group is therefore first compared with one anchor per prefix shingle, which connects a cluster in linear time. The full
join then runs on all pairs that are still in different components, so no edge that could merge two clusters is missed.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from consensa.llm.frames import checkpoint_and_clean_shuffles, document_key
from consensa.llm.shingles import build_ordered_shingle_sets
from consensa.operators.identity import connected_components
from consensa.operators.joins import salted_join

# Split each shingle's posting list into slices of about this size to spread its comparisons across tasks.
_SLICE_POSTINGS = 256
# Repeat the anchor pass while the full join would average more than this many comparisons per posting.
_AFFORDABLE_RIVALS = 512
_MAX_ANCHOR_PASSES = 4
_LINKS_PER_TASK = 1_000_000


@dataclass(frozen=True)
class SimilarityConfig:
    """Two texts match if their sets of ``width``-word shingles have a Jaccard similarity of at least ``percent``.

    Text is split on ASCII whitespace with A-Z lower-cased, and shingles are compared by 64-bit hash. A text with fewer
    than ``width`` words is a single shingle. A null text, or one without words, never matches.
    """

    width: int = 5
    percent: int = 80

    def __post_init__(self):
        if self.width < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "shingles need at least one word, and the similarity must lie above 0 and up to 100"
            )

    def reached_by(self, overlap: Column, size: Column, other_size: Column) -> Column:
        """Return whether two sets with ``overlap`` shingles in common meet the similarity threshold."""
        return 100 * overlap.cast("long") >= self.percent * (
            size + other_size - overlap
        )


def cluster_near_duplicates(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Cluster near-duplicates, returning ``key``, ``doc_id``, ``n_shingles``, ``component_id`` and ``is_first`` per row.

    ``component_id`` is the smallest id in the row's connected component, and ``is_first`` marks the cluster's first
    row. Every row is matched on its own text, even with a null or duplicate id. Null ids sort last, so a cluster's id
    is null only if all its ids are. Texts that share an id are ordered by hash, so only exact duplicate rows can tie
    for first. Empty input returns an empty DataFrame.
    """
    profiles, sets = _deduplicate_sets(documents, similarity)
    for pass_index in range(_MAX_ANCHOR_PASSES):
        sets = checkpoint_and_clean_shuffles(
            _merge_components(sets, _find_anchor_edges(sets, pass_index, similarity)),
            "sets",
        )
        cross_component_shingles = checkpoint_and_clean_shuffles(
            _count_prefix_shingles(sets).filter(F.col("n_outside") > 0), "contested"
        )
        avg_comparisons = cross_component_shingles.agg(
            F.sum(F.col("n_outside") * F.col("n_sets").cast("double")) / F.sum("n_sets")
        )
        if (avg_comparisons.first()[0] or 0) <= _AFFORDABLE_RIVALS:
            break
    sets = _merge_components(
        sets, _find_cross_component_edges(sets, cross_component_shingles, similarity)
    )

    labels = checkpoint_and_clean_shuffles(
        sets.select("digest", "component", "first"), "labels"
    )
    representatives = labels.groupBy("component").agg(
        F.min("first")["key"].alias("first_key")
    )
    clusters_by_digest = salted_join(
        labels.drop("first"), representatives, "component", "inner"
    )
    first_key = F.coalesce("first_key", "key")
    return salted_join(
        profiles.select("key", "size", "digest"), clusters_by_digest, "digest"
    ).select(
        "key",
        "key.doc_id",
        F.col("size").alias("n_shingles"),
        first_key["doc_id"].alias("component_id"),
        (first_key == F.col("key")).alias("is_first"),
    )


def remove_near_duplicates(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep exactly one copy of the first row of each ``cluster_near_duplicates`` cluster, with all its columns."""
    representatives = checkpoint_and_clean_shuffles(
        cluster_near_duplicates(documents, similarity)
        .filter("is_first")
        .groupBy("key")
        .count(),
        "firsts",
    )
    keyed = documents.select(
        document_key(documents).alias("key"), F.struct("*").alias("row")
    )
    unique_rows = keyed.join(
        representatives.filter(F.col("count") == 1), "key", "left_semi"
    )
    # Only duplicate rows are aggregated with their text. Checkpoint their keys separately so Spark sees how few there are.
    duplicate_rows = keyed.join(
        checkpoint_and_clean_shuffles(
            representatives.filter(F.col("count") > 1), "repeats"
        ),
        "key",
        "left_semi",
    )
    tie_breaker = F.to_json(F.col("row").withField("text", F.lit("")))
    return unique_rows.union(
        duplicate_rows.groupBy("key").agg(F.min_by("row", tie_breaker))
    ).select("row.*")


def find_similar_pairs(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> tuple[DataFrame, DataFrame]:
    """Return all matching pairs of distinct shingle sets, and each row's set membership.

    Use this when the pairs themselves are needed rather than just the clusters. A set is identified by the id of its
    first row. Pairs have ``left_id``, a ``right_id`` that sorts after it, and their ``jaccard`` similarity. The
    membership has each row's ``doc_id``, its set's ``representative`` and ``n_links``, the number of other rows it
    matches.
    """
    profiles, sets = _deduplicate_sets(documents, similarity)
    sets = sets.withColumn("component", F.lit(0).cast("long"))
    postings = checkpoint_and_clean_shuffles(
        salted_join(
            _build_postings(sets), _count_prefix_shingles(sets), "shingle", "inner"
        ),
        "postings",
    )
    candidate_pairs = _find_candidate_pairs(
        postings, postings, F.col("a.group") <= F.col("b.group"), similarity
    )
    verified_pairs = _verified(
        candidate_pairs, _key_by_group(sets), _key_by_group(sets), similarity
    )
    unique_pairs = verified_pairs.filter(
        (F.col("left") != F.col("right")) | (F.col("a.set_id") < F.col("b.set_id"))
    )
    endpoints = F.sort_array(
        F.array(
            *[
                F.struct(f"{side}.first", f"{side}.digest", f"{side}.n_rows")
                for side in "ab"
            ]
        )
    )
    jaccard = F.col("overlap") / (F.col("a.size") + F.col("b.size") - F.col("overlap"))
    edges = checkpoint_and_clean_shuffles(
        unique_pairs.select(
            endpoints[0].alias("a"), endpoints[1].alias("b"), jaccard.alias("jaccard")
        ),
        "links",
    )

    neighbour_counts = edges.select("a.digest", "b.n_rows").union(
        edges.select("b.digest", "a.n_rows")
    )
    row_counts = sets.select("digest", "n_rows", "first").unionByName(
        neighbour_counts, allowMissingColumns=True
    )
    degrees = row_counts.groupBy("digest").agg(
        F.min("first").alias("first"), (F.sum("n_rows") - 1).alias("n_links")
    )
    membership = salted_join(
        profiles.select("key", "digest"), degrees, "digest"
    ).select(
        "key.doc_id",
        F.coalesce("first.key", "key")["doc_id"].alias("representative"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
    )
    id_pairs = edges.select("a.first.key.doc_id", "b.first.key.doc_id", "jaccard")
    return id_pairs.toDF("left_id", "right_id", "jaccard"), membership


def _deduplicate_sets(
    documents: DataFrame, similarity: SimilarityConfig
) -> tuple[DataFrame, DataFrame]:
    """Return per-row shingle profiles and the distinct candidate sets, each with a ``prefix`` and its own ``component``."""
    profiles = checkpoint_and_clean_shuffles(
        build_ordered_shingle_sets(documents, similarity.width, similarity.percent),
        "shingle-sets",
    )
    sets = (
        profiles.filter(F.col("digest").isNotNull())
        .groupBy("digest")
        .agg(
            *[
                F.first(column).alias(column)
                for column in ("size", "shared", "typicality")
            ],
            F.min(
                F.struct(F.col("key.doc_id").isNull().alias("nameless"), "key")
            ).alias("first"),
            F.count("*").alias("n_rows"),
        )
    )
    min_overlap = F.expr(f"({similarity.percent} * size + 99) div 100")
    prefix = F.slice("shared", 1, (F.size("shared") - min_overlap + 1).cast("int"))
    # The ids are non-deterministic, so read them only from the checkpoint, where a task retry cannot change them.
    sets = checkpoint_and_clean_shuffles(
        sets.withColumns({"prefix": prefix, "set_id": F.monotonically_increasing_id()}),
        "sets",
    )
    return profiles, sets.withColumn("component", F.col("set_id"))


def _group_key() -> Column:
    """Hash a set's component, size and prefix into a group key. Groups whose keys collide are verified together."""
    return F.xxhash64("component", "size", "prefix").alias("group")


def _key_by_group(sets: DataFrame) -> DataFrame:
    return sets.select(_group_key(), F.struct("*").dropFields("prefix"))


def _build_postings(
    sets: DataFrame, priority: Column | str = "typicality"
) -> DataFrame:
    """Return one row per group and prefix ``shingle``; ``rest`` is the number of shingles from that position on."""
    groups = sets.groupBy("component", "size", "prefix").agg(
        F.count("*").alias("n_members"),
        F.max(F.size("shared")).alias("n_shared"),
        F.max_by("set_id", priority).alias("leader"),
        F.max(priority).alias("priority"),
    )
    postings = groups.select("*", _group_key()).select(
        "*", F.posexplode("prefix").alias("place", "shingle")
    )
    return postings.withColumn("rest", F.col("n_shared") - F.col("place")).drop(
        "prefix", "place", "n_shared"
    )


def _count_prefix_shingles(sets: DataFrame) -> DataFrame:
    """Return each prefix shingle's slice count, set count, largest (``main``) component and count of sets outside it."""
    by_component = _build_postings(sets).groupBy("shingle", "component")
    component_counts = by_component.agg(
        F.count("*").alias("n_groups"), F.sum("n_members").alias("n_sets")
    )
    return component_counts.groupBy("shingle").agg(
        F.ceil(F.sum("n_groups") / _SLICE_POSTINGS).alias("n_slices"),
        F.max_by("component", "n_sets").alias("main"),
        F.sum("n_sets").alias("n_sets"),
        (F.sum("n_sets") - F.max("n_sets")).alias("n_outside"),
    )


def _find_anchor_edges(
    sets: DataFrame, pass_index: int, similarity: SimilarityConfig
) -> DataFrame:
    """Verify each set against its group's leader and the anchor of each of its prefix shingles.

    The first pass picks leaders and anchors by highest typicality; later passes pick them pseudo-randomly.
    """
    postings = _build_postings(
        sets, F.xxhash64("digest", F.lit(pass_index)) if pass_index else "typicality"
    )
    anchors = postings.groupBy("shingle").agg(
        F.max_by("leader", "priority").alias("anchor")
    )
    with_anchors = salted_join(postings, anchors, "shingle", "inner")
    candidate_pairs = with_anchors.select(
        F.col("group").alias("left"),
        F.explode(F.array("anchor", "leader")).alias("right"),
    )
    sets_by_id = sets.select("set_id", F.struct("*").dropFields("prefix"))
    return _verified(
        candidate_pairs.distinct(), _key_by_group(sets), sets_by_id, similarity
    )


def _find_cross_component_edges(
    sets: DataFrame, cross_component_shingles: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Run the full join across components.

    A shingle's main component is excluded from the probe side, so its groups are never paired with each other.
    """
    postings = checkpoint_and_clean_shuffles(
        salted_join(
            _build_postings(sets), cross_component_shingles, "shingle", "inner"
        ),
        "postings",
    )
    pair_filter = (F.col("b.component") == F.col("b.main")) | (
        F.col("a.component") < F.col("b.component")
    )
    candidate_pairs = _find_candidate_pairs(
        postings.filter(F.col("component") != F.col("main")),
        postings,
        pair_filter,
        similarity,
    )
    return _verified(
        candidate_pairs, _key_by_group(sets), _key_by_group(sets), similarity
    )


def _find_candidate_pairs(
    probes: DataFrame, postings: DataFrame, wanted: Column, similarity: SimilarityConfig
) -> DataFrame:
    """Return the ``left``/``right`` group pairs that share a prefix shingle and pass ``wanted`` and the positional filter."""
    probes = probes.withColumn(
        "slice", F.explode(F.sequence(F.lit(0), F.col("n_slices") - 1))
    )
    sliced_postings = postings.withColumn("slice", F.pmod("group", "n_slices"))
    positional_filter = similarity.reached_by(
        F.least("a.rest", "b.rest"), F.col("a.size"), F.col("b.size")
    )
    pairs = (
        probes.alias("a")
        .join(sliced_postings.alias("b"), ["shingle", "slice"])
        .filter(wanted & positional_filter)
    )
    return pairs.select(
        F.col("a.group").alias("left"), F.col("b.group").alias("right")
    ).distinct()


def _verified(
    pairs: DataFrame, lefts: DataFrame, rights: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Join candidate ``pairs`` to their sets ``a`` and ``b``, and keep those that meet the similarity threshold."""
    expanded = pairs.join(lefts.toDF("left", "a"), "left").join(
        rights.toDF("right", "b"), "right"
    )
    non_self_pairs = expanded.filter(F.col("a.set_id") != F.col("b.set_id"))
    with_overlap = non_self_pairs.withColumn(
        "overlap", F.size(F.array_intersect("a.shared", "b.shared"))
    )
    return with_overlap.filter(
        similarity.reached_by(F.col("overlap"), F.col("a.size"), F.col("b.size"))
    )


def _merge_components(sets: DataFrame, verified_pairs: DataFrame) -> DataFrame:
    """Relabel ``sets``, merging the components that ``verified_pairs`` connect."""
    component_pairs = verified_pairs.select(
        F.col("a.component").alias("node"), F.col("b.component").alias("parent")
    )
    edges = checkpoint_and_clean_shuffles(component_pairs, "links")
    n_edges = edges.count()
    if not n_edges:
        return sets
    star_edges = edges.repartition(math.ceil(n_edges / _LINKS_PER_TASK)).mapInArrow(
        _contract_to_stars, edges.schema
    )
    roots = connected_components(star_edges).withColumnRenamed("node", "component")
    with_roots = salted_join(sets, roots, "component")
    return with_roots.withColumn("component", F.coalesce("parent", "component")).drop(
        "parent"
    )


def _contract_to_stars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace a partition's edges with star graphs of the same connectivity, which saves most Spark iterations."""
    edge_arrays = [
        np.stack([column.to_numpy() for column in batch.columns]) for batch in batches
    ]
    if edge_arrays:
        nodes, (left, right) = np.unique(np.hstack(edge_arrays), return_inverse=True)
        roots = np.arange(len(nodes))
        while (roots[left] != roots[right]).any():
            np.minimum.at(
                roots,
                np.maximum(roots[left], roots[right]),
                np.minimum(roots[left], roots[right]),
            )
            while (roots[roots] != roots).any():
                roots = roots[roots]
        yield pa.record_batch([nodes, nodes[roots]], ["node", "parent"])
