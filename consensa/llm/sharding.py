"""Co-locate linked documents in even shards using balanced label propagation (Ugander and Backstrom, WSDM 2013).

Linked documents start evenly distributed. In each pass they propose a move to the shard that holds most of their
neighbours, and each shard accepts moves, highest gain first, up to its capacity. Unlinked documents cannot affect the
edge cut, so they are assigned last to balance the shards. Only DataFrame operations are used, and only one number per
shard is collected to the driver.
"""

import math
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from consensa.llm.frames import checkpoint_and_clean_shuffles, get_shuffle_partitions
from consensa.operators.joins import find_skewed_keys, salted_join


def build_group_edges(df: DataFrame, group_col: str) -> DataFrame:
    """Build an edge from each ``doc_id`` to the smallest id in its group, as ``neighbour``. Null groups are ignored."""
    members = df.select("doc_id", F.col(group_col).alias("group")).dropna()
    id_ranges = members.groupBy("group").agg(
        F.min("doc_id").alias("neighbour"), F.max("doc_id").alias("last")
    )
    hubs = id_ranges.filter(F.col("neighbour") != F.col("last"))
    return salted_join(members, hubs, "group", "inner").select("doc_id", "neighbour")


def assign_balanced_shards(
    df: DataFrame,
    edges: DataFrame,
    n_shards: int,
    slack: float = 0.01,
    max_passes: int = 10,
) -> DataFrame:
    """Add a 0-based ``shard`` and a 0-based ``slot`` (position within the shard) to ``df`` (``doc_id``, ``size``).

    ``edges`` (``doc_id``, ``neighbour``) are undirected; duplicates, self-loops, nulls and unknown ids are ignored.
    Shard capacity is an even share of the total size plus ``slack``. No move exceeds it, so a group too large for one
    shard is split. A shard can be over capacity by at most the size of one document. On a tie, a document stays in its
    current shard or else goes to the lower-numbered one.

    Other columns are passed through, so drop the text first; existing ``shard`` and ``slot`` columns are overwritten.
    Every row gets a slot: a null or negative size counts as 0, a null id has no edges, and rows that share a linked id
    move together. The result does not depend on input order or partitioning. Empty input returns an empty DataFrame.
    """
    if n_shards < 1:
        raise ValueError("there must be at least one shard")
    size = F.greatest(F.col("size").cast("long"), F.lit(0)).alias("size")
    items = df.drop("shard", "slot").select("doc_id", size, F.struct("*").alias("row"))
    total_size, mean_size = items.agg(
        F.coalesce(F.sum("size"), F.lit(0)), F.coalesce(F.avg("size"), F.lit(0))
    ).first()
    capacity = math.ceil(total_size / n_shards * (1 + slack))
    assignments = _propagate_labels(
        items, edges, n_shards, capacity, max_passes
    ).select("doc_id", "shard")

    items = checkpoint_and_clean_shuffles(
        items.join(assignments, "doc_id", "left"), "shard-items"
    )
    assigned = items.filter(F.col("shard").isNotNull())
    unassigned = items.filter(F.col("shard").isNull())
    # Water-filling can leave a shard off by one document, so assign small documents last to correct the imbalance.
    for batch in (
        unassigned.filter(F.col("size") > mean_size),
        unassigned.filter(F.col("size") <= mean_size),
    ):
        assigned = assigned.unionByName(
            _assign_by_water_filling(batch, _compute_shard_loads(assigned, n_shards))
        )
    numbered = _with_prefix_sum(assigned, F.lit(1), within=["shard"])
    return numbered.select("row.*", "shard", F.col("before").alias("slot"))


def write_shards(documents: DataFrame, shards: DataFrame, output_path: str) -> None:
    """Write ``documents`` as Parquet to a new directory, partitioned by shard and sorted by slot.

    Multiple tasks can write to one shard. Rows with a duplicate or null id all get that id's first (shard, slot).
    """
    positions = shards.groupBy(F.struct("doc_id").alias("key")).agg(
        F.min(F.struct("shard", "slot")).alias("place")
    )
    keyed = documents.drop("shard", "slot").select(
        F.struct("doc_id").alias("key"), F.struct("*").alias("row")
    )
    sharded = (
        keyed.join(positions, "key", "left")
        .select("row.*", "place.*")
        .repartitionByRange("shard", "slot")
    )
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        output_path
    )


def find_cut_edges(shards: DataFrame, edges: DataFrame) -> DataFrame:
    """Return the ``edges`` whose endpoints are in different shards."""
    assignments = shards.select("doc_id", "shard").distinct()
    with_source_shard = salted_join(
        edges.select("doc_id", "neighbour"), assignments, "doc_id", "inner"
    )
    with_both_shards = salted_join(
        with_source_shard, assignments.toDF("neighbour", "other"), "neighbour", "inner"
    )
    return with_both_shards.filter(F.col("shard") != F.col("other")).select(
        "doc_id", "neighbour"
    )


def _propagate_labels(
    items: DataFrame,
    raw_edges: DataFrame,
    n_shards: int,
    capacity: int,
    max_passes: int,
) -> DataFrame:
    """Run label propagation and return the ``shard`` of every linked ``doc_id``."""
    reversed_edge = F.struct(
        F.col("neighbour").alias("doc_id"), F.col("doc_id").alias("neighbour")
    )
    both_directions = F.inline(F.array(F.struct("doc_id", "neighbour"), reversed_edge))
    edges = checkpoint_and_clean_shuffles(
        raw_edges.filter(F.col("doc_id") != F.col("neighbour"))
        .select(both_directions)
        .distinct(),
        "edges",
    )
    skewed_keys = find_skewed_keys(edges, "neighbour")["neighbour"]
    # Neighbours that move in the same pass may just swap shards. Local maxima by id form an independent set, as do
    # local minima, so these two sets move in alternate passes. Other nodes get a pseudo-random side in each pass.
    side = F.when(F.max("neighbour") < F.col("doc_id"), 0).when(
        F.min("neighbour") > F.col("doc_id"), 1
    )
    sizes = items.groupBy("doc_id").agg(F.sum("size").alias("size"))
    linked_nodes = checkpoint_and_clean_shuffles(
        edges.groupBy("doc_id").agg(side.alias("side")).join(sizes, "doc_id"), "linked"
    )
    nodes = _assign_by_water_filling(linked_nodes, [0] * n_shards)
    for pass_index in range(max_passes):
        free_capacity = F.lit(
            [capacity - load for load in _compute_shard_loads(nodes, n_shards)]
        )
        proposals = checkpoint_and_clean_shuffles(
            _propose_moves(nodes, edges, skewed_keys, free_capacity), "wishes"
        )
        if proposals.filter(F.col("gain") > 0).isEmpty():
            break
        is_active = (
            F.coalesce(
                "side", F.pmod(F.xxhash64("doc_id", F.lit(pass_index)), F.lit(2))
            )
            == pass_index % 2
        )
        nodes = checkpoint_and_clean_shuffles(
            _apply_moves(proposals, is_active & (F.col("gain") > 0), free_capacity),
            "shard-labels",
        )
    return nodes


def _propose_moves(
    nodes: DataFrame, edges: DataFrame, skewed_keys: Sequence, free_capacity: Column
) -> DataFrame:
    """Add each node's ``target`` (the other shard with room and most of its neighbours) and the ``gain`` of moving."""
    labels = nodes.select(
        F.col("doc_id").alias("neighbour"), F.col("shard").alias("target")
    )
    neighbour_counts = (
        salted_join(edges, labels, "neighbour", "inner", skewed_keys)
        .groupBy("doc_id", "target")
        .count()
    )
    is_current_shard = F.col("target") == F.col("shard")
    candidate = F.when(
        ~is_current_shard & (F.col("size") <= F.get(free_capacity, "target")),
        F.struct("count", -F.col("target"), "target"),
    )
    scored = (
        nodes.join(neighbour_counts, "doc_id", "left")
        .groupBy(*nodes.columns)
        .agg(
            F.max(candidate).alias("best"),
            F.sum(F.when(is_current_shard, F.col("count")).otherwise(0)).alias("own"),
        )
    )
    gain = F.coalesce(F.col("best.count") - F.col("own"), F.lit(0))
    return scored.select(*nodes.columns, "best.target", gain.alias("gain"))


def _apply_moves(
    proposals: DataFrame, is_eligible: Column, free_capacity: Column
) -> DataFrame:
    """Apply eligible moves, highest log2 gain bucket first, while the target has capacity. Return all nodes."""
    queued = _with_prefix_sum(
        proposals.filter(is_eligible),
        F.col("size"),
        ["target"],
        priority=-F.floor(F.log2("gain")),
    )
    fits = F.col("before") + F.col("size") <= F.get(free_capacity, "target")
    moved = queued.withColumn(
        "shard", F.when(fits, F.col("target")).otherwise(F.col("shard"))
    ).drop("before")
    return proposals.filter(~is_eligible).unionByName(moved).drop("target", "gain")


def _compute_shard_loads(df: DataFrame, n_shards: int) -> list[int]:
    loads = dict(df.groupBy("shard").agg(F.sum("size")).collect())
    return [loads.get(shard, 0) for shard in range(n_shards)]


def _assign_by_water_filling(df: DataFrame, loads: Sequence[int]) -> DataFrame:
    """Assign each row a ``shard`` so that the lowest ``loads`` rise to a common level."""
    total_size = df.agg(F.sum("size")).first()[0] or 0
    level = min(
        (cumulative_load + total_size) / count
        for count, cumulative_load in enumerate(accumulate(sorted(loads)), start=1)
    )
    end_offsets = list(accumulate(max(level - load, 0.0) for load in loads))
    midpoint = F.col("before") + F.col("size") / 2
    shard = F.least(
        F.size(F.filter(F.lit(end_offsets), lambda end: end <= midpoint)),
        F.lit(len(loads) - 1),
    )
    return checkpoint_and_clean_shuffles(
        _with_prefix_sum(df, F.col("size")).withColumn("shard", shard).drop("before"),
        "poured",
    )


def _with_prefix_sum(
    df: DataFrame,
    weight: Column,
    within: Sequence[str] = (),
    priority: Column | None = None,
) -> DataFrame:
    """Add ``before``, the exclusive prefix sum of ``weight`` per group, ordered by ``priority`` and a row hash.

    A single window would send a whole group to one task. Instead, rows are bucketed by the leading bits of the hash,
    with a few buckets per task; one window runs over the bucket totals, and another within each bucket.
    """
    row_hash = F.xxhash64(*df.columns)
    bucket = F.shiftright(row_hash, 64 - (2 * get_shuffle_partitions(df)).bit_length())
    bucketed = df.withColumn(
        "stretch", bucket if priority is None else priority * (1 << 32) + bucket
    )
    bucket_totals = bucketed.groupBy(*within, "stretch").agg(
        F.sum(weight).alias("total")
    )
    offset = F.sum("total").over(
        Window.partitionBy(*within).orderBy("stretch")
    ) - F.col("total")
    bucket_offsets = bucket_totals.select(*within, "stretch", offset.alias("start"))
    bucket_window = (
        Window.partitionBy(*within, "stretch")
        .orderBy(row_hash)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    prefix_sum = F.col("start") + F.sum(weight).over(bucket_window) - weight
    return bucketed.join(bucket_offsets, [*within, "stretch"]).select(
        *df.columns, prefix_sum.alias("before")
    )
