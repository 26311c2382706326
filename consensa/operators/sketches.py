"""Approximate aggregations using mergeable sketches, so that only per-task summaries are shuffled."""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from consensa.functions.lists import literal_array

# Distinct-count sketches keep 2^14 entries, for a standard error of 0.8%.
_LG_NOM_ENTRIES = 14
# Quantile sketches have a relative rank error of at most 1 / 2,000.
_QUANTILE_ACCURACY = 2_000
_NUM_PARTIAL_GROUPS = 1_024


def build_distinct_count_cube(
    df: DataFrame, dimensions: Sequence[str], key: str
) -> DataFrame:
    """Compute exact ``n_rows`` and ``approx_distinct`` keys over a cube of ``dimensions``; null marks a total.

    Input rows are aggregated only at the finest grain, and totals are computed by merging those sketches. A plain cube
    would duplicate every row once per grouping set.
    """
    partial_aggs = _group_with_partition_salt(df, dimensions).agg(
        F.count("*").alias("n_rows"),
        F.hll_sketch_agg(F.xxhash64(key), _LG_NOM_ENTRIES).alias("sketch"),
    )
    return partial_aggs.cube(*dimensions).agg(
        F.sum("n_rows").alias("n_rows"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("approx_distinct"),
    )


def estimate_pairwise_overlap(
    df: DataFrame, group: str, group_names: Sequence[str], key: str
) -> DataFrame:
    """Estimate the size of the union and intersection of keys for each pair of non-empty groups in ``group_names``."""
    pivoted_sketches = (
        _group_with_partition_salt(df, [group])
        .agg(F.theta_sketch_agg(F.xxhash64(key), _LG_NOM_ENTRIES).alias("sketch"))
        .groupBy(group)
        .agg(F.theta_union_agg("sketch", _LG_NOM_ENTRIES).alias("sketch"))
        .groupBy()
        .pivot(group, list(group_names))
        .agg(F.first("sketch"))
    )
    pairs = [
        F.struct(
            F.lit(a).alias(f"{group}_a"),
            F.lit(b).alias(f"{group}_b"),
            F.col(a).alias("a"),
            F.col(b).alias("b"),
        )
        for a, b in combinations(sorted(group_names), 2)
    ]
    union = F.theta_sketch_estimate(F.theta_union("a", "b", _LG_NOM_ENTRIES))
    overlap = F.theta_sketch_estimate(F.theta_intersection("a", "b"))
    return (
        pivoted_sketches.select(F.inline(F.array(*pairs)))
        .dropna()
        .select(
            f"{group}_a",
            f"{group}_b",
            union.alias("approx_either"),
            F.least(overlap, union).alias("approx_both"),
        )
    )


def estimate_percentiles(
    df: DataFrame, group: str, value_col: str, percentiles: Sequence[int]
) -> DataFrame:
    """Estimate percentiles per group. ``approx_value`` occurs in the data; ``n_values`` and ``max_value`` are exact."""
    estimates = F.percentile_approx(
        value_col, literal_array([p / 100 for p in percentiles]), _QUANTILE_ACCURACY
    )
    summary = df.groupBy(group).agg(
        F.count(value_col).alias("n_values"),
        F.max(value_col).alias("max_value"),
        F.map_from_arrays(
            literal_array(percentiles).cast("array<int>"), estimates
        ).alias("estimates"),
    )
    return summary.select(
        group,
        "n_values",
        "max_value",
        F.explode("estimates").alias("percentile", "approx_value"),
    )


def find_frequent_values(
    df: DataFrame, group_cols: Sequence[str], columns: Sequence[str], share: float
) -> DataFrame:
    """Find each column's non-null values that occur in at least ``share`` of a group's rows.

    Returns ``n_rows`` per group and an array of ``(item, count)`` per column. Counts come from Misra-Gries sketches,
    with an error below a tenth of the ``share`` threshold.
    """
    top_k = int(1 / share) + 1

    def aggregate_sketch(phase: str, column: str) -> Column:
        return F.call_function(
            f"approx_top_k_{phase}", F.col(column), F.lit(40 * top_k)
        ).alias(column)

    def get_frequent_items(column: str) -> Column:
        top_items = F.call_function(
            "approx_top_k_estimate", F.col(column), F.lit(top_k)
        )
        return F.filter(
            top_items,
            lambda x: x["item"].isNotNull() & (x["count"] >= F.col("n_rows") * share),
        )

    return (
        _group_with_partition_salt(df, group_cols)
        .agg(
            F.count("*").alias("n_rows"),
            *[aggregate_sketch("accumulate", column) for column in columns],
        )
        .groupBy(*group_cols)
        .agg(
            F.sum("n_rows").alias("n_rows"),
            *[aggregate_sketch("combine", column) for column in columns],
        )
        .select(
            *group_cols,
            "n_rows",
            *[get_frequent_items(column).alias(column) for column in columns],
        )
    )


def find_heavy_hitters(df: DataFrame, group: str, key: str, share: float) -> DataFrame:
    """Return every non-null key with at least ``share`` of its group's rows, and none with less than half of that."""
    frequent_keys = find_frequent_values(
        df.filter(F.col(key).isNotNull()), [group], [key], 0.75 * share
    )
    return frequent_keys.select(
        group, "n_rows", F.inline(key).alias(key, "approx_rows")
    )


def _group_with_partition_salt(df: DataFrame, group_cols: Sequence[str]) -> GroupedData:
    """Group by ``group_cols`` and a partition id salt, so no single task merges the sketches of every scan task."""
    return df.withColumn(
        "_slice", F.spark_partition_id() % _NUM_PARTIAL_GROUPS
    ).groupBy(*group_cols, "_slice")
