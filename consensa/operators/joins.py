"""Joins that handle data skew caused by hot or null join keys."""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from consensa.functions.lists import sql_literal
from consensa.operators.sketches import find_frequent_values
from consensa.scratch import materialise
from consensa.session import TASK_BYTES

BROADCAST_LIMIT_BYTES = 16 * 1024 * 1024
# Maximum length of an IN list, and maximum size of a table whose values are collected to build one.
_MAX_IN_LIST_VALUES = 1000
_MAX_IN_LIST_BYTES = 32 * 1024
# A semi-join prefilter is only worthwhile if the filtered table is at least this many times the size of the values.
_MIN_PREFILTER_RATIO = 20

# A key is skewed if it reaches both this share of rows (so at most 1,000 keys qualify) and this minimum row count.
HEAVY_SHARE = 0.001
HEAVY_MIN_ROWS = 10_000
# Below this size Spark coalesces a shuffle into a single task anyway.
_ONE_TASK_BYTES = 1024 * 1024
_MAX_TASKS = 100_000
# Spark's default estimate for a table of unknown size.
_UNKNOWN_SIZE_BYTES = 2**63 - 1


def estimate_size_bytes(df: DataFrame) -> int:
    """Return Spark's size estimate for ``df``, based on its source files, or a very large number if unknown."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether the estimated size of ``df`` is within the broadcast limit."""
    return estimate_size_bytes(df) <= BROADCAST_LIMIT_BYTES


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to ``df`` if it ``is_broadcastable``; otherwise joins with it use a shuffle."""
    return F.broadcast(df) if is_broadcastable(df) else df


def estimate_num_partitions(*dfs: DataFrame) -> int:
    """Estimate the partition count for a stage that retains most rows of ``dfs``: one per ``TASK_BYTES`` of input.

    Spark sizes tasks by compressed bytes, regardless of the sorts and aggregations they run, but never coalesces an
    explicit partition count. If a table's size is unknown, fall back to ``spark.sql.shuffle.partitions``.
    """
    spark, total_bytes = dfs[0].sparkSession, 0
    for df in dfs:
        # Spark estimates a join's size as the product of its inputs, so sum the plan's leaf relations instead.
        leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
        total_bytes += sum(
            int(str(leaves.apply(i).stats().sizeInBytes()))
            for i in range(leaves.size())
        )
    if total_bytes >= _UNKNOWN_SIZE_BYTES:
        return int(spark.conf.get("spark.sql.shuffle.partitions"))
    min_partitions = min(
        math.ceil(total_bytes / _ONE_TASK_BYTES), spark.sparkContext.defaultParallelism
    )
    return min(max(1, min_partitions, math.ceil(total_bytes / TASK_BYTES)), _MAX_TASKS)


def build_prefilter(values: DataFrame) -> Callable[[DataFrame, str], DataFrame]:
    """Build a function that prunes rows not matching ``values`` before a join, without shuffling those rows.

    ``values`` must have a single string column. A small set becomes an IN predicate, which enables Parquet page skipping
    on sorted tables. A larger set uses a broadcast semi-join, and a set too large for that disables filtering.
    Matching rows are always kept.
    """
    size_bytes = estimate_size_bytes(values)
    collected = (
        values.distinct().take(_MAX_IN_LIST_VALUES + 1)
        if size_bytes <= _MAX_IN_LIST_BYTES
        else None
    )

    def prefilter(rows: DataFrame, column: str) -> DataFrame:
        if collected is not None and len(collected) <= _MAX_IN_LIST_VALUES:
            in_list = ", ".join(
                sql_literal(value) for (value,) in collected if value is not None
            )
            return rows.filter(f"{column} IN ({in_list})" if in_list else "false")
        if size_bytes <= min(
            BROADCAST_LIMIT_BYTES, estimate_size_bytes(rows) // _MIN_PREFILTER_RATIO
        ):
            return rows.join(
                F.broadcast(values.toDF(column).distinct()), column, "left_semi"
            )
        return rows

    return prefilter


def anti_join_values(rows: DataFrame, column: str, values: DataFrame) -> DataFrame:
    """Return the ``rows`` whose ``column`` is null or not in ``values``, a deduplicated single-column DataFrame."""
    if is_broadcastable(values):
        return rows.join(F.broadcast(values.toDF(column)), column, "left_anti").select(
            *rows.columns
        )
    return salted_join(rows, values.toDF(column), column, "left_anti").select(
        *rows.columns
    )


def find_skewed_keys(rows: DataFrame, *columns: str) -> dict[str, list]:
    """Find the skewed values of each column in a single pass that shuffles only sketches."""
    frequent_values = None
    if estimate_size_bytes(rows) >= _ONE_TASK_BYTES:
        # Without a grouping column, Spark fails to merge these sketches if any partition is empty.
        frequent_values = find_frequent_values(
            rows.withColumn("_all", F.lit(True)), ["_all"], columns, HEAVY_SHARE
        ).first()
    return {
        column: (
            [
                entry["item"]
                for entry in frequent_values[column]
                if entry["count"] >= HEAVY_MIN_ROWS
            ]
            if frequent_values
            else []
        )
        for column in columns
    }


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    key: str,
    how: str = "left",
    heavy: Sequence | None = None,
) -> DataFrame:
    """Join ``rows`` to a ``lookup`` with few rows per key, salting skewed and null keys to spread them across tasks.

    The salt is derived from the partition id, which is stable across task retries and also separates exact duplicates.
    Lookup rows for skewed keys are replicated for every salt. If the skewed keys are known, pass them as ``heavy`` to
    skip the detection pass. The choice of keys affects only performance, not the result.
    """
    if heavy is None:
        heavy = find_skewed_keys(rows, key)[key]
    num_salts = 4 * int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    is_skewed = F.col(key).isin(list(heavy))
    row_salt = F.when(
        F.col(key).isNull() | is_skewed, F.spark_partition_id() % num_salts
    ).otherwise(0)
    lookup_salt = F.explode(
        F.sequence(F.lit(0), F.when(is_skewed, num_salts - 1).otherwise(0))
    )
    joined = rows.withColumn("_salt", row_salt).join(
        lookup.withColumn("_salt", lookup_salt), [key, "_salt"], how
    )
    return joined.drop("_salt")


def as_of_join(
    events: DataFrame,
    periods: DataFrame,
    key: str,
    day: str,
    heavy: Sequence | None = None,
) -> DataFrame:
    """Left join each event to the period with the same ``key`` that contains its ``day``.

    Periods span ``[valid_from, valid_to)``, with a null ``valid_to`` for open periods, and must not overlap within a
    key. Most keys are joined in a single shuffle by key. For skewed keys, the match is precomputed once per distinct
    day. Events with skewed or null keys are then joined to those matches, using a broadcast join if the matches are
    small enough and a shuffle by key and day otherwise.
    """
    if heavy is None:
        heavy = find_skewed_keys(events, key)[key]
    periods = periods.withColumnRenamed(key, "_key")
    join_condition = (
        (F.col(key) == F.col("_key"))
        & (F.col("valid_from") <= F.col(day))
        & (F.col("valid_to").isNull() | (F.col(day) < F.col("valid_to")))
    )
    is_skewed = F.col(key).isin(list(heavy))
    non_skewed = events.filter(F.col(key).isNotNull() & ~is_skewed).join(
        periods, join_condition, "left"
    )
    skewed = events.filter(F.col(key).isNull() | is_skewed)
    if heavy:
        daily_matches = materialise(
            events.filter(is_skewed)
            .select(key, day)
            .distinct()
            .join(periods, join_condition),
            "daily-answers",
        )
        skewed = skewed.join(broadcast_if_small(daily_matches), [key, day], "left")
    return non_skewed.unionByName(skewed, allowMissingColumns=True).drop("_key")
