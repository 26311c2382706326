"""Exact medians for groups that are too large for a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from consensa.operators.joins import broadcast_if_small
from consensa.scratch import materialise


def summarise_with_median(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    max_task_rows: int = 100_000,
    bins: int = 4_096,
) -> DataFrame:
    """Compute ``n``, ``mean``, exact ``median``, ``min`` and ``max`` of ``value_col`` for each group.

    Spark's ``median`` holds all of a group's values in one task's memory. This function iteratively narrows bounds on
    the median instead. Each pass builds a histogram of equal-width ``bins`` within the bounds and keeps the bin that
    contains the median. Once no group has more than ``max_task_rows`` candidates, a final pass ranks them. Two histogram
    passes suffice for a trillion uniformly distributed values. Group keys must be non-null and values must be finite.
    """
    value = F.col(value_col)
    lo = F.col("lo")
    hi = F.col("hi")
    summary = df.groupBy(*group_cols).agg(
        F.count("*").alias("n"),
        F.avg(value).alias("mean"),
        F.min(value).alias("min"),
        F.max(value).alias("max"),
    )
    summary = materialise(summary, "group-summary")
    bounds = summary.select(*group_cols, "min", "max", "n").toDF(
        *group_cols, "lo", "hi", "n_unranked"
    )
    while not bounds.filter(F.col("n_unranked") > max_task_rows).isEmpty():
        bin_expr = F.floor(F.try_divide(value - lo, hi - lo) * bins)
        bounds = materialise(
            _narrow_median_bounds(df, bounds, group_cols, value, bin_expr),
            "median-brackets",
        )
    medians = _narrow_median_bounds(df, bounds, group_cols, value, value).select(
        *group_cols, ((lo + hi) / 2).alias("median")
    )
    return medians.join(broadcast_if_small(summary), list(group_cols)).select(
        *group_cols, "n", "mean", "median", "min", "max"
    )


def _narrow_median_bounds(
    df: DataFrame,
    bounds: DataFrame,
    group_cols: Sequence[str],
    value: Column,
    bin_expr: Column,
) -> DataFrame:
    """Return the tightest bounds on each group's two middle values that a histogram over ``bin_expr`` can give."""
    bin_id = (
        F.when(value < F.col("lo"), float("-inf"))
        .when(value > F.col("hi"), float("inf"))
        .otherwise(bin_expr)
    )
    group_window = Window.partitionBy(*group_cols)
    n = F.col("n")
    cumulative_count = F.col("up_to")
    total = F.col("total")
    median_bins = (
        df.join(broadcast_if_small(bounds), list(group_cols))
        .groupBy(*group_cols, bin_id)
        .agg(
            F.count("*").alias("n"),
            F.min(value).alias("first"),
            F.max(value).alias("last"),
        )
        .withColumns(
            {
                "up_to": F.sum(n).over(group_window.orderBy("first")),
                "total": F.sum(n).over(group_window),
            }
        )
        .filter((2 * cumulative_count >= total) & (2 * (cumulative_count - n) <= total))
    )
    # With one bin, the bounds are its range. With two, the middle values are the first's maximum and the second's minimum.
    endpoints = F.max("first"), F.min("last")
    return median_bins.groupBy(*group_cols).agg(
        F.least(*endpoints).alias("lo"),
        F.greatest(*endpoints).alias("hi"),
        F.when(F.max("first") < F.min("last"), F.sum(n))
        .otherwise(0)
        .alias("n_unranked"),
    )
