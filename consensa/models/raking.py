"""Raking (iterative proportional fitting): weight a subset to match its population on several margins at once."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from consensa.operators.joins import broadcast_if_small
from consensa.scratch import materialise

_SWEEPS_PER_CHECKPOINT = 2


def rake(
    population: DataFrame, margins: Sequence[str], is_member: str, sweeps: int = 20
) -> DataFrame:
    """Return the member rows of ``population``, each with a positive ``weight``. Null is treated as its own category.

    For each margin in turn, a sweep rescales the member weights in each category to sum to its population count. Rows
    with the same values on all margins share a weight, so the sweeps run on aggregated cells. Each window partition
    therefore has at most one row per combination of the other margins.
    """
    population = materialise(
        population.withColumn("cell", F.struct(*margins)), "population"
    )
    cells = population.groupBy("cell").agg(
        F.count("*").alias("n_population"),
        F.count_if(is_member).alias("n_members"),
        F.lit(1.0).alias("weight"),
    )
    for sweep in range(1, sweeps + 1):
        for margin in margins:
            category_window = Window.partitionBy(F.col("cell")[margin])
            factor = F.sum("n_population").over(category_window) / F.sum(
                F.col("n_members") * F.col("weight")
            ).over(category_window)
            cells = cells.withColumn(
                "weight", F.when(F.col("n_members") > 0, F.col("weight") * factor)
            )
        if sweep % _SWEEPS_PER_CHECKPOINT == 0 or sweep == sweeps:
            cells = materialise(cells, "raked-cells")
    weights = broadcast_if_small(cells).select("cell", "weight")
    return population.filter(is_member).join(weights, "cell").drop("cell")
