"""Reproducible random sampling."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from consensa.scratch import materialise

_NUM_SALTS = 1024


def stratified_sample(
    df: DataFrame, key_col: str, stratum_col: str, size: int, seed: int
) -> DataFrame:
    """Sample up to ``size`` rows from each stratum, adding ``stratum_size`` and the sampling ``weight``.

    Rows are ranked by a hash of the seed and the unique ``key_col``, and those with the lowest hashes are selected. The
    sample is therefore deterministic regardless of row order, partitioning or task retries. Rows are first ranked
    within salted buckets of each stratum, so no single task has to rank a whole stratum.
    """
    if size < 1:
        raise ValueError(f"the sample size must be at least 1, not {size}")
    df = materialise(df, "sampling-frame")
    sampled = df.withColumn("ticket", F.xxhash64(F.lit(seed).cast("long"), key_col))
    for partition_cols in (
        [stratum_col, F.pmod("ticket", F.lit(_NUM_SALTS))],
        [stratum_col],
    ):
        row_number = F.row_number().over(
            Window.partitionBy(*partition_cols).orderBy("ticket", key_col)
        )
        sampled = sampled.withColumn("place", row_number).filter(F.col("place") <= size)
    stratum_sizes = df.groupBy(F.col(stratum_col).alias("counted")).agg(
        F.count("*").alias("stratum_size")
    )
    weight = F.col("stratum_size") / F.least("stratum_size", F.lit(size))
    joined = sampled.join(
        stratum_sizes, F.col(stratum_col).eqNullSafe(F.col("counted"))
    )
    return joined.select(*df.columns, "stratum_size", weight.alias("weight"))
