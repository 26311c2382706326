"""Approximate metrics for monitoring the feeds, which accept a small, bounded error to avoid most of the shuffling."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from consensa.operators import ancestry, sketches
from consensa.operators.feeds import SOURCE_TAGS
from consensa.operators.vocabulary import with_labels
from consensa.plans.inputs import Inputs


def approx_participants_per_code(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct participants per code and source; null marks the rollup over all codes or all sources."""
    inputs = Inputs(spark, folder)
    labelled_df = with_labels(
        _drop_null_participant_ids(inputs.records()), inputs.taxonomy(), how="inner"
    )
    cube_df = sketches.build_distinct_count_cube(
        labelled_df, ["source", "ethnicity_id"], "participant_id"
    )
    return cube_df.withColumnsRenamed(
        {"n_rows": "n_records", "approx_distinct": "approx_participants"}
    )


def approx_source_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the number of participants in the intersection and the union of each pair of sources."""
    return sketches.estimate_pairwise_overlap(
        _drop_null_participant_ids(Inputs(spark, folder).records()),
        "source",
        SOURCE_TAGS,
        "participant_id",
    )


def approx_record_count_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the quartiles and the 90th and 99th percentiles of records per participant in each source."""
    counts_df = (
        _drop_null_participant_ids(Inputs(spark, folder).records())
        .groupBy("source", "participant_id")
        .count()
    )
    return sketches.estimate_percentiles(
        counts_df, "source", "count", [25, 50, 75, 90, 99]
    ).select(
        "source",
        "percentile",
        F.col("n_values").alias("n_participants"),
        F.col("max_value").alias("max_records"),
        F.col("approx_value").alias("approx_records"),
    )


def approx_ancestry_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate percentiles 1 to 99 of the positive predicted proportions for each ancestry."""
    proportions_df = ancestry.select_positive_values(
        Inputs(spark, folder).read("sample_stats")
    )
    percentiles_df = sketches.estimate_percentiles(
        proportions_df, "ancestry", "prop", range(1, 100)
    )
    return percentiles_df.select(
        "ancestry", "percentile", "n_values", F.col("approx_value").alias("approx_prop")
    )


def approx_heavy_participants(
    spark: SparkSession, folder: str, share: float = 0.01
) -> DataFrame:
    """Find IDs with an implausible ``share`` of a hospital feed's rows, such as placeholders for unmatched patients."""
    heavy_hitters_df = sketches.find_heavy_hitters(
        Inputs(spark, folder).visits(), "feed", "participant_id", share
    )
    return heavy_hitters_df.select(
        "feed", "participant_id", F.col("n_rows").alias("feed_rows"), "approx_rows"
    )


def _drop_null_participant_ids(df: DataFrame) -> DataFrame:
    return df.filter(F.col("participant_id").isNotNull())
