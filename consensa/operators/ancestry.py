"""Validation and aggregation of the laboratory's predicted ancestry proportions for sequenced samples."""

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from consensa.codes import ANCESTRIES
from consensa.functions.bins import bin_edges, bin_index
from consensa.functions.lists import literal_array
from consensa.operators.joins import salted_join
from consensa.operators.medians import summarise_with_median
from consensa.scratch import materialise
from consensa.sources.schemas import PROPORTION_COLUMNS

ADMIXED = "admixed"


def proportion_columns() -> list[Column]:
    """Return the five proportion columns in ``ANCESTRIES`` order."""
    return [F.col(column) for column in PROPORTION_COLUMNS.values()]


def is_proportion(value: Column) -> Column:
    """Check that the value is in [0, 1]. NaN fails the check because Spark orders it above every number."""
    return value.between(0, 1)


def filter_complete_samples(samples: DataFrame) -> DataFrame:
    """Keep samples whose five proportions are all non-null and in range."""
    return samples.filter(
        reduce(operator.and_, map(is_proportion, proportion_columns()))
    )


def compute_mean_proportions(samples: DataFrame) -> DataFrame:
    """Average each proportion per participant, ignoring out-of-range values."""
    means = [
        F.avg(F.when(is_proportion(F.col(name)), F.col(name))).alias(name)
        for name in PROPORTION_COLUMNS.values()
    ]
    return (
        samples.filter(F.col("participant_id").isNotNull())
        .groupBy("participant_id")
        .agg(*means)
    )


def main_ancestry(threshold: float = 0.8) -> Column:
    """Return the ancestry with the largest proportion (the first on a tie), or ``admixed`` if below ``threshold``."""
    max_prop = F.greatest(*proportion_columns())
    name = F.element_at(
        literal_array(ANCESTRIES),
        F.array_position(F.array(*proportion_columns()), max_prop).cast("int"),
    )
    return F.when(max_prop < threshold, ADMIXED).otherwise(name)


def unpivot_proportions(samples: DataFrame, *id_cols: str) -> DataFrame:
    """Unpivot each sample into five rows of ``id_cols``, ``ancestry`` and ``prop``. No values are dropped."""
    values = [
        F.col(column).alias(ancestry) for ancestry, column in PROPORTION_COLUMNS.items()
    ]
    return samples.unpivot(list(id_cols), values, "ancestry", "prop")


def select_positive_values(samples: DataFrame) -> DataFrame:
    """Return ``ancestry`` and ``prop`` for every finite, positive proportion."""
    return unpivot_proportions(samples).filter(
        (F.col("prop") > 0) & (F.col("prop") < float("inf"))
    )


def compute_histogram(samples: DataFrame, bins: int = 100) -> DataFrame:
    """Count positive values per ancestry and non-empty bin. All ancestries share bins spanning their combined range."""
    values = select_positive_values(samples)
    min_prop, max_prop = values.agg(F.min("prop"), F.max("prop")).first()
    if min_prop == max_prop:
        bin_id = F.lit(0).cast("long")
        edges = [F.lit(min_prop).cast("double")] * 2
    else:
        width = F.lit((max_prop - min_prop) / (bins - 1))
        bin_id = bin_index(F.col("prop"), width)
        edges = bin_edges(F.col("bin"), width)
    counts = values.groupBy("ancestry", bin_id.alias("bin")).agg(
        F.count("*").alias("n")
    )
    return counts.select(
        "ancestry", "bin", edges[0].alias("lo"), edges[1].alias("hi"), "n"
    )


def find_invalid_samples(
    samples: DataFrame, min_sum: float = 0.99, max_sum: float = 1.01
) -> DataFrame:
    """Return samples that fail any validation check, with a flag column for each of the five checks."""
    has_missing = reduce(
        operator.or_,
        [value.isNull() | F.isnan(value) for value in proportion_columns()],
    )
    range_violations = [
        ~F.isnan(value) & ~is_proportion(value) for value in proportion_columns()
    ]
    out_of_range = F.coalesce(reduce(operator.or_, range_violations), F.lit(False))
    flags = {
        "no_participant": F.col("participant_id").isNull(),
        "repeated_participant": F.col("n_samples").isNotNull(),
        "has_missing": has_missing,
        "out_of_range": out_of_range,
        "bad_sum": ~has_missing
        & ~out_of_range
        & ~reduce(operator.add, proportion_columns()).between(min_sum, max_sum),
    }
    duplicate_ids = (
        samples.groupBy("participant_id")
        .agg(F.count("*").alias("n_samples"))
        .filter(F.col("n_samples") > 1)
    )
    return (
        salted_join(samples, duplicate_ids, "participant_id")
        .select(
            "participant_id",
            "sample_id",
            *[flag.alias(name) for name, flag in flags.items()]
        )
        .filter(reduce(operator.or_, map(F.col, flags)))
    )


def summarise_by_group(
    samples: DataFrame, participants: DataFrame, group_col: str
) -> DataFrame:
    """Summarise participants' mean proportions by ancestry and the ``group_col`` column of ``participants``.

    Participants are weighted equally, regardless of how many samples they have.
    """
    means = compute_mean_proportions(samples).join(
        participants.select("participant_id", group_col), "participant_id"
    )
    values = unpivot_proportions(
        materialise(means.drop("participant_id"), "ancestry-means"), group_col
    ).dropna()
    return summarise_with_median(values, [group_col, "ancestry"], "prop")


def compute_concordance(
    samples: DataFrame, participants: DataFrame, group_col: str, threshold: float = 0.8
) -> DataFrame:
    """Count complete samples by participant ``group_col`` and sample main ancestry, with shares within each group."""
    return (
        filter_complete_samples(samples)
        .groupBy("participant_id", main_ancestry(threshold).alias("main_ancestry"))
        .agg(F.count("*").alias("n_samples"))
        .join(participants.select("participant_id", group_col), "participant_id")
        .groupBy(group_col, "main_ancestry")
        .agg(F.sum("n_samples").alias("n_samples"))
        .withColumn(
            "share",
            F.col("n_samples") / F.sum("n_samples").over(Window.partitionBy(group_col)),
        )
    )
