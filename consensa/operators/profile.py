"""Frequency, conflict and mode statistics for ethnicity records.

Most functions take *counted* rows, where ``n_records`` is the number of records a row represents. ``with_unit_count``
converts raw records to this form; ``count_codes`` produces a much smaller pre-aggregated equivalent that several
summaries can share. Records with a null participant id are treated as a single participant.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from consensa.functions.bins import bin_edges, bin_index
from consensa.operators.joins import broadcast_if_small
from consensa.operators.vocabulary import with_labels
from consensa.sources.tables import literal_table

# Column name for each of the two taxonomy levels.
LEVEL_COLUMNS = {"label": "ethnicity_label", "supercat": "ethnicity_supercat"}
TIED_MODE = "Unclear"


def with_unit_count(records: DataFrame) -> DataFrame:
    """Convert raw records to counted rows by setting ``n_records`` to 1."""
    return records.withColumn("n_records", F.lit(1))


def count_codes(records: DataFrame) -> DataFrame:
    """Count records per participant and raw code."""
    return records.groupBy("participant_id", "ethnicity_id").agg(
        F.count("*").alias("n_records")
    )


def build_frequency_table(
    df: DataFrame, levels: Mapping[str, str], weight: Column
) -> DataFrame:
    """Return the total ``n``, ``share`` and frequency rank (``position``) of each ``category`` at each level.

    Null is treated as a category and gets a row even if there are no nulls. The columns must be low-cardinality,
    because a single task ranks all the categories of a level.
    """
    grouped = df.groupBy(
        *[F.col(column).alias(level) for level, column in levels.items()]
    )
    counts = grouped.agg(F.sum(weight).alias("n")).unpivot(
        "n", list(levels), "level", "category"
    )
    zero_rows = [(0, level, None) for level in levels]
    null_placeholders = literal_table(
        df.sparkSession, zero_rows, "n long, level string, category string"
    )
    level_window = Window.partitionBy("level")
    return (
        counts.unionByName(null_placeholders)
        .repartition("level")
        .groupBy("level", "category")
        .agg(F.sum("n").alias("n"))
        .withColumn("share", F.try_divide("n", F.sum("n").over(level_window)))
        .withColumn(
            "position",
            F.row_number().over(
                level_window.orderBy(F.desc("n"), F.asc_nulls_last("category"))
            ),
        )
    )


def compute_category_frequencies(counts: DataFrame) -> DataFrame:
    """Build the frequency table of labelled records, by label and by super-category."""
    return build_frequency_table(counts, LEVEL_COLUMNS, F.col("n_records"))


def count_records_per_participant(counts: DataFrame) -> DataFrame:
    """Sum ``n_records`` per participant."""
    return counts.groupBy("participant_id").agg(F.sum("n_records").alias("n_records"))


def conflict_profile(code_counts: DataFrame) -> DataFrame:
    """Count records and distinct codes per participant, given the labelled output of ``count_codes``.

    Null counts as a distinct code. "Not known" covers every code without a super-category, including unmapped codes.
    """
    return code_counts.groupBy("participant_id").agg(
        F.sum("n_records").alias("n_records"),
        F.count("ethnicity_supercat").alias("count_exclude_not_known"),
        F.count("*").alias("count_include_not_known"),
    )


def record_count_histogram(participants: DataFrame, bin_width: int = 100) -> DataFrame:
    """Count participants per ``n_records`` bin. Each bin covers ``(lo, hi]``, and empty bins are omitted."""
    lo, hi = bin_edges(F.col("bin"), F.lit(bin_width))
    return (
        participants.groupBy(
            bin_index(F.col("n_records"), F.lit(bin_width)).alias("bin")
        )
        .agg(F.count("*").alias("n_participants"))
        .select(
            "bin", F.floor(lo).alias("lo"), F.floor(hi).alias("hi"), "n_participants"
        )
    )


def distinct_code_histogram(conflicts: DataFrame) -> DataFrame:
    """Count the participants in a ``conflict_profile`` by number of distinct codes, with and without unknown codes."""
    measures = [
        F.col(f"count_{measure}").alias(measure)
        for measure in ("include_not_known", "exclude_not_known")
    ]
    counts = conflicts.unpivot([], measures, "measure", "n_codes")
    return counts.groupBy("measure", "n_codes").agg(
        F.count("*").alias("n_participants")
    )


def participant_modes(counts: DataFrame) -> DataFrame:
    """Return each participant's most frequent label and super-category: ``Unclear`` on a tie, null if there is none."""
    by_label = counts.groupBy("participant_id", *LEVEL_COLUMNS.values())
    return _compute_modes(by_label.agg(F.sum("n_records").alias("n_records")))


def compute_modes_from_records(records: DataFrame, taxonomy: DataFrame) -> DataFrame:
    """Compute ``participant_modes`` from raw records, counting first to keep labels out of the large shuffle."""
    mapped_codes = broadcast_if_small(taxonomy).select(
        "ethnicity_id", F.col("ethnicity_id").alias("mapped")
    )
    normalised = records.join(mapped_codes, "ethnicity_id", "left").withColumn(
        "ethnicity_id", F.col("mapped")
    )
    return _compute_modes(with_labels(count_codes(normalised), taxonomy))


def _compute_modes(counts: DataFrame) -> DataFrame:
    """Compute modes in a single shuffle, assuming each participant's row count is bounded by the taxonomy size.

    Spark's built-in ``mode`` would pick one value on a tie. To detect ties, the most frequent value is selected twice,
    with values sorted in opposite orders; the two results match if and only if there is no tie.
    """

    def compute_mode(level: str) -> Column:
        is_candidate = (F.col("level") == level) & F.col("value").isNotNull()
        min_mode = F.min(F.when(is_candidate, F.struct(-F.col("n"), "value")))["value"]
        max_mode = F.max(F.when(is_candidate, F.struct("n", "value")))["value"]
        return (
            F.when(min_mode != max_mode, TIED_MODE)
            .otherwise(min_mode)
            .alias(f"mode_{level}")
        )

    return (
        counts.select("participant_id", *LEVEL_COLUMNS.values(), "n_records")
        .toDF("participant_id", *LEVEL_COLUMNS, "n")
        .repartition("participant_id")
        .select(
            "participant_id",
            "n",
            F.explode(_level_to_category_map()).alias("level", "value"),
        )
        .groupBy("participant_id", "level", "value")
        .agg(F.sum("n").alias("n"))
        .groupBy("participant_id")
        .agg(*[compute_mode(level) for level in LEVEL_COLUMNS])
    )


def compute_mode_distribution(modes: DataFrame) -> DataFrame:
    """Build the frequency table of the output of ``participant_modes``."""
    return build_frequency_table(
        modes, {level: f"mode_{level}" for level in LEVEL_COLUMNS}, F.lit(1)
    )


def _level_to_category_map() -> Column:
    return F.create_map(
        *[expr for level in LEVEL_COLUMNS for expr in (F.lit(level), F.col(level))]
    )
