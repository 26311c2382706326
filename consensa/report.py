"""Profiling report on ethnicity code usage and conflicts in the feeds, and on ancestry proportions."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from consensa.concurrency import run_concurrently
from consensa.operators import ancestry, profile
from consensa.operators.vocabulary import with_labels
from consensa.scratch import materialise
from consensa.sources.delimited import write_statistics


def build_report_sections(
    code_counts_df: DataFrame, taxonomy_df: DataFrame, samples_df: DataFrame
) -> dict[str, DataFrame]:
    """Build the sections, keyed by name, with columns ``series``, ``item``, ``n`` and ``share`` of the series total."""
    labelled_df = with_labels(code_counts_df, taxonomy_df)
    conflicts_df = profile.conflict_profile(labelled_df)
    record_counts_df = profile.record_count_histogram(conflicts_df).withColumn(
        "measure", F.lit("n_records")
    )
    return {
        "frequencies": _build_section(
            profile.compute_category_frequencies(labelled_df), "level", "category", "n"
        ),
        "record_counts": _build_section(
            record_counts_df, "measure", "bin", "n_participants"
        ),
        "distinct_codes": _build_section(
            profile.distinct_code_histogram(conflicts_df),
            "measure",
            "n_codes",
            "n_participants",
        ),
        "modes": _build_section(
            profile.compute_mode_distribution(profile.participant_modes(labelled_df)),
            "level",
            "category",
            "n",
        ),
        "ancestry": _build_section(
            ancestry.compute_histogram(samples_df), "ancestry", "bin", "n"
        ),
    }


def write_report(
    records_df: DataFrame, taxonomy_df: DataFrame, samples_df: DataFrame, folder: str
) -> None:
    """Write each section to ``folder/sections/section=<name>`` and the taxonomy to ``folder/taxonomy``.

    The feeds are scanned once to materialise counts per participant and code, which the four record-based sections
    reuse. The laboratory's sample file is also parsed only once. Fails if ``folder`` already contains a report.
    """
    write_statistics(taxonomy_df, f"{folder}/taxonomy")
    samples_df = materialise(samples_df, "samples")
    sections = build_report_sections(
        materialise(profile.count_codes(records_df), "code-counts"),
        taxonomy_df,
        samples_df,
    )
    write_tasks = [
        partial(df.write.parquet, f"{folder}/sections/section={name}")
        for name, df in sections.items()
    ]
    run_concurrently(records_df.sparkSession, *write_tasks)


def read_report(spark: SparkSession, folder: str) -> DataFrame:
    """Read all sections of a saved report into one DataFrame."""
    reader = spark.read.schema(
        "series string, item string, n long, share double, section string"
    )
    return reader.parquet(f"{folder}/sections").select(
        "section", "series", "item", "n", "share"
    )


def _build_section(
    df: DataFrame, series_col: str, item_col: str, count_col: str
) -> DataFrame:
    section_df = df.select(series_col, F.col(item_col).cast("string"), count_col).toDF(
        "series", "item", "n"
    )
    return section_df.withColumn(
        "share", F.try_divide("n", F.sum("n").over(Window.partitionBy("series")))
    )
