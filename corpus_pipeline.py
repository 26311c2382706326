"""A five-stage pipeline that turns raw documents into packed training sequences.

Each stage consumes the previous stage's output, and all but the last preserve the input columns. Stage outputs are
checkpointed as Parquet under ``spark.checkpoint.dir``, so losing an executor only recomputes part of one stage.
Every stage returns empty output for empty input, and leaves columns that it does not reference unchanged.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from consensa.llm import decontamination, jobs, language, lines, packing, similarity
from consensa.llm.frames import checkpoint_and_clean_shuffles


def keep_clear_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows whose text is null, has no letters, or does not clearly match one language learned from ``lang``.

    Each row is classified by its text alone, regardless of its id or its own ``lang`` label.
    """
    detection = language.detect_language(spark, "text", language.fit_dictionaries(docs))
    return docs.filter(~detection["rejected"])


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that also appear in a document with a smaller id, and recompute ``n_chars``.

    Rows that become blank as a result are dropped. All others are kept, including duplicate rows and rows with no id
    or text.
    """
    deduplicated_df = lines.remove_duplicate_lines(docs)
    if "n_chars" not in docs.columns:
        return deduplicated_df
    return deduplicated_df.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id (nulls last) from each cluster of exact and near-duplicates.

    Texts without words are not treated as duplicates of other documents and are kept once per id.
    """
    return similarity.remove_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows that share ten consecutive words with a benchmark item, or contain a shorter item in full.

    Each row is checked by its text alone; null and empty texts are kept.
    """
    return decontamination.remove_contaminated(
        docs, jobs.read(spark, sf_dir, "benchmark")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows into sequences that have no duplicate source or text. Null or empty text counts as one token."""
    return packing.pack_documents(docs, jobs.SEQUENCE_TOKENS)


STAGES = [
    ("language_id", keep_clear_languages),
    ("line_dedup", drop_repeated_lines),
    ("jaccard_join", drop_near_copies),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the placement of each remaining chunk."""
    docs = jobs.read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = checkpoint_and_clean_shuffles(stage(spark, docs, sf_dir), name)
    return docs
