"""DataFrame utilities shared by the corpus operators."""

import numpy as np
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from consensa.scratch import materialise
from consensa.session import session_settings


class ModelBroadcast:
    """Broadcast a size-bounded model with cloudpickle; a plain broadcast needs its classes installed on executors."""

    def __init__(self, spark: SparkSession, model):
        self._pickled = spark.sparkContext.broadcast(cloudpickle.dumps(model))
        self._model = None

    @property
    def value(self):
        if self._model is None:
            self._model = cloudpickle.loads(self._pickled.value)
        return self._model


def document_key(documents: DataFrame) -> Column:
    """Build a join key from the id and text hash. Unlike ``doc_id`` alone, it handles null and duplicate ids."""
    return F.struct(
        documents["doc_id"].cast("long").alias("doc_id"),
        F.xxhash64(documents["text"]).alias("text_hash"),
    )


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def checkpoint_and_clean_shuffles(df: DataFrame, name: str) -> DataFrame:
    """Checkpoint ``df`` with ``materialise`` and delete its shuffle files from executors as soon as it is written."""
    with session_settings(
        df.sparkSession,
        {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"},
    ):
        return materialise(df.select("*"), name)


def sample_labelled_examples(
    documents: DataFrame,
    labels: DataFrame,
    label_col: str,
    max_examples: int,
    max_bytes: int,
) -> DataFrame:
    """Deterministically sample up to ``max_examples`` distinct labelled texts totalling at most ``max_bytes``.

    Returns ``doc_id``, ``text``, ``label`` and ``rank`` (a hash of the text). Null ids, null labels and labels without a
    document are skipped. An id with several labels gets the highest, and duplicate texts get the label of the lowest id.
    """
    max_labels_df = (
        labels.select("doc_id", F.col(label_col).alias("label"))
        .dropna()
        .groupBy("doc_id")
        .agg(F.max("label"))
    )
    matched_df = max_labels_df.toDF("doc_id", "label").join(
        documents.select("doc_id"), "doc_id", "left_semi"
    )
    sampled_df = F.broadcast(
        matched_df.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_examples)
    )
    texts_df = documents.select(
        "doc_id", F.coalesce("text", F.lit("")).alias("text")
    ).join(sampled_df, "doc_id")
    by_text = texts_df.filter(F.octet_length("text") <= max_bytes).groupBy(
        F.xxhash64("text").alias("rank")
    )
    deduplicated_df = by_text.agg(
        F.min(F.struct("doc_id", "label", "text")).alias("first")
    ).select("rank", "first.*")
    examples_df = checkpoint_and_clean_shuffles(deduplicated_df, "examples")
    sizes = (
        examples_df.select("rank", F.octet_length("text").alias("size"))
        .orderBy("rank")
        .limit(max_examples)
        .toArrow()
    )
    ranks_within_budget = sizes["rank"].to_numpy()[
        np.cumsum(sizes["size"].to_numpy(), dtype=np.int64) <= max_bytes
    ]
    return (
        examples_df.filter(F.col("rank") <= int(ranks_within_budget[-1]))
        if len(ranks_within_budget)
        else examples_df
    )
