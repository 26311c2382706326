"""Predefined corpus jobs over a directory with ``documents``, ``labels``, ``benchmark`` and ``embeddings`` tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from consensa.llm import (
    decontamination,
    language,
    lines,
    packing,
    quality,
    search,
    sharding,
    similarity,
    toxicity,
)
from consensa.llm.frames import checkpoint_and_clean_shuffles
from consensa.llm.mentions import PII_KINDS
from consensa.llm.personal_data import find_personal_data
from consensa.llm.words import to_utf8_bytes

SEQUENCE_TOKENS = 1024


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a Parquet table from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def find_nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top five neighbours by inner product for each id divisible by 50, with vectors quantised to 1/256."""
    vectors = search.quantise_vectors(read(spark, data_dir, "embeddings"), scale=256)
    return search.search_top_k(vectors.filter(F.col("vec_id") % 50 == 0), vectors, k=5)


def pack_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign document chunks to positions in 1,024-word sequences, with no duplicate source or text in a sequence."""
    return packing.pack_documents(read(spark, data_dir, "documents"), SEQUENCE_TOKENS)


def predict_quality_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's expected grade: 0 (junk), 1 (well-formed but toxic) or 2 (well-formed and non-toxic).

    Documents more likely than not to be grade 1 or higher are kept. One fifth of the ids are ``held_out`` from training.
    """
    documents = read(spark, data_dir, "documents")
    held_out = _in_fold(0, of=5)
    grade = F.when(F.col("quality") == 0, 0).when(
        F.col("quality") == 1, 2 - F.col("toxic")
    )
    ratings = (
        read(spark, data_dir, "labels")
        .filter(~held_out)
        .select("doc_id", grade.alias("grade"))
    )
    model = quality.fit_quality(documents, ratings)
    return quality.grade(documents, model, min_grade=1).withColumn("held_out", held_out)


def detect_pii_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's counts and digest of rule-based PII matches, and all its ``spans`` as kind:start:end.

    Spans not matched by a rule have their kind prefixed with ``likely_``. ``n_learnt`` counts those that were not seeds.
    """

    def format_spans(spans: Column) -> Column:
        def format_span(span: Column) -> Column:
            kind = F.when(span["by_rule"], span["kind"]).otherwise(
                F.concat(F.lit("likely_"), span["kind"])
            )
            return F.concat_ws(":", kind, span["start"], span["end"])

        return F.array_join(F.transform(spans, format_span), ",")

    def count_rule_matches(kind: str) -> Column:
        return (
            F.size(F.filter("ruled", lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    pii_df = find_personal_data(read(spark, data_dir, "documents"))
    return pii_df.withColumn(
        "ruled", F.filter("spans", lambda span: span["by_rule"])
    ).select(
        "doc_id",
        *map(count_rule_matches, PII_KINDS),
        F.sha2(format_spans(F.col("ruled")), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
        F.size(F.filter("spans", lambda span: span["confidence"] < 1))
        .cast("long")
        .alias("n_learnt"),
    )


def predict_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with compression dictionaries. One fifth of the ids are ``held_out`` from training."""
    documents = read(spark, data_dir, "documents")
    held_out = _in_fold(0, of=5)
    predictions_df = language.identify_languages(
        documents, language.fit_dictionaries(documents.filter(~held_out))
    )
    return predictions_df.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "margin", "rejected"
    )


def assign_document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a slot in one of 16 shards balanced by byte size, co-locating identical texts where they fit.

    ``law`` names the balancing metric. Assignments depend on the whole corpus, so ``grown_shard`` (for 17 shards) is null.
    """
    sizes_df = read(spark, data_dir, "documents").select(
        "doc_id",
        (F.length(to_utf8_bytes("text")).cast("long") + 1).alias("size"),
        F.crc32(to_utf8_bytes("text")).alias("text_crc32"),
        F.md5("text").alias("digest"),
    )
    checkpointed_df = checkpoint_and_clean_shuffles(sizes_df, "sizes")
    return sharding.assign_balanced_shards(
        checkpointed_df.drop("digest"),
        sharding.build_group_edges(checkpointed_df, "digest"),
        n_shards=16,
    ).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def compute_toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability, its ``predicted`` label (threshold 0.3) and its nearest example ids.

    The labels for one quarter of the ids are ``held_out`` from training.
    """
    documents = read(spark, data_dir, "documents")
    held_out = _in_fold(2, of=4)
    model = toxicity.fit_toxicity(
        documents, read(spark, data_dir, "labels").filter(~held_out)
    )
    return toxicity.score_toxicity(documents, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (F.col("score") >= 0.3).cast("int").alias("predicted"),
        F.array_join(F.col("evidence.doc_id").cast("array<string>"), ",").alias(
            "evidence"
        ),
    )


def find_benchmark_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words in ten-word benchmark overlaps, with a count and digest of the matching items."""
    overlaps_df = decontamination.find_overlaps(
        read(spark, data_dir, "documents"),
        read(spark, data_dir, "benchmark"),
        window=10,
    )
    item_ids_csv = F.array_join(
        F.sort_array(F.col("item_ids").cast("array<string>")), ","
    )
    return overlaps_df.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(item_ids_csv, 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def summarise_line_deduplication(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's line count, the number of lines seen in earlier documents, and a digest of the remaining text."""
    deduplicated_df = lines.deduplicate_lines(read(spark, data_dir, "documents"))
    return deduplicated_df.select(
        "doc_id",
        "n_lines",
        "n_dropped",
        F.sha2(to_utf8_bytes("text"), 256).alias("kept_sha256"),
    )


def find_near_duplicate_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's five-word shingle count and the lowest id in its connected component at similarity >= 0.8."""
    clusters_df = similarity.cluster_near_duplicates(read(spark, data_dir, "documents"))
    return clusters_df.select("doc_id", "n_shingles", "component_id")


def _in_fold(fold: int, of: int) -> Column:
    """Check whether ``doc_id`` hashes to ``fold``, where ``of`` is the number of folds. Null ids belong to no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % of).eqNullSafe(fold)
