"""PII detection by bootstrapping, based on Agichtein and Gravano's Snowball (2000), using only DataFrame operations.

The seeds are rule matches and credentials with an unambiguous format. The words around each candidate identifier form
its context patterns, giving a bipartite graph of distinct patterns and values. Each pass scores patterns by the values
they match, then scores values by the trusted patterns, so a value discovered in one pass can support a pattern in the
next. The texts are read once and are never shuffled.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from consensa.llm.arrays import bind_once, exclusive_scan
from consensa.llm.frames import checkpoint_and_clean_shuffles, document_key
from consensa.llm.mentions import (
    is_credential,
    extract_context_patterns,
    extract_mentions,
)
from consensa.operators.joins import find_skewed_keys, salted_join


@dataclass(frozen=True)
class BootstrapConfig:
    """Thresholds for trusting a context pattern.

    A pattern's confidence for a kind is the summed confidence of its values of that kind, divided by one plus its value
    count, where known values count 1 and unknown values ``unknown_weight``. It also needs ``min_support`` distinct
    values of the kind. Semantic drift grows with distance from the seeds, so bootstrapping stops after ``max_passes``.
    """

    min_confidence: float = 0.7
    min_support: int = 5
    unknown_weight: float = 0.25
    max_passes: int = 4


def find_personal_data(
    documents: DataFrame,
    seeds: DataFrame | None = None,
    bootstrap: BootstrapConfig = BootstrapConfig(),
) -> DataFrame:
    """Return ``key``, ``doc_id`` and the PII ``spans`` in each row's whole text, sorted by start and then by kind.

    A span has a ``start`` and an exclusive ``end`` in code points, a ``kind``, a ``confidence`` and ``by_rule``. Rules
    detect email and IP addresses, and card and phone numbers; spans of different kinds may overlap. Every other span is
    a value identified anywhere in the corpus, and overlaps a rule span only if the rule matched part of a key. With
    confidence 1, it is either a ``secret`` detected by format or one of the extra ``seeds`` (``value`` and ``kind``,
    which may be a new kind); below 1, it was discovered by a pattern. Ties between kinds go to the last by name.

    Null and empty texts have no spans. Rows with null or duplicate ids are processed like any other, and duplicate
    texts add no support to a pattern. Empty input returns no rows.
    """
    extracted_df = documents.select(
        document_key(documents).alias("key"),
        extract_mentions(F.col("text")).alias("mentions"),
    )
    scanned_df = checkpoint_and_clean_shuffles(extracted_df, "mentions")
    mentions_df = scanned_df.select("key", F.inline("mentions"))
    credential_kind = F.when(is_credential(F.col("value"), F.col("before")), "secret")
    known_df = mentions_df.select(
        "value", F.coalesce("kind", credential_kind).alias("kind")
    )
    if seeds is not None:
        known_df = known_df.union(seeds.select("value", "kind"))
    identifiers_df = bootstrap_identifiers(mentions_df, known_df, bootstrap)

    candidates_df = mentions_df.filter(F.col("kind").isNull()).select(
        "key", "start", "order", "end", "value"
    )
    learnt_span = F.struct(
        "start", "order", "end", "kind", "confidence", F.lit(False).alias("by_rule")
    )
    learnt_df = (
        salted_join(candidates_df, identifiers_df, "value", "inner")
        .groupBy("key")
        .agg(F.collect_set(learnt_span).alias("learnt"))
    )
    rule_spans = F.transform(
        F.filter("mentions", lambda mention: mention["kind"].isNotNull()),
        _build_rule_span,
    )
    joined_df = scanned_df.select("key", rule_spans.alias("ruled")).join(
        learnt_df, "key", "left"
    )
    sorted_spans = F.sort_array(F.concat("ruled", F.coalesce("learnt", F.array())))
    return joined_df.select(
        "key",
        "key.doc_id",
        F.transform(sorted_spans, lambda span: span.dropFields("order")).alias("spans"),
    )


def bootstrap_identifiers(
    mentions_df: DataFrame,
    seeds: DataFrame,
    bootstrap: BootstrapConfig = BootstrapConfig(),
) -> DataFrame:
    """Expand the ``seeds`` with values discovered in ``mentions_df``, returning ``value``, ``kind`` and ``confidence``."""
    patterns = F.explode(
        extract_context_patterns(F.col("before"), F.col("value"), F.col("after"))
    ).alias("pattern")
    edges_df = checkpoint_and_clean_shuffles(
        mentions_df.select("value", patterns).distinct(), "pattern-graph"
    )
    skewed_keys = find_skewed_keys(edges_df, "value", "pattern")
    unique_seeds_df = (
        seeds.dropna()
        .groupBy("value")
        .agg(F.max("kind").alias("kind"), F.lit(1.0).alias("confidence"))
    )
    known_df = checkpoint_and_clean_shuffles(unique_seeds_df, "identifiers")
    for _ in range(bootstrap.max_passes):
        trusted_df = _select_trusted_patterns(
            salted_join(edges_df, known_df, "value", heavy=skewed_keys["value"]),
            bootstrap,
        )
        extracted_df = salted_join(
            edges_df, trusted_df, "pattern", "inner", heavy=skewed_keys["pattern"]
        ).drop("pattern")
        best_df = (
            known_df.unionByName(extracted_df)
            .groupBy("value")
            .agg(F.max(F.struct("confidence", "kind")).alias("best"))
        )
        previous_df = known_df
        known_df = checkpoint_and_clean_shuffles(
            best_df.select("value", "best.kind", "best.confidence"), "identifiers"
        )
        if known_df.count() == previous_df.count():
            break
    return known_df


def redact_spans(text: Column, spans: Column) -> Column:
    """Replace each of the ``spans`` in the text with its kind in brackets, such as ``[email]``. Null stays null."""

    def build_redacted_text(chars: Column, prev_ends: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            return F.array_join(
                F.slice(chars, start + 1, F.greatest(end - start, F.lit(0))), ""
            )

        def redact_span(span: Column, prev_end: Column) -> Column:
            tag = F.when(
                span["end"] > prev_end, F.concat(F.lit("["), span["kind"], F.lit("]"))
            ).otherwise("")
            return F.concat(slice_text(prev_end, span["start"]), tag)

        suffix = slice_text(F.array_max(spans["end"]), F.size(chars))
        return F.concat(
            F.array_join(F.zip_with(spans, prev_ends, redact_span), ""), suffix
        )

    characters = F.regexp_extract_all(text, F.lit("(?s)."), 0)
    redacted = bind_once(
        characters,
        lambda chars: build_redacted_text(
            chars, exclusive_scan(spans["end"], F.greatest)
        ),
    )
    return F.when(F.size(spans) > 0, redacted).otherwise(text)


def _select_trusted_patterns(
    labelled_df: DataFrame, bootstrap: BootstrapConfig
) -> DataFrame:
    kind_stats_df = labelled_df.groupBy("pattern", "kind").agg(
        F.count("*").alias("support"), F.sum("confidence").alias("mass")
    )
    weight = F.when(F.col("kind").isNull(), bootstrap.unknown_weight).otherwise(1.0)
    scored_df = kind_stats_df.groupBy("pattern").agg(
        # Round so that ties do not depend on the floating-point summation order across tasks.
        F.max(F.struct(F.round("mass", 6).alias("mass"), "kind", "support")).alias(
            "best"
        ),
        (F.sum(weight * F.col("support")) + 1).alias("total"),
    )
    confidence = F.round(F.col("best.mass") / F.col("total"), 6)
    trusted_df = scored_df.filter(
        (F.col("best.support") >= bootstrap.min_support)
        & (confidence >= bootstrap.min_confidence)
    )
    return trusted_df.select("pattern", "best.kind", confidence.alias("confidence"))


def _build_rule_span(mention: Column) -> Column:
    fields = [mention[name].alias(name) for name in ("start", "order", "end", "kind")]
    return F.struct(
        *fields, F.lit(1.0).alias("confidence"), F.lit(True).alias("by_rule")
    )
