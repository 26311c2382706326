"""Per-source confusion matrices over super-categories, estimated without ground truth.

Implements the EM algorithm of Dawid and Skene, "Maximum Likelihood Estimation of Observer Error-Rates Using the EM
Algorithm" (1979), with add-one smoothing.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from consensa.functions.lists import literal_array
from consensa.models.claims import count_claim_patterns, collect_participant_claims
from consensa.operators.feeds import SOURCE_TAGS
from consensa.operators.vocabulary import filter_categorised_codes, with_labels
from consensa.scratch import materialise
from consensa.sources.tables import literal_table

_SCHEMA = "source string, latent_supercat string, reported_supercat string, probability double, prior double"


def estimate_confusion_matrices(
    records: DataFrame,
    taxonomy: DataFrame,
    sources: Sequence[str] = SOURCE_TAGS,
    iterations: int = 10,
) -> DataFrame:
    """Estimate each source's ``probability`` of a reported class given a latent class, and the latent class's ``prior``.

    Sources and classes with no claims are excluded. Each iteration runs one aggregation over the claim patterns.
    """
    spark = records.sparkSession
    # Safe to collect: the result has a row per pair of classes, so it is far larger than this list.
    classes = sorted(
        name
        for (name,) in filter_categorised_codes(taxonomy)
        .select("ethnicity_supercat")
        .distinct()
        .collect()
    )
    claims = collect_participant_claims(
        with_labels(records, taxonomy), F.col("ethnicity_supercat"), classes, sources
    )
    patterns = materialise(count_claim_patterns(claims), "claim-patterns")
    if patterns.isEmpty():
        return literal_table(spark, [], _SCHEMA)

    class_weights = _claims_per_class(len(classes), len(sources))
    for _ in range(iterations):
        # expected_counts[k, s, t] sums the posterior of class t over the participants for whom source s claims class k.
        expected_counts, class_totals = _sum_posteriors(
            patterns, class_weights, len(classes), len(sources)
        )
        observed_classes = np.flatnonzero(expected_counts.sum(axis=(1, 2)))
        prior = class_totals / class_totals.sum()
        probability = (1 + expected_counts) / (
            len(observed_classes) + expected_counts.sum(axis=0)
        )
        class_weights = _unnormalised_posterior(prior, probability)

    rows = [
        (
            sources[s],
            classes[t],
            classes[k],
            float(probability[k, s, t]),
            float(prior[t]),
        )
        for s in np.flatnonzero(expected_counts.sum(axis=(0, 2)))
        for t in observed_classes
        for k in observed_classes
    ]
    return literal_table(spark, rows, _SCHEMA)


def _claims_per_class(n_classes: int, n_sources: int) -> Column:
    return F.transform(
        literal_array(range(n_classes)),
        lambda class_idx: F.size(
            F.filter("claims", lambda claim: F.floor(claim / n_sources) == class_idx)
        ).cast("double"),
    )


def _unnormalised_posterior(prior: np.ndarray, probability: np.ndarray) -> Column:
    """Return prior times likelihood per class, computed in log space and scaled to a maximum of 1 to avoid underflow."""
    log_prior = literal_array(
        np.log(prior, out=np.full_like(prior, -np.inf), where=prior > 0).tolist()
    )
    log_likelihood = literal_array(np.log(probability).reshape(-1, len(prior)).tolist())
    return F.aggregate(
        "claims",
        log_prior,
        lambda acc, claim: F.zip_with(acc, log_likelihood[claim], lambda a, b: a + b),
        lambda log_probs: F.transform(
            log_probs, lambda log_prob: F.exp(log_prob - F.array_max(log_probs))
        ),
    )


def _sum_posteriors(
    patterns: DataFrame, class_weights: Column, n_classes: int, n_sources: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sum the class posteriors over the participants with each claim, and over all participants."""
    sentinel_claim = n_classes * n_sources
    scaled = patterns.withColumn("odds", class_weights).withColumn(
        "scale", F.col("n") / F.aggregate("odds", F.lit(0.0), lambda acc, x: acc + x)
    )
    sums = (
        scaled.select("claims", "scale", F.posexplode("odds").alias("latent", "odds"))
        .withColumn("claim", F.explode(F.array_append("claims", sentinel_claim)))
        .groupBy("claim", "latent")
        .agg(F.sum(F.col("odds") * F.col("scale")))
    )
    totals = np.zeros((sentinel_claim + 1, n_classes))
    for claim, latent, total in sums.collect():
        totals[claim, latent] = total
    return (
        totals[:sentinel_claim].reshape(n_classes, n_sources, n_classes),
        totals[sentinel_claim],
    )
