"""Cohort totals estimated by multiple imputation of missing super-categories (Rubin, 1987).

Imputed values are used only inside the aggregation. They are never returned or stored, so no individual's code changes.
"""

from collections.abc import Sequence
from statistics import NormalDist

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from consensa.operators import ancestry
from consensa.operators.cohorts import with_resolved_code
from consensa.operators.joins import broadcast_if_small
from consensa.operators.policy import STANDARD_POLICY, ResolutionPolicy
from consensa.operators.resolve import evidence
from consensa.operators.vocabulary import with_labels
from consensa.scratch import materialise
from consensa.sources.tables import literal_table


def build_imputation_frame(
    participants: DataFrame,
    reports: DataFrame,
    samples: DataFrame,
    taxonomy: DataFrame,
    policy: ResolutionPolicy = STANDARD_POLICY,
) -> DataFrame:
    """Every participant's ``ethnicity_supercat``, null if unknown, and the ``stratum`` of what else is known of them.

    A stratum pairs their main predicted ancestry with the super-category that sources without a vote report most.
    Either may be missing. Strata are combinations of short code lists, so their number does not grow with the data.
    """
    is_auxiliary = policy.source_rank().isNull() & policy.value_rank().isNotNull()
    auxiliary_code = F.max(
        F.when(is_auxiliary, F.struct("n_reports", "last_date", "ethnicity_code"))
    )["ethnicity_code"]
    codes = evidence(reports, policy).groupBy("participant_id")
    codes = codes.agg(
        policy.elect().alias(policy.result), auxiliary_code.alias("hearsay_code")
    )
    main_ancestries = ancestry.compute_mean_proportions(
        ancestry.filter_complete_samples(samples)
    )
    main_ancestries = main_ancestries.select(
        "participant_id", ancestry.main_ancestry().alias("main_ancestry")
    )

    cohort = with_resolved_code(participants, codes).join(
        main_ancestries, "participant_id", "left"
    )
    stratum = F.to_json(F.array("main_ancestry", "ethnicity_supercat")).alias("stratum")
    stratified = with_labels(cohort, taxonomy, "hearsay_code").select(
        "participant_id", policy.result, stratum
    )
    return with_labels(stratified, taxonomy, policy.result).select(
        "participant_id", "stratum", "ethnicity_supercat"
    )


def estimate_imputed_totals(
    frame: DataFrame, n_imputations: int = 40, confidence: float = 0.95, seed: int = 0
) -> DataFrame:
    """Return ``n_known``, the ``estimated_total`` and its confidence interval for each super-category.

    ``frame`` is the output of ``build_imputation_frame``. Each imputation draws every stratum's class probabilities from
    their Dirichlet posterior, then samples a class for each participant with a missing value. This assumes values are
    missing at random within a stratum. The whole cohort is counted, so the only uncertainty is the between-imputation
    variance. The totals sum to the number of participants.
    """
    if n_imputations < 2:
        raise ValueError(
            f"an interval takes at least 2 imputations, not {n_imputations}"
        )
    frame = materialise(frame, "imputation-frame")
    observed = frame.groupBy("stratum", "ethnicity_supercat").count().collect()
    strata = sorted({row.stratum for row in observed})
    classes = sorted({row.ethnicity_supercat for row in observed} - {None})
    donor_counts = np.zeros((len(strata), len(classes)))
    for stratum, name, n in observed:
        if name is not None:
            donor_counts[strata.index(stratum), classes.index(name)] = n
    n_unknown = sum(n for _, name, n in observed if name is None)

    known_counts = literal_table(
        frame.sparkSession,
        [(i, name, int(donor_counts[:, i].sum())) for i, name in enumerate(classes)],
        "class_no int, ethnicity_supercat string, n_known long",
    )
    # An imputation has no row for a class it never drew, so divide by n_imputations rather than the row count.
    moments = (
        _impute(
            frame.filter(F.col("ethnicity_supercat").isNull()),
            strata,
            donor_counts,
            n_imputations,
            seed,
        )
        .groupBy("class_no")
        .agg(
            (F.sum("count") / n_imputations).alias("mean"),
            F.sum(F.pow("count", 2)).alias("squares"),
        )
    )
    variance = F.greatest(
        F.col("squares") - n_imputations * F.pow("mean", 2), F.lit(0)
    ) / (n_imputations - 1)
    margin = _student_t_quantile(confidence, n_imputations - 1) * F.sqrt(
        (1 + 1 / n_imputations) * variance
    )
    total = F.col("n_known") + F.col("mean")
    return (
        known_counts.join(moments, "class_no", "left")
        .fillna(0.0, ["mean", "squares"])
        .select(
            "ethnicity_supercat",
            "n_known",
            total.alias("estimated_total"),
            F.greatest(total - margin, "n_known").alias("interval_low"),
            F.least(total + margin, F.col("n_known") + n_unknown).alias(
                "interval_high"
            ),
        )
    )


def _impute(
    missing_df: DataFrame,
    strata: Sequence[str],
    donor_counts: np.ndarray,
    n_imputations: int,
    seed: int,
) -> DataFrame:
    """Impute the missing classes and return the participant ``count`` per ``imputation`` and ``class_no``.

    Each draw is derived from a hash of the participant id, so it is deterministic across retries and repartitioning.
    """
    rng = np.random.default_rng(seed)
    # The prior is one pseudo-count with the overall class distribution. Strata without donors rely on it alone.
    prior = donor_counts.sum(axis=0) / donor_counts.sum()
    cdfs = [
        rng.dirichlet(counts + prior, n_imputations).cumsum(axis=1).tolist()
        for counts in donor_counts
        if prior.size
    ]
    stratum_cdfs = literal_table(
        missing_df.sparkSession,
        zip(strata, cdfs, strict=False),
        "stratum string, by_imputation array<array<double>>",
    )
    threshold_flags = [
        (F.col("chance") >= F.col("steps")[i]).cast("int")
        for i in range(prior.size - 1)
    ]
    return (
        missing_df.join(broadcast_if_small(stratum_cdfs), "stratum")
        .select(
            "participant_id", F.posexplode("by_imputation").alias("imputation", "steps")
        )
        .withColumn(
            "chance",
            F.xxhash64(F.lit(seed), "participant_id", "imputation") / 2.0**64 + 0.5,
        )
        .groupBy("imputation", sum(threshold_flags, F.lit(0)).alias("class_no"))
        .count()
    )


def _student_t_quantile(confidence: float, dof: int) -> float:
    """Approximate the two-sided critical value of Student's t with a series expansion around the normal quantile."""
    z = NormalDist().inv_cdf((1 + confidence) / 2)
    return z + (z**3 + z) / (4 * dof) + (5 * z**5 + 16 * z**3 + 3 * z) / (96 * dof**2)
