"""Coverage and agreement between sources, and co-occurrence of ethnicity codes.

Each job reduces a participant to a pattern of bounded size and then counts participants per pattern.
Pairs are only generated within a pattern, so their number depends on the code lists rather than the data volume.
"""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from consensa.codes import USABLE_CODES
from consensa.functions.ethnicity import is_usable
from consensa.functions.lists import collect_allowed_values, position_in
from consensa.operators.feeds import SOURCE_TAGS
from consensa.operators.vocabulary import filter_categorised_codes, with_labels


def compute_source_coverage(
    records: DataFrame, sources: Sequence[str] = SOURCE_TAGS
) -> DataFrame:
    """Count participants per exact combination of sources, including how many have usable or conflicting codes."""
    participants = (
        records.filter(F.col("participant_id").isNotNull())
        .groupBy("participant_id")
        .agg(
            collect_allowed_values(F.col("source"), sorted(sources)).alias("sources"),
            F.size(collect_allowed_values(F.col("ethnicity_id"), USABLE_CODES)).alias(
                "n_codes"
            ),
        )
    )
    counts = participants.groupBy("sources").agg(
        F.size("sources").alias("n_sources"),
        F.count("*").alias("n_participants"),
        F.count_if(F.col("n_codes") >= 1).alias("n_with_usable"),
        F.count_if(F.col("n_codes") >= 2).alias("n_conflicting"),
    )
    return counts.withColumn("sources", F.array_join("sources", "+"))


def compute_source_agreement(
    records: DataFrame, sources: Sequence[str] = SOURCE_TAGS
) -> DataFrame:
    """Compute the shared participant count, agreement count and Cohen's kappa for each pair of sources.

    Each source contributes its latest usable code per participant. Ties go to the more prevalent code.
    """
    # Pack date and prevalence into a single number so that a hash aggregation can compute the maximum.
    n_codes = len(USABLE_CODES)
    recency_key = F.unix_date("source_date").cast("long") * n_codes - position_in(
        F.col("ethnicity_id"), USABLE_CODES
    )
    latest_keys = {
        name: F.max(F.when(F.col("source") == name, F.col("freshness")))
        for name in sources
    }
    latest_codes = [
        F.pmod(packed_key, n_codes).alias(name)
        for name, packed_key in latest_keys.items()
    ]
    pattern_counts = (
        records.filter(
            F.col("participant_id").isNotNull() & is_usable(F.col("ethnicity_id"))
        )
        .withColumn("freshness", recency_key)
        .groupBy("participant_id")
        .agg(*latest_codes)
        .groupBy(*sources)
        .agg(F.count("*").alias("n"))
    )
    source_pairs = [
        F.struct(
            F.lit(a).alias("source_a"),
            F.lit(b).alias("source_b"),
            F.col(a).alias("a"),
            F.col(b).alias("b"),
        )
        for a, b in combinations(sorted(sources), 2)
    ]
    complete_pairs = pattern_counts.select(
        "n", F.inline(F.array(*source_pairs))
    ).dropna()
    is_a = F.col("side") == 0
    code_counts = (
        complete_pairs.select(
            "*", F.posexplode(F.array("a", "b")).alias("side", "code")
        )
        .groupBy("source_a", "source_b", "code")
        .agg(
            F.sum(F.when(is_a, F.col("n")).otherwise(0)).alias("n_a"),
            F.sum(F.when(~is_a, F.col("n")).otherwise(0)).alias("n_b"),
            F.sum(
                F.when(is_a & (F.col("a") == F.col("b")), F.col("n")).otherwise(0)
            ).alias("n_agree"),
        )
    )
    # Use decimals because products of participant counts overflow a bigint at about three billion participants.
    decimal_type = "decimal(18, 0)"
    totals = code_counts.groupBy("source_a", "source_b").agg(
        F.sum("n_a").alias("n_both"),
        F.sum("n_agree").alias("n_agree"),
        F.sum(F.col("n_a").cast(decimal_type) * F.col("n_b").cast(decimal_type)).alias(
            "by_chance"
        ),
    )
    numerator, denominator = (
        (
            F.col("n_both").cast(decimal_type) * F.col(count_col).cast(decimal_type)
            - F.col("by_chance")
        ).cast("double")
        for count_col in ("n_agree", "n_both")
    )
    return totals.select(
        "source_a",
        "source_b",
        "n_both",
        "n_agree",
        F.try_divide(numerator, denominator).alias("kappa"),
    )


def compute_code_overlap(records: DataFrame, taxonomy: DataFrame) -> DataFrame:
    """Compute participant intersection size, union size and Jaccard index for co-occurring categorised code pairs."""
    categorised = with_labels(
        records.dropna(subset="participant_id"),
        filter_categorised_codes(taxonomy),
        how="inner",
    )
    pattern_counts = (
        categorised.select("participant_id", "ethnicity_id")
        .distinct()
        .groupBy("participant_id")
        .agg(F.sort_array(F.collect_list("ethnicity_id")).alias("codes"))
        .groupBy("codes")
        .agg(F.count("*").alias("n"))
    )
    # Each code is also paired with itself. That pair counts all participants with the code, so it is the code's maximum.
    pair_counts = (
        pattern_counts.select(
            "n", "codes", F.posexplode("codes").alias("place", "code_a")
        )
        .select(
            "n",
            "code_a",
            F.explode(F.slice("codes", F.col("place") + 1, F.size("codes"))).alias(
                "code_b"
            ),
        )
        .groupBy("code_a", "code_b")
        .agg(F.sum("n").alias("n_both"))
    )
    n_a, n_b = (
        F.max("n_both").over(Window.partitionBy(side)) for side in ("code_a", "code_b")
    )
    pairs = pair_counts.withColumn("n_either", n_a + n_b - F.col("n_both")).filter(
        F.col("code_a") != F.col("code_b")
    )
    for side in "ab":
        labelled = with_labels(pairs, taxonomy, f"code_{side}").drop("ethnicity_label")
        pairs = labelled.withColumnRenamed("ethnicity_supercat", f"supercat_{side}")
    return pairs.withColumns(
        {
            "overlap": F.col("n_both") / F.col("n_either"),
            "same_supercat": F.col("supercat_a") == F.col("supercat_b"),
        }
    ).drop("supercat_a", "supercat_b")
