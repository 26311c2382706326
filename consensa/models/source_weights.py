"""Iterative weighted voting, where each source's weight is its rate of agreement with the winning codes."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from consensa.codes import USABLE_CODES
from consensa.functions.lists import literal_array
from consensa.models.claims import count_claim_patterns, collect_participant_claims
from consensa.operators.feeds import SOURCE_TAGS
from consensa.scratch import materialise
from consensa.sources.tables import literal_table

# Weights are integers so that sums and ties do not depend on summation order.
FULL_WEIGHT = 1_000_000


class WeightedVoteResult(NamedTuple):
    """Each participant's winning code and score, each source's final weight, and the number of iterations run."""

    winners: DataFrame
    weights: DataFrame
    n_iterations: int


def run_weighted_vote(
    records: DataFrame,
    sources: Sequence[str] = SOURCE_TAGS,
    codes: Sequence[str] = USABLE_CODES,
    max_iterations: int = 20,
) -> WeightedVoteResult:
    """Alternate between selecting winning codes and updating source weights, until convergence or ``max_iterations``.

    A code's score is the total weight of the sources that claim it, with ties broken by the order of ``codes``. A
    source's new weight is the fraction of its claims that match the winning code.
    """
    claims = materialise(
        collect_participant_claims(records, F.col("ethnicity_id"), codes, sources),
        "claims",
    )
    patterns = materialise(count_claim_patterns(claims), "claim-patterns")
    new_weights = [FULL_WEIGHT] * len(sources)
    for n_iterations in range(1, max_iterations + 1):
        weights = new_weights
        weights_by_source = _update_source_weights(patterns, weights)
        new_weights = [
            weights_by_source.get(i, weight) for i, weight in enumerate(weights)
        ]
        if new_weights == weights:
            break
    winners = claims.withColumn("winner", _winning_code(weights)).select(
        "participant_id",
        literal_array(codes)[F.col("winner.code")].alias("ethnicity_code"),
        (-F.col("winner.by_score")).alias("score"),
    )
    weight_rows = [
        (sources[i], weight) for i, weight in sorted(weights_by_source.items())
    ]
    return WeightedVoteResult(
        winners,
        literal_table(records.sparkSession, weight_rows, "source string, weight long"),
        n_iterations,
    )


def _claim_code_index(claim: Column, n_sources: int) -> Column:
    return (claim / n_sources).cast("int")


def _winning_code(weights: Sequence[int]) -> Column:
    n_sources = len(weights)

    def sort_key(claim: Column) -> Column:
        code = _claim_code_index(claim, n_sources)
        matching_claims = F.filter(
            "claims", lambda other: _claim_code_index(other, n_sources) == code
        )
        score = F.aggregate(
            matching_claims,
            F.lit(0).cast("long"),
            lambda acc, x: acc + literal_array(weights)[x % n_sources],
        )
        return F.struct((-score).alias("by_score"), code.alias("code"))

    return F.array_min(F.transform("claims", sort_key))


def _update_source_weights(
    patterns: DataFrame, weights: Sequence[int]
) -> dict[int, int]:
    n_sources = len(weights)
    exploded_claims = patterns.withColumn("winner", _winning_code(weights)).select(
        "n", "winner", F.explode("claims").alias("claim")
    )
    matches_winner = _claim_code_index(F.col("claim"), n_sources) == F.col(
        "winner.code"
    )
    source_counts = exploded_claims.groupBy(F.col("claim") % n_sources).agg(
        F.sum(F.col("n") * matches_winner.cast("int")), F.sum("n")
    )
    return {
        source: FULL_WEIGHT * n_matches // n_claims
        for source, n_matches, n_claims in source_counts.collect()
    }
