"""Integer-encoded (value, source) claims per participant, used as compact input to the iterative source models."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from consensa.functions.lists import collect_indexes, position_in


def collect_participant_claims(
    records: DataFrame, value: Column, values: Sequence[str], sources: Sequence[str]
) -> DataFrame:
    """Collect each participant's distinct ``claims``, encoded as ``value_index * len(sources) + source_index``.

    Records with a null id, or whose value or source is not listed, are dropped.
    """
    claim = (
        (position_in(value, values) - 1) * len(sources)
        + position_in(F.col("source"), sources)
        - 1
    )
    valid_claims = records.select("participant_id", claim.alias("claim")).dropna()
    return valid_claims.groupBy("participant_id").agg(
        collect_indexes(F.col("claim"), len(values) * len(sources)).alias("claims")
    )


def count_claim_patterns(claims: DataFrame) -> DataFrame:
    """Count the participants (``n``) with each distinct set of ``claims``.

    Participants with identical claims get the same result in every iteration, and the number of patterns grows much
    more slowly than the number of participants.
    """
    return claims.groupBy("claims").agg(F.count("*").alias("n"))
