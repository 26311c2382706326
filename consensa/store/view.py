"""SQL version of ``resolve``, needed because views are stored as SQL text. It uses the same two aggregations."""

from itertools import product

from consensa.functions.lists import sql_literal
from consensa.operators.policy import (
    CALENDAR_DAYS,
    OTHER,
    SILENT,
    STANDARD_POLICY,
    ResolutionPolicy,
)


def build_resolution_query(
    reports_table: str,
    concepts_table: str,
    *,
    broadcast: bool,
    policy: ResolutionPolicy = STANDARD_POLICY,
) -> str:
    """Build a query that resolves one code per participant. Set ``broadcast`` only if the concepts table is small."""
    source_rank = (
        f"nullif(array_position({sql_literal(policy.sources)}, concept_code), 0)"
    )
    value_rank = (
        f"nullif(array_position({sql_literal(policy.values)}, concept_code), 0)"
    )
    n_candidates = policy.n_candidates
    other_literal = sql_literal(policy.other)
    values_by_candidate = sql_literal(
        [value for _, value in product(policy.sources, policy.values)][::-1]
    )
    return f"""
        WITH ranks AS (
            SELECT uid, {n_candidates} - ({source_rank} - 1) * {len(policy.values)} AS as_source, {value_rank} AS as_value,
                   if(concept_code = {other_literal}, {OTHER}, {SILENT}) AS without_vote
            FROM {concepts_table}),
        candidates AS (
            SELECT {"/*+ BROADCAST(e, s) */" if broadcast else ""}
                   participant_id, source_date, coalesce(s.as_source - e.as_value, e.without_vote) AS candidate
            FROM {reports_table}
            JOIN ranks e ON e.uid = ethnicity_cid
            LEFT JOIN ranks s ON s.uid = source_cid),
        evidence AS (
            SELECT participant_id,
                   candidate + if(candidate < 0, 0, (count(*) * {CALENDAR_DAYS} + unix_date(max(source_date))) * {n_candidates})
                       AS strength
            FROM candidates
            GROUP BY participant_id, candidate)
        SELECT participant_id,
               CASE WHEN max(strength) >= 0 THEN {values_by_candidate}[int(max(strength) % {n_candidates})]
                    WHEN max(strength) = {OTHER} THEN {other_literal}
                    ELSE {sql_literal(policy.unknown)} END AS {policy.result}
        FROM evidence
        GROUP BY participant_id"""
