"""Tests that check the models against brute-force implementations and held-out data."""

import math
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from consensa.codes import USABLE_CODES
from consensa.errors import NotConvergedError
from consensa.models.clusters import Clusters
from consensa.models.imputation import estimate_imputed_totals
from consensa.models.raking import rake
from consensa.models.sample_fit import score_declarations
from consensa.models.source_confusion import estimate_confusion_matrices
from consensa.models.source_weights import run_weighted_vote
from consensa.operators.agreement import compute_code_overlap
from consensa.plans.inputs import Inputs
from consensa.sources.tables import literal_table
from tests.builders import make_df, rows_of
from tests.comparison import assert_same_rows, query


def claims_by_participant(column: str, folder: str) -> dict[str, list[tuple[str, str]]]:
    claims = defaultdict(list)
    sql = f"-- uses: harmonised_records\nSELECT DISTINCT participant_id, source, {column} FROM harmonised_records"
    for participant_id, source, value in query(sql, folder):
        if (
            participant_id is not None
            and value is not None
            and (column != "ethnicity_id" or value in USABLE_CODES)
        ):
            claims[participant_id].append((source, value))
    return claims


def brute_force_vote(claims, max_iterations):
    n_claims = Counter(source for votes in claims.values() for source, _ in votes)
    weights = dict.fromkeys(n_claims, 1_000_000)
    for iteration in range(1, max_iterations + 1):
        winners = {}
        for participant_id, votes in claims.items():
            scores = {
                code: sum(weights[s] for s, c in votes if c == code)
                for _, code in votes
            }
            winners[participant_id] = min(
                scores.items(),
                key=lambda entry: (-entry[1], USABLE_CODES.index(entry[0])),
            )
        n_won = Counter(
            source
            for participant_id, votes in claims.items()
            for source, code in votes
            if code == winners[participant_id][0]
        )
        previous_weights, weights = weights, {
            source: 1_000_000 * n_won[source] // n for source, n in n_claims.items()
        }
        if weights == previous_weights or iteration == max_iterations:
            return (
                [
                    (participant_id, *winner)
                    for participant_id, winner in winners.items()
                ],
                weights,
                iteration,
            )


def brute_force_raking(population, n_iterations):
    weights = {row_id: 1.0 for row_id, *_, is_member in population if is_member}
    for _ in range(n_iterations):
        for margin in range(1, len(population[0]) - 1):
            category = {row[0]: row[margin] for row in population}
            target, current = Counter(category.values()), Counter()
            for row_id, weight in weights.items():
                current[category[row_id]] += weight
            weights = {
                row_id: w * target[category[row_id]] / current[category[row_id]]
                for row_id, w in weights.items()
            }
    return list(weights.items())


@pytest.mark.parametrize("limit", [1, 20])
def test_weighted_vote_matches_brute_force_with_ties(spark, awkward_folder, limit):
    winners, weights, n_iterations = brute_force_vote(
        claims_by_participant("ethnicity_id", awkward_folder), limit
    )
    result = run_weighted_vote(
        Inputs(spark, awkward_folder).records(), max_iterations=limit
    )
    assert_same_rows(rows_of(result.winners), winners)
    assert (dict(result.weights.collect()), result.n_iterations) == (
        weights,
        n_iterations,
    )


def test_raking_skips_categories_without_members(spark):
    population = [
        (n, [None, "a", "b"][n % 3], [None, "x", "y", "z"][n * n % 7 % 4], n % 5 < 2)
        for n in range(60)
    ]
    population.append((60, "nobody sequenced", "x", False))
    population_df = literal_table(
        spark, population, "id int, one string, two string, is_member boolean"
    )
    weighted_df = rake(population_df, ["one", "two"], "is_member", sweeps=3)
    assert_same_rows(
        rows_of(weighted_df.select("id", "weight")), brute_force_raking(population, 3)
    )


def test_clustering_raises_if_not_converged(spark, awkward_folder):
    with pytest.raises(NotConvergedError):
        Clusters.fit(
            Inputs(spark, awkward_folder).read("sample_stats"),
            tolerance=0,
            max_iterations=1,
        )


def test_clustering_handles_few_distinct_points(spark):
    points = [
        (1.0, 0.0, 0.0, 0.0, 0.0),
        (2 / 3, 1 / 3, 0.0, 0.0, 0.0),
        (0.5, 0.0, 0.1, 0.1, 0.3),
    ]
    samples_df = make_df(
        spark, "sample_stats", [(None, None, *point) for point in points * 3]
    )
    clusters = Clusters.fit(samples_df)
    assert sorted(map(tuple, clusters.centres)) == sorted(points)
    assert Clusters.fit(samples_df.repartition(4)) == clusters


def test_sample_fit_excludes_scored_participant_from_training(spark):
    samples_df = make_df(
        spark,
        "sample_stats",
        [(str(n), None, 1.0, 0.0, 0.0, 0.0, 0.0) for n in range(30)],
    )

    def get_declared_probability(label: str) -> float:
        declarations = [(str(n), label if n == 0 else "ab"[n % 2]) for n in range(30)]
        declarations_df = literal_table(
            spark, declarations, "participant_id string, declared_supercat string"
        )
        result = score_declarations(samples_df, declarations_df)
        return result.scores.filter("participant_id = '0'").first().declared_probability

    assert get_declared_probability("a") + get_declared_probability(
        "b"
    ) == pytest.approx(1)


def expected_changes(folder: str) -> list[tuple]:
    return query(
        """-- uses: daily_codes
        SELECT participant_id, arg_max(code, day) FILTER (day <= '2014-12-31') AS early, arg_max(code, day) <> early,
               (SELECT count(*) FROM coded_reports r JOIN usable_codes USING (code)
                WHERE r.participant_id = d.participant_id AND source IN ('hes_apc', 'dams')
                  AND source_date <= '2014-12-31')
        FROM daily_codes d GROUP BY participant_id HAVING early IS NOT NULL ORDER BY participant_id""",
        folder,
    )


def test_imputation_recovers_totals_when_missingness_varies_by_stratum(spark):
    in_first_stratum = F.col("id") < 3_000
    true_category = F.when(
        F.col("id") % 10 < F.when(in_first_stratum, 9).otherwise(2), "a"
    ).otherwise("b")
    is_missing = F.pmod(F.hash("id"), F.lit(10)) < F.when(
        in_first_stratum, 1
    ).otherwise(6)
    participants_df = spark.range(6_000).select(
        F.col("id").alias("participant_id"),
        in_first_stratum.cast("string").alias("stratum"),
        F.when(~is_missing, true_category).alias("ethnicity_supercat"),
    )
    totals = rows_of(estimate_imputed_totals(participants_df))
    for (_, _, _, low, high), true_total in zip(totals, [3_300, 2_700], strict=True):
        assert true_total - 150 < low <= true_total <= high < true_total + 150
    assert totals == rows_of(estimate_imputed_totals(participants_df.repartition(3)))


def test_overlap_and_confusion_matrices_handle_large_taxonomy(spark):
    taxonomy_df = spark.range(5000).selectExpr(
        "format_string('%04d', id) AS ethnicity_id",
        "'' AS ethnicity_label",
        "string(id % 3) AS ethnicity_supercat",
    )
    records_df = taxonomy_df.selectExpr(
        "int(ethnicity_id) % 2500 AS participant_id",
        "ethnicity_id",
        "'HES_OP' AS source",
    )
    expected = [(f"{n:04}", f"{n + 2500:04}", 1, 1, 1.0, False) for n in range(2500)]
    assert rows_of(compute_code_overlap(records_df, taxonomy_df)) == expected
    assert (
        estimate_confusion_matrices(records_df, taxonomy_df, iterations=1).count() == 9
    )
