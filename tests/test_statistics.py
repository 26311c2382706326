"""Test medians, sampling and sketches against exact results."""

import random
import statistics
from bisect import bisect_left, bisect_right
from collections import Counter

import pytest
from pyspark.sql import functions as F

from consensa.operators import sketches
from consensa.operators.medians import summarise_with_median
from consensa.operators.sampling import stratified_sample
from consensa.plans import cohorts, estimates
from consensa.sources.tables import literal_table
from tests.builders import rows_of
from tests.comparison import query


@pytest.fixture(params=["awkward_folder", "sample_folder"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


def assert_is_percentile(estimate, sorted_values, percentile):
    n_below = bisect_left(sorted_values, estimate)
    n_at_or_below = bisect_right(sorted_values, estimate)
    assert n_below < n_at_or_below
    assert (
        n_below / len(sorted_values) - 0.002
        <= percentile / 100
        <= n_at_or_below / len(sorted_values) + 0.002
    )


@pytest.mark.parametrize("task_rows", [5, 100_000])
def test_medians_are_exact_after_any_number_of_passes(spark, task_rows):
    rng = random.Random(4)
    groups = {
        "one": [0.5],
        "two": [0.0, 1.0],
        "odd": [rng.random() for _ in range(2_001)],
        "even": [rng.random() for _ in range(2_000)],
        "equal": [0.25] * 50,
        "huddled": [0.0, 1.0] + [0.5 + rng.random() / 1_000 for _ in range(50)],
        "split": [0.0] * 700 + [1.0] * 700,
        "mostly zero": [0.0] * 900 + [rng.random() for _ in range(899)],
    }
    df = literal_table(
        spark,
        [(name, x) for name, xs in groups.items() for x in xs],
        "name string, x double",
    )
    summary = summarise_with_median(
        df.repartition(5), ["name"], "x", task_rows, bins=16
    )
    medians = dict(summary.select("name", "median").collect())
    assert medians == {name: statistics.median(xs) for name, xs in groups.items()}


def test_stratified_sample_is_reproducible_and_unbiased(spark):
    stratum = F.when(F.col("id") < 3, "tiny").when(F.col("id") < 10_003, "large")
    population = spark.range(10_010).withColumn("stratum", stratum)
    sample = rows_of(stratified_sample(population, "id", "stratum", 1_200, seed=1))
    sizes_and_weights = {
        ("tiny", 3, 1.0): 3,
        ("large", 10_000, 10 / 1.2): 1_200,
        (None, 7, 1.0): 7,
    }
    assert Counter(row[1:] for row in sample) == sizes_and_weights
    assert statistics.mean(row[0] for row in sample) == pytest.approx(5_000, abs=350)
    reordered = population.orderBy(F.desc("id")).repartition(3)
    assert sample == rows_of(
        stratified_sample(reordered, "id", "stratum", 1_200, seed=1)
    )
    assert sample != rows_of(
        stratified_sample(population, "id", "stratum", 1_200, seed=2)
    )


def test_conflict_sample_contains_only_eligible_participants(spark, folder):
    eligible = query(
        """-- uses: best_ethnicity
        SELECT participant_id, best_ethnicity_code, count(DISTINCT code),
               count(*) OVER (PARTITION BY best_ethnicity_code)
        FROM coded_reports JOIN usable_codes USING (code) JOIN best_ethnicity USING (participant_id)
        GROUP BY participant_id, best_ethnicity_code HAVING count(DISTINCT code) > 1""",
        folder,
    )
    sample = rows_of(cohorts.conflict_review_sample(spark, folder, size=4))
    assert len({row[0] for row in sample}) == len(sample)
    assert set(sample) <= {(*row, row[3] / min(row[3], 4)) for row in eligible}
    assert Counter(row[1] for row in sample) == {
        code: min(size, 4) for _, code, _, size in eligible
    }


def test_approx_participants_per_code(spark, folder):
    exact = query(
        """-- uses: harmonised_records
        SELECT source, code, count(*), count(DISTINCT participant_id)
        FROM harmonised_records JOIN ethnicity_codes ON code = ethnicity_id
        WHERE participant_id IS NOT NULL GROUP BY CUBE (source, code)""",
        folder,
    )
    estimated = {
        row[:3]: row[3]
        for row in estimates.approx_participants_per_code(spark, folder).collect()
    }
    assert estimated == pytest.approx(
        {row[:3]: row[3] for row in exact}, rel=0.05, abs=2
    )


def test_approx_source_overlap(spark, folder):
    sql = "-- uses: harmonised_records\nSELECT source, list(participant_id) FROM harmonised_records GROUP BY source"
    ids = {source: set(id_list) - {None} for source, id_list in query(sql, folder)}
    estimated = estimates.approx_source_overlap(spark, folder).collect()
    assert sorted(row[:2] for row in estimated) == [
        (a, b) for a in sorted(ids) for b in sorted(ids) if a < b
    ]
    for a, b, n_union, n_intersection in estimated:
        exact = (len(ids[a] | ids[b]), len(ids[a] & ids[b]))
        assert (n_union, n_intersection) == pytest.approx(
            exact, abs=max(0.05 * exact[0], 2)
        )


def test_distinct_count_estimates_are_accurate_at_high_cardinality(spark):
    keys = spark.range(300_000).withColumn("group", F.lit("a"))
    keys = keys.union(spark.range(200_000, 400_000).withColumn("group", F.lit("b")))
    [(_, _, n_union, n_intersection)] = sketches.estimate_pairwise_overlap(
        keys, "group", ["a", "b", "absent"], "id"
    ).collect()
    assert (n_union, n_intersection) == pytest.approx((400_000, 100_000), abs=20_000)
    cube = {
        group: estimate
        for group, _, estimate in sketches.build_distinct_count_cube(
            keys, ["group"], "id"
        ).collect()
    }
    assert cube == pytest.approx({"a": 300_000, "b": 200_000, None: 400_000}, rel=0.05)


def test_approx_record_count_quantiles(spark, folder):
    counts = query(
        """-- uses: harmonised_records
        SELECT source, list(n ORDER BY n)
        FROM (SELECT source, participant_id, count(*) AS n FROM harmonised_records GROUP BY ALL)
        WHERE participant_id IS NOT NULL GROUP BY source""",
        folder,
    )
    estimated = estimates.approx_record_count_quantiles(spark, folder).collect()
    assert len(estimated) == 5 * len(counts)
    for source, percentile, n_participants, max_records, estimate in estimated:
        sorted_counts = dict(counts)[source]
        assert (n_participants, max_records) == (len(sorted_counts), sorted_counts[-1])
        assert_is_percentile(estimate, sorted_counts, percentile)


def test_approx_ancestry_quantiles(spark, folder):
    values = query(
        """-- uses: ancestry_unpivot
        SELECT ancestry, list(prop ORDER BY prop) FROM ancestry_unpivot
        WHERE isfinite(prop) AND prop > 0 GROUP BY ancestry""",
        folder,
    )
    estimated = estimates.approx_ancestry_quantiles(spark, folder).collect()
    assert len(estimated) == 99 * len(values)
    for ancestry, percentile, n_values, estimate in estimated:
        assert n_values == len(dict(values)[ancestry])
        assert_is_percentile(estimate, dict(values)[ancestry], percentile)


def test_approx_heavy_participants(spark, folder):
    counts = query(
        """-- uses: hospital_visits
        SELECT feed, participant_id, (sum(count(*)) OVER (PARTITION BY feed))::BIGINT, count(*)
        FROM hospital_visits WHERE participant_id IS NOT NULL GROUP BY feed, participant_id""",
        folder,
    )
    exact = {row[:3]: row[3] for row in counts}
    estimated = {
        row[:3]: row[3]
        for row in estimates.approx_heavy_participants(spark, folder).collect()
    }
    assert {key for key, n in exact.items() if n >= 0.01 * key[2]} <= set(estimated)
    for key, estimate in estimated.items():
        assert abs(estimate - exact[key]) <= 0.005 * key[2] <= exact[key]


def test_finds_heavy_hitters_in_long_tailed_data(spark):
    key = (
        F.when(F.col("id") % 100 == 0, -1)
        .when(F.col("id") % 250 == 1, -2)
        .otherwise(F.col("id"))
    )
    df = spark.range(400_000, numPartitions=4).select(
        F.lit("feed").alias("group"), key.alias("key")
    )
    [(_, n_rows, heavy_key, estimate)] = sketches.find_heavy_hitters(
        df, "group", "key", share=0.01
    ).collect()
    assert (n_rows, heavy_key, estimate) == (
        400_000,
        -1,
        pytest.approx(4_000, abs=2_000),
    )
