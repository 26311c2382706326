"""Tests that every job expressible in SQL exactly matches its reference query run in DuckDB."""

import inspect
from collections.abc import Callable
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from consensa.operators import joins
from consensa.plans import (
    ancestry,
    cohorts,
    drills,
    loading,
    profiling,
    quality,
    resolution,
    sql,
    streams,
)
from consensa.plans.inputs import drop_lasting
from tests.comparison import assert_matches_sql


def discover_jobs(*modules) -> list[Callable]:
    return [
        job
        for module in modules
        for name, job in inspect.getmembers(module, inspect.isfunction)
        if job.__module__ == module.__name__ and not name.startswith("_")
    ]


# Which participants get sampled is unspecified, so the sampling job has no exact SQL equivalent.
EXACT_JOBS = [
    job
    for job in discover_jobs(
        resolution, profiling, quality, cohorts, ancestry, loading, drills, streams
    )
    if job is not cohorts.conflict_review_sample
]


@pytest.fixture(scope="module")
def comparisons(request, spark, awkward_folder) -> dict[Callable, Future]:
    """Compare the selected jobs concurrently, since each uses only one core on tables this small."""

    def compare(job: Callable) -> None:
        assert_matches_sql(
            job(spark, awkward_folder), sql.load_statement(job.__name__), awkward_folder
        )

    selected_jobs = [
        item.callspec.params["job"]
        for item in request.session.items
        if "comparisons" in item.fixturenames
    ]
    with ThreadPoolExecutor(4) as pool:
        futures = {job: pool.submit(compare, job) for job in selected_jobs}
    drop_lasting()
    return futures


@pytest.mark.parametrize("job", EXACT_JOBS)
def test_matches_sql_on_edge_case_tables(spark, comparisons, job):
    comparisons[job].result()
    assert spark.catalog.listDatabases("consensa_scratch_*") == []


@pytest.mark.parametrize(
    "job",
    [
        resolution.best_ethnicity,
        resolution.outpatient_code_as_of,
        loading.apc_load,
        profiling.harmonised_records,
        profiling.mode_distribution,
        ancestry.ancestry_histogram,
    ],
)
def test_matches_sql_on_sample_tables(spark, sample_folder, job):
    assert_matches_sql(
        job(spark, sample_folder), sql.load_statement(job.__name__), sample_folder
    )


@pytest.mark.parametrize(
    "job",
    [
        resolution.best_ethnicity_lookup,
        resolution.source_policy_sensitivity,
        profiling.category_frequencies,
        profiling.mode_distribution,
        quality.apc_exclusion_counts,
        ancestry.ancestry_histogram,
        loading.all_feeds_load,
    ],
)
def test_matches_sql_on_empty_tables(spark, empty_folder, job):
    assert_matches_sql(
        job(spark, empty_folder), sql.load_statement(job.__name__), empty_folder
    )


@pytest.mark.parametrize(
    "job",
    [
        resolution.outpatient_code_as_of,
        resolution.linked_id_resolution,
        quality.registration_link_audit,
        ancestry.ancestry_sample_checks,
    ],
)
def test_matches_sql_with_lowered_skew_thresholds(
    spark, awkward_folder, monkeypatch, job
):
    for name, value in {
        "HEAVY_SHARE": 0.02,
        "HEAVY_MIN_ROWS": 1,
        "_ONE_TASK_BYTES": 0,
    }.items():
        monkeypatch.setattr(joins, name, value)
    assert_matches_sql(
        job(spark, awkward_folder), sql.load_statement(job.__name__), awkward_folder
    )
