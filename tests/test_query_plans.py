"""Tests for physical plan properties that affect scalability, with automatic broadcast joins disabled."""

import re
from collections.abc import Iterator

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from consensa.operators.feeds import ADMISSIONS, Registry, build_registration_records
from consensa.operators.joins import build_prefilter
from consensa.operators.screening import filter_valid_rows
from consensa.plans import cohorts, estimates, profiling, quality, resolution
from consensa.plans.inputs import Inputs, dropping, generate_scratch_name
from consensa.scratch import materialise
from consensa.session import session_settings
from consensa.store import Store
from consensa.store.database import Database, Load
from consensa.store.loads import FeedTarget
from consensa.store.tables import PARTICIPANTS, REPORTS, RESOLVED, SEED_TABLES
from tests.test_jobs_against_sql import discover_jobs


@pytest.fixture(autouse=True)
def as_on_large_tables(spark) -> Iterator[None]:
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.maxMetadataStringLength": "999",
    }
    with session_settings(spark, settings):
        yield


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def count_shuffles(df: DataFrame) -> int:
    return get_physical_plan(df).count("Exchange hashpartitioning")


@pytest.mark.parametrize(
    "job", discover_jobs(resolution, profiling, quality, cohorts, estimates)
)
def test_plan_has_no_python_udf_cross_join_or_unpartitioned_window(
    spark, empty_folder, job
):
    plan = get_physical_plan(job(spark, empty_folder))
    assert not re.search(
        "Python|Pandas|CartesianProduct|NestedLoop|Exchange rangepartitioning", plan
    )
    assert not re.search(
        r"windowspecdefinition\((specifiedwindowframe|\w+#\w+ (ASC|DESC))", plan
    )


def test_resolution_scans_once_and_partially_aggregates_before_both_shuffles(
    spark, awkward_folder
):
    result_df = resolution.best_ethnicity(spark, awkward_folder)
    plan = get_physical_plan(result_df)
    assert plan.count("reported_ethnicity.parquet") == 1
    assert plan.count("BroadcastHashJoin") == 2
    assert (
        len(re.findall(r"Exchange hashpartitioning.*\n.*partial_", plan))
        == count_shuffles(result_df)
        == 2
    )


def test_lookup_predicate_is_pushed_down(spark, awkward_folder):
    assert "EqualTo(participant_id,007)" in get_physical_plan(
        resolution.best_ethnicity_lookup(spark, awkward_folder, "007")
    )


def test_store_lookups_use_predicate_pushdown_or_bucket_pruning(spark, awkward_folder):
    with dropping(Inputs(spark, awkward_folder).copy_store()) as store:
        assert "EqualTo(participant_id,007)" in get_physical_plan(
            store.resolved().where("participant_id = '007'")
        )
    with dropping(
        Database.create(spark, generate_scratch_name(), buckets=4)
    ) as database:
        database.ensure(RESOLVED)
        bucketed_df = spark.table(f"{database.name}.{RESOLVED.name}")
        assert "SelectedBucketsCount: 1 out of 4" in get_physical_plan(
            bucketed_df.where("participant_id = '007'")
        )


def test_conflict_profile_prunes_unused_columns(spark, awkward_folder):
    plan = get_physical_plan(profiling.conflict_profile(spark, awkward_folder))
    assert not re.search("admidate|apptdate|arrivaldate|provider", plan)


def test_aqe_splits_skewed_registration_join_key(spark):
    join_key = F.when(F.col("id") % 2 == 0, 1).otherwise(F.col("id"))
    forms_df = spark.range(20_000, numPartitions=8).withColumns(
        {
            "participant_identifiers_id": F.md5(F.col("id").cast("string")),
            "ethnicity_id": F.lit("A"),
            **dict.fromkeys(["event_details_id", "subject_id", "message_id"], join_key),
            **dict.fromkeys(["event_date", "metadata_date"], F.timestamp_seconds("id")),
        }
    )
    skew_join_settings = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with session_settings(spark, skew_join_settings):
        records_df = build_registration_records(
            Registry(forms_df, forms_df, forms_df, forms_df)
        )
        assert len(records_df.collect()) == 40_000
    assert get_physical_plan(records_df).count("SortMergeJoin(skew=true)") == 3


def test_merge_shuffles_only_incoming_rows(spark, awkward_folder):
    inputs = Inputs(spark, awkward_folder)
    seed_dfs = {role: inputs.read(table.name) for role, table in SEED_TABLES.items()}
    with dropping(Store.create(spark, generate_scratch_name(), **seed_dfs)) as store:
        load = Load(store.snapshot(), "planned")
        target = FeedTarget.of(store, [ADMISSIONS.source])
        valid_df = filter_valid_rows(target.screen(inputs.read("apc"), ADMISSIONS))
        assert "Not(In(ethnos" in get_physical_plan(valid_df)
        valid_df = materialise(valid_df, "accepted")
        new_reports_df = load.absent(
            REPORTS, valid_df.select(*REPORTS.columns).distinct()
        )
        participants_df = load.beside_stored(
            PARTICIPANTS, target.participants_of(valid_df)
        )
        for merge_df in (new_reports_df, participants_df):
            assert count_shuffles(merge_df) == 1
            assert "Bucketed: true" in get_physical_plan(merge_df)
        assert get_physical_plan(store.resolved()).count("BroadcastHashJoin") == 2
        assert "SortAggregate(key=[participant_id" not in get_physical_plan(
            store.resolved()
        )


@pytest.mark.parametrize(
    ("n_ids", "narrowing"),
    [(20, r"PushedFilters: \[In\(participant_id"), (2000, "LeftSemi")],
)
def test_small_merge_prefilters_stored_rows_before_sorting(
    spark, store, n_ids, narrowing
):
    def make_reports_df(start: int, end: int) -> DataFrame:
        exprs = ["md5(string(id))", "'e-A'", "'s-dams'", "DATE '2001-01-01'"]
        return spark.range(start, end).selectExpr(*exprs).toDF(*REPORTS.columns)

    snapshot = store.apply(
        "filling", lambda load: load.append(REPORTS, make_reports_df(3, 100_000))
    )
    incoming_df = materialise(make_reports_df(0, n_ids), "incoming")
    new_reports_df = Load(snapshot, "planned").absent(
        REPORTS, incoming_df, build_prefilter(incoming_df.select("participant_id"))
    )
    store_sort_subplan = get_physical_plan(new_reports_df).rpartition("Sort [")[2]
    assert "reported_ethnicity_rows" in store_sort_subplan and re.search(
        narrowing, store_sort_subplan
    )
    assert new_reports_df.count() == 3
