"""Test that loads scale their task count with input size, keeping the data per task bounded."""

from contextlib import AbstractContextManager, ExitStack

import pytest
from pyspark.sql import SparkSession

from consensa.operators.joins import estimate_size_bytes
from consensa.plans.inputs import Inputs, dropping
from consensa.session import session_settings, small_tasks
from consensa.store import loads
from tests.builders import make_df

MEGABYTE = 1024 * 1024
SCAN = "spark.sql.files.maxPartitionBytes"
SHUFFLE = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
SMALL_TASK_SIZES = (str(16 * MEGABYTE), str(16 * MEGABYTE))


def get_task_sizes(spark: SparkSession) -> tuple[str, str]:
    return spark.conf.get(SCAN), spark.conf.get(SHUFFLE)


def mock_input_size(
    megabytes: int, inputs: Inputs, *table_names: str
) -> AbstractContextManager:
    """Temporarily scale Spark's size estimates so that the given tables total `megabytes`."""
    factor = (
        megabytes
        * MEGABYTE
        / sum(estimate_size_bytes(inputs.read(name)) for name in table_names)
    )
    return session_settings(
        inputs.spark, {"spark.sql.sources.fileCompressionFactor": str(factor)}
    )


def test_copied_store_has_one_bucket_per_eight_megabytes(spark, awkward_folder):
    inputs = Inputs(spark, awkward_folder)
    with mock_input_size(6000, inputs, "apc", "concept"):
        store = inputs.copy_store("apc", participants=False, reports=False)
    with dropping(store):
        assert store.buckets == 750


def test_load_uses_small_tasks_and_restores_session_config(spark, store):
    original_sizes = get_task_sizes(spark)
    observed_sizes = []
    df = make_df(spark, "apc", [("1", "A", "2001-01-01")])
    loads.load_hospital_feed(
        store, df, progress=lambda _: observed_sizes.append(get_task_sizes(spark))
    )
    assert observed_sizes == [SMALL_TASK_SIZES, SMALL_TASK_SIZES]
    assert get_task_sizes(spark) == original_sizes


def test_overlapping_small_tasks_contexts_restore_sizes_on_last_exit(spark):
    original_sizes = get_task_sizes(spark)
    with ExitStack() as outer_stack:
        outer_stack.enter_context(small_tasks(spark))
        with small_tasks(spark):
            outer_stack.close()
            assert get_task_sizes(spark) == SMALL_TASK_SIZES
    assert get_task_sizes(spark) == original_sizes


def test_small_tasks_keeps_smaller_sizes_and_restores_config_on_error(spark):
    with session_settings(spark, {SCAN: "1m", SHUFFLE: "1GB"}):
        with pytest.raises(ZeroDivisionError), small_tasks(spark):
            assert get_task_sizes(spark) == ("1m", SMALL_TASK_SIZES[1])
            raise ZeroDivisionError
        assert get_task_sizes(spark) == ("1m", "1GB")
