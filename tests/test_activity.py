"""Tests for how visits are partitioned when joined to the resolved codes."""

import re

import pytest

from consensa.operators.activity import activity_by_resolved_code, provider_quality
from consensa.operators.joins import estimate_num_partitions
from consensa.plans.inputs import Inputs
from tests.builders import rows_of
from tests.test_query_plans import get_physical_plan
from tests.test_task_sizes import mock_input_size


@pytest.mark.parametrize("operator", [activity_by_resolved_code, provider_quality])
def test_join_partition_count_scales_with_input_size(spark, awkward_folder, operator):
    inputs = Inputs(spark, awkward_folder)
    expected = rows_of(operator(inputs.visits(), inputs.resolved()))
    with mock_input_size(
        240, inputs, "apc", "op", "ae", "reported_ethnicity", "concept", "concept"
    ):
        result_df = operator(inputs.visits(), inputs.resolved())
    assert rows_of(result_df) == expected
    assert re.search(
        r"hashpartitioning\(participant_id#\d+, 30\), REPARTITION_BY_NUM",
        get_physical_plan(result_df),
    )


def test_unknown_input_size_falls_back_to_session_partition_count(spark):
    df = spark.createDataFrame(
        spark.sparkContext.parallelize([("1",)], 1), "participant_id string"
    )
    assert estimate_num_partitions(df) == 8
