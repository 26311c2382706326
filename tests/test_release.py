"""Tests for the task size settings used when publishing a release."""

from consensa import release
from consensa.plans import cohorts
from consensa.plans.inputs import Inputs
from consensa.sources.extracts import publish_extract
from tests.builders import concepts, rows_of, write_tables
from tests.test_task_sizes import SMALL_TASK_SIZES, get_task_sizes


def test_extracts_are_published_with_small_task_sizes(
    spark, store, tmp_path, monkeypatch
):
    original_sizes = get_task_sizes(spark)
    observed_sizes = []

    def spy_publish_extract(*args, **kwargs):
        observed_sizes.append(get_task_sizes(spark))
        return publish_extract(*args, **kwargs)

    for module in (release, cohorts):
        monkeypatch.setattr(module, "publish_extract", spy_publish_extract)
    inputs = Inputs(
        spark,
        write_tables(
            tmp_path / "tables", concept=concepts(), apc=[("1", "A", "2001-01-01")]
        ),
    )
    output_dirs = str(tmp_path / "extract"), str(tmp_path / "changes")
    release_changes_df = release.publish_release(
        store, inputs.read, inputs.taxonomy(), *output_dirs
    ).changes
    job_changes_df = cohorts.research_release(spark, inputs.folder)
    assert (
        rows_of(release_changes_df)
        == rows_of(job_changes_df)
        == [("1", "joined", None, "A", "100k_ca", "100k")]
    )
    assert observed_sizes == [SMALL_TASK_SIZES] * 3
    assert get_task_sizes(spark) == original_sizes
