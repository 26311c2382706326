"""Shared fixtures. ``TEST_DATA_DIR`` must point to the directory containing the sample tables."""

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from consensa.plans.inputs import dropping, generate_scratch_name
from consensa.session import build_session
from consensa.store import Store
from tests.builders import generate_edge_case_tables, concepts, make_df, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    temp_dir = tmp_path_factory.mktemp("spark")
    return build_session(
        "local[*, 2]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.leafNodeDefaultParallelism": "2",
            "spark.checkpoint.dir": str(temp_dir / "checkpoints"),
            "spark.sql.warehouse.dir": str(temp_dir / "warehouse"),
            # Results must not depend on the session time zone, so use one with a large UTC offset.
            "spark.sql.session.timeZone": "Pacific/Auckland",
            "spark.ui.showConsoleProgress": "false",
            "spark.log.level": "ERROR",
            "spark.driver.memory": "4g",
            # Disable per-session class loaders and the optimising JIT compiler to speed up the many small queries.
            "spark.sql.artifact.isolation.enabled": "false",
            "spark.driver.extraJavaOptions": (
                f"-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -Dderby.stream.error.file={temp_dir}/derby.log"
            ),
        },
    )


@pytest.fixture(scope="session")
def sample_folder() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_folder(
    spark: SparkSession, tmp_path_factory: pytest.TempPathFactory
) -> str:
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_folder(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"), concept=concepts())


@pytest.fixture
def store(spark: SparkSession) -> Iterator[Store]:
    """Yield a store seeded with only the test vocabulary."""
    with dropping(
        Store.create(
            spark,
            generate_scratch_name(),
            buckets=2,
            concepts=make_df(spark, "concept", concepts()),
        )
    ) as temp_store:
        yield temp_store
