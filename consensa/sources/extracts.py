"""Publish and read extracts: partitioned Parquet datasets that each run fully overwrites."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from consensa.scratch import glob_paths
from consensa.sources.folders import replace_folder

_MAX_FOLDER_NAME_LENGTH = 100


def publish_extract(rows: DataFrame, folder: str, split_by: str) -> str | None:
    """Overwrite ``folder`` with ``rows``, partitioned by ``split_by``.

    Returns the path the previous extract was moved to, if there was one; see ``replace_folder``.
    """
    # Partition paths cannot distinguish null from "" or 007 from 7, so the original column stays in the data files.
    encoded = F.url_encode(split_by)
    partition_value = F.when(
        F.length(encoded) > _MAX_FOLDER_NAME_LENGTH, F.md5(encoded)
    ).otherwise(encoded)

    def write(path: str) -> None:
        rows.withColumn(f"by_{split_by}", partition_value).write.partitionBy(
            f"by_{split_by}"
        ).parquet(path)
        if not glob_paths(rows.sparkSession, f"{path}/by_*"):
            # An empty DataFrame writes no partitions, but readers need a file to infer the schema from.
            rows.limit(0).write.mode("append").parquet(path)

    return replace_folder(rows.sparkSession, folder, write)


def read_extract(spark: SparkSession, folder: str) -> DataFrame:
    """Read the extract published to ``folder``, without the derived partition column."""
    return spark.read.option("recursiveFileLookup", True).parquet(folder)
