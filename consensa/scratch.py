"""Scratch storage for intermediate results that must survive executor loss."""

import re
import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from consensa.errors import ConsensaError

_run_folders: dict[tuple[str, str], str] = {}
_run_folders_lock = threading.Lock()


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path accessible to all executors. Data written there is kept until the application exits."""
    return f"{_get_run_folder(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


def materialise(frame: DataFrame, purpose: str) -> DataFrame:
    """Write ``frame`` to shared scratch storage and read it back, computing it once and truncating its lineage."""
    return _written(frame, new_scratch_path(frame.sparkSession, purpose))


@contextmanager
def materialised(frame: DataFrame, purpose: str) -> Iterator[DataFrame]:
    """Like ``materialise``, but delete the files on exit so that a stream does not leak a copy per micro-batch."""
    folder = new_scratch_path(frame.sparkSession, purpose)
    try:
        yield _written(frame, folder)
    finally:
        file_system, path = resolve_hadoop_path(frame.sparkSession, folder)
        file_system.delete(path, True)


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Persist ``frame`` for a ``with`` block that reuses it; lost partitions are recomputed from its lineage."""
    frame.persist()
    try:
        yield frame
    finally:
        frame.unpersist()


def path_exists(spark: SparkSession, location: str) -> bool:
    """Return whether ``location`` exists, on any Hadoop-compatible file system."""
    file_system, path = resolve_hadoop_path(spark, location)
    return file_system.exists(path)


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match a glob pattern, on any Hadoop-compatible file system."""
    file_system, path = resolve_hadoop_path(spark, pattern)
    return [
        status.getPath().toString() for status in file_system.globStatus(path) or ()
    ]


def is_cluster(spark: SparkSession) -> bool:
    """Return whether Spark is running outside local mode, so executors cannot access the driver's local folders."""
    return not re.match(r"local($|\[)", spark.sparkContext.master)


def _written(frame: DataFrame, folder: str) -> DataFrame:
    frame.write.parquet(folder)
    return frame.sparkSession.read.schema(frame.schema).parquet(folder)


def _get_shared_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if is_cluster(spark):
        raise ConsensaError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return tempfile.gettempdir()


def _get_run_folder(spark: SparkSession) -> str:
    """Return this application's subfolder of the shared root, which is created on first use and deleted on exit."""
    root = _get_shared_root(spark)
    run_key = (spark.sparkContext.applicationId, root)
    with _run_folders_lock:
        if run_key not in _run_folders:
            file_system, path = resolve_hadoop_path(
                spark, f"{root}/consensa-{uuid.uuid4().hex}"
            )
            file_system.mkdirs(path)
            file_system.deleteOnExit(path)
            _run_folders[run_key] = file_system.makeQualified(path).toString()
        return _run_folders[run_key]


def resolve_hadoop_path(spark: SparkSession, location: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` for ``location``."""
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
