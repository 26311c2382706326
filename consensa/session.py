"""Spark session configuration shared by the CLI and the tests."""

import re
import threading
from collections import Counter
from collections.abc import Iterator, Mapping
from contextlib import ExitStack, contextmanager

from pyspark.sql import SparkSession

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Loads and streams reuse the same few dozen plans, whose generated classes overflow the default codegen cache.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording a Python call site for every column expression costs more than planning most of these jobs.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# An encoded record takes about 10 bytes on disk and up to 20x that in memory during an aggregation or sort, so this
# is close to a million records per task. Spark's default partition sizes suit much wider rows.
TASK_BYTES = 8 * 1024 * 1024
# Doubled because Spark adds a per-file open cost to the scan size, and shuffle data compresses less well than files.
_SMALL_TASK_SETTINGS = {
    "spark.sql.files.maxPartitionBytes": 2 * TASK_BYTES,
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": 2 * TASK_BYTES,
}

_active_context_counts: Counter[SparkSession] = Counter()
_saved_task_sizes: dict[SparkSession, ExitStack] = {}
_contexts_lock = threading.Lock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. Cluster sizing is left to ``spark-submit``."""
    builder = SparkSession.builder.appName("consensa").config(
        map={**DEFAULT_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def small_tasks(spark: SparkSession) -> Iterator[None]:
    """Temporarily cap scan and shuffle partition sizes so that each task can aggregate its rows in memory.

    Sizes are never increased. Contexts may overlap, even across threads; the last to exit restores the original sizes.
    """
    with _contexts_lock:
        if not _active_context_counts[spark]:
            overrides = {
                key: str(size)
                for key, size in _SMALL_TASK_SETTINGS.items()
                if size < _parse_byte_size(spark.conf.get(key))
            }
            _saved_task_sizes[spark] = ExitStack()
            _saved_task_sizes[spark].enter_context(session_settings(spark, overrides))
        _active_context_counts[spark] += 1
    try:
        yield
    finally:
        with _contexts_lock:
            _active_context_counts[spark] -= 1
            if not _active_context_counts[spark]:
                del _active_context_counts[spark]
                _saved_task_sizes.pop(spark).close()


def _parse_byte_size(size: str) -> int:
    number, unit = re.fullmatch(r"(\d+)([kmgtp]?)b?", size.strip().lower()).groups()
    return int(number) * 1024 ** "bkmgtp".index(unit or "b")
