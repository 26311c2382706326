"""Incremental line deduplication across documents, using an LSM-style index of sorted runs of line hashes.

A run is a bucketed, sorted Parquet table of 128-bit line hashes and the documents that own them. Each batch aggregates
its lines to one row per hash, sort-merge anti-joins every run, and writes the remaining hashes as a new run. The joins
neither shuffle nor sort the runs. A full level is compacted into one run of the next level, so the number of runs stays
logarithmic. Map-side aggregation reduces even a very frequent line to one row per task before the shuffle.
"""

import re
import uuid
from collections.abc import Iterator, Sequence
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from consensa.functions.lists import sql_literal
from consensa.llm.arrays import bind_once
from consensa.llm.frames import checkpoint_and_clean_shuffles, document_key
from consensa.llm.ragged import to_list_array
from consensa.llm.words import apply_text_udf
from consensa.scratch import glob_paths, new_scratch_path
from consensa.session import session_settings

MIN_CHARS = 10

_HASH_COLUMNS = ["high", "low"]
_RUN_SCHEMA = "high long, low long, owner long"
_RUN_NAME_PATTERN = re.compile(r"level-(\d+)-batches-(\d+)-(\d+)-buckets-(\d+)-\w+$")
# Without this setting Spark ignores the sort order of the buckets and sorts them again.
_SORTED_BUCKET_SCAN_CONF = {"spark.sql.legacy.bucketedTableScan.outputOrdering": "true"}


class IndexRun(NamedTuple):
    """A sorted run of the hashes added by batches ``first`` to ``last``."""

    level: int
    first: int
    last: int
    buckets: int
    path: str


@dataclass(frozen=True)
class LineIndex:
    """A persistent index of line hashes, stored as runs under a shared ``folder``. Supports one writer at a time.

    A run is visible only once its write has committed, so an interrupted batch or compaction can be retried. Nothing
    is deleted: runs superseded by a compaction are read only to replay their batch.
    """

    spark: SparkSession
    folder: str
    fanout: int = 3

    def __post_init__(self):
        if self.fanout < 2:
            raise ValueError("a compaction must merge at least two runs")

    def deduplicate(
        self, documents: DataFrame, batch_id: int, min_chars: int = MIN_CHARS
    ) -> DataFrame:
        """Deduplicate a batch like ``deduplicate_lines``, also dropping lines seen in any earlier batch.

        Batch ids must increase, as they do in ``foreachBatch``. Replaying a batch returns its original result.
        """
        lines_df = checkpoint_and_clean_shuffles(
            _explode_line_hashes(documents, min_chars), "lines"
        )
        return _build_dedup_result(
            documents, _find_duplicate_lines(lines_df, self.add(lines_df, batch_id))
        )

    def add(self, lines_df: DataFrame, batch_id: int) -> DataFrame:
        """Write the batch's run if it is missing, and return it: each new hash with its smallest id as ``owner``."""
        run = next(
            (run for run in self._written() if (run.level, run.first) == (0, batch_id)),
            None,
        )
        if run is None:
            if any(existing.last >= batch_id for existing in self.runs()):
                raise ValueError(f"batch {batch_id} comes after a later one")
            self.compact()
            with self._reading(self.runs()) as run_dfs:
                owners_df = lines_df.groupBy(*_HASH_COLUMNS).agg(
                    F.min("key.doc_id").alias("owner")
                )
                unseen_df = owners_df.repartition(self._buckets(), *_HASH_COLUMNS)
                for run_df in run_dfs:
                    unseen_df = unseen_df.join(
                        run_df.hint("merge"), _HASH_COLUMNS, "left_anti"
                    )
                run = self._write(unseen_df, 0, batch_id, batch_id)
        return self.spark.read.schema(_RUN_SCHEMA).parquet(run.path)

    def compact(self) -> None:
        """Merge the runs of each level that has at least ``fanout`` of them into one run of the next level."""
        level = 0
        while remaining_runs := [run for run in self.runs() if run.level >= level]:
            level_runs = [run for run in remaining_runs if run.level == level]
            level += 1
            if len(level_runs) >= self.fanout:
                merged_df = self.spark.read.schema(_RUN_SCHEMA).parquet(
                    *(run.path for run in level_runs)
                )
                self._write(
                    merged_df.repartition(self._buckets(), *_HASH_COLUMNS),
                    level,
                    level_runs[0].first,
                    level_runs[-1].last,
                )

    def runs(self) -> list[IndexRun]:
        """Return the active runs (those not superseded by a compaction), oldest first."""
        active_runs: list[IndexRun] = []
        for run in sorted(self._written(), key=lambda run: (run.first, -run.level)):
            if not active_runs or run.first > active_runs[-1].last:
                active_runs.append(run)
        return active_runs

    def _written(self) -> list[IndexRun]:
        paths = [
            path.removesuffix("/_SUCCESS")
            for path in glob_paths(self.spark, f"{self.folder}/*/_SUCCESS")
        ]
        return [
            IndexRun(*map(int, match.groups()), path)
            for path in paths
            if (match := _RUN_NAME_PATTERN.search(path))
        ]

    def _buckets(self) -> int:
        """Return the bucket count shared by all runs. The first run takes it from the shuffle partition count."""
        runs = self.runs()
        return (
            runs[0].buckets
            if runs
            else int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        )

    def _write(
        self, hashes_df: DataFrame, level: int, first_batch: int, last_batch: int
    ) -> IndexRun:
        n_buckets = self._buckets()
        path = f"{self.folder}/level-{level}-batches-{first_batch}-{last_batch}-buckets-{n_buckets}-{uuid.uuid4().hex[:12]}"
        with self._table_name() as name:
            hashes_df.write.bucketBy(n_buckets, *_HASH_COLUMNS).sortBy(
                *_HASH_COLUMNS
            ).saveAsTable(name, "parquet", path=path)
        return IndexRun(level, first_batch, last_batch, n_buckets, path)

    @contextmanager
    def _reading(self, runs: Sequence[IndexRun]) -> Iterator[list[DataFrame]]:
        """Temporarily register the runs as tables, since Spark reads bucketing metadata only from the catalog."""
        with ExitStack() as stack:
            stack.enter_context(session_settings(self.spark, _SORTED_BUCKET_SCAN_CONF))
            names = [stack.enter_context(self._table_name()) for _ in runs]
            for name, run in zip(names, runs, strict=True):
                self.spark.sql(f"""CREATE TABLE {name} ({_RUN_SCHEMA}) USING parquet
                        CLUSTERED BY (high, low) SORTED BY (high, low) INTO {run.buckets} BUCKETS
                        LOCATION {sql_literal(run.path)}""")
            yield [self.spark.table(name) for name in names]

    @contextmanager
    def _table_name(self) -> Iterator[str]:
        """Yield a unique name for an external table, and drop the table on exit. Its files are kept."""
        name = f"line_run_{uuid.uuid4().hex}"
        try:
            yield name
        finally:
            self.spark.sql(f"DROP TABLE IF EXISTS {name}")


def deduplicate_lines(
    documents: DataFrame, n_batches: int = 4, min_chars: int = MIN_CHARS
) -> DataFrame:
    """Keep each line only in the smallest ``doc_id`` that contains it, including any repeats within that document.

    Texts are split on line feeds. Lines are compared after stripping ASCII whitespace and lowercasing A-Z; those that
    are then shorter than ``min_chars`` code points are always kept. The corpus is processed through a new index in
    ``n_batches`` id ranges, and the number of batches does not affect the result.

    Returns per row: ``doc_id``, the remaining ``text``, the original ``n_lines``, and ``n_dropped``. A null or empty
    text counts as one empty line and is unchanged. Rows that share an id are treated as one document, as are rows with
    a null id, which sort last. Empty input returns no rows.
    """
    return _build_dedup_result(
        documents, _find_duplicate_lines_batched(documents, n_batches, min_chars)
    )


def remove_duplicate_lines(
    documents: DataFrame, n_batches: int = 4, min_chars: int = MIN_CHARS
) -> DataFrame:
    """Deduplicate ``text`` like ``deduplicate_lines``, keeping all columns and dropping rows that become blank."""
    keyed_df = documents.select(
        document_key(documents).alias("key"), F.struct("*").alias("row")
    )
    joined_df = keyed_df.join(
        _find_duplicate_lines_batched(documents, n_batches, min_chars), "key", "left"
    )
    cleaned_df = joined_df.withColumn(
        "text", _drop_lines(F.col("row.text"), F.col("numbers"))
    )
    filtered_df = cleaned_df.filter(
        F.col("numbers").isNull() | F.col("text").rlike(r"\S")
    )
    return filtered_df.select(
        *[
            name if name == "text" else F.col("row")[name].alias(name)
            for name in documents.columns
        ]
    )


def _find_duplicate_lines_batched(
    documents: DataFrame, n_batches: int, min_chars: int
) -> DataFrame:
    spark = documents.sparkSession
    quantiles = F.lit([i / n_batches for i in range(1, n_batches + 1)])
    upper_bounds = (
        documents.agg(
            F.percentile_approx(F.col("doc_id").cast("long"), quantiles)
        ).first()[0]
        or []
    )
    upper_bounds = sorted(set(upper_bounds[:-1]))
    batch_id = F.coalesce(
        *[
            F.when(F.col("key.doc_id") <= bound, i)
            for i, bound in enumerate(upper_bounds)
        ],
        F.lit(len(upper_bounds)),
    )
    hashed_df = _explode_line_hashes(documents, min_chars).withColumn("batch", batch_id)
    path = new_scratch_path(spark, "lines")
    hashed_df.write.partitionBy("batch").parquet(path)
    lines_df = spark.read.schema(hashed_df.schema).parquet(path)
    index = LineIndex(spark, new_scratch_path(spark, "line-runs"))
    run_dfs = [
        index.add(lines_df.filter(F.col("batch") == i), i)
        for i in range(len(upper_bounds) + 1)
    ]
    return _find_duplicate_lines(lines_df, reduce(DataFrame.union, run_dfs))


def _explode_line_hashes(documents: DataFrame, min_chars: int) -> DataFrame:
    """Return the document ``key``, line ``number`` and hash of every line with at least ``min_chars`` code points."""
    hashes = apply_text_udf(
        lambda texts: _hash_lines(texts, min_chars),
        "array<struct<number:int,high:long,low:long>>",
    )
    return documents.select(document_key(documents).alias("key"), "text").select(
        "key", F.inline(hashes)
    )


def _hash_lines(texts: list[bytes], min_chars: int) -> pa.ListArray:
    line_numbers, digests, offsets = [], [], [0]
    for text in texts:
        for line_number, line in enumerate(text.lower().split(b"\n")):
            normalised = line.strip()
            if (
                len(normalised) >= 4 * min_chars
                or len(normalised.decode(errors="replace")) >= min_chars
            ):
                line_numbers.append(line_number)
                digests.append(xxhash.xxh3_128_digest(normalised))
        offsets.append(len(line_numbers))
    high, low = np.frombuffer(b"".join(digests), "<i8").reshape(-1, 2).T
    return to_list_array(
        pa.StructArray.from_arrays(
            [pa.array(line_numbers, pa.int32()), high, low], ["number", *_HASH_COLUMNS]
        ),
        offsets,
    )


def _find_duplicate_lines(lines_df: DataFrame, owners_df: DataFrame) -> DataFrame:
    """Return per ``key`` the ``numbers`` of lines it does not own. The id in the join key avoids skew on common lines."""
    owners_df = owners_df.toDF("owned_high", "owned_low", "owner")
    is_owner = F.expr("high = owned_high AND low = owned_low AND key.doc_id <=> owner")
    return (
        lines_df.join(owners_df, is_owner, "left_anti")
        .groupBy("key")
        .agg(F.collect_set("number").alias("numbers"))
    )


def _build_dedup_result(documents: DataFrame, duplicates_df: DataFrame) -> DataFrame:
    keyed_df = documents.select("doc_id", "text", document_key(documents).alias("key"))
    return keyed_df.join(duplicates_df, "key", "left").select(
        "doc_id",
        _drop_lines(F.col("text"), F.col("numbers")).alias("text"),
        F.size(F.split(F.coalesce("text", F.lit("")), "\n"))
        .cast("long")
        .alias("n_lines"),
        F.coalesce(F.array_size("numbers"), F.lit(0)).cast("long").alias("n_dropped"),
    )


def _drop_lines(text: Column, line_numbers: Column) -> Column:
    """Remove the lines at ``line_numbers`` from the text, in time linear in its length."""

    def filter_lines(lines: Column) -> Column:
        return F.transform(
            F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), line_numbers),
            lambda i: lines[i],
        )

    return F.when(line_numbers.isNull(), text).otherwise(
        F.array_join(bind_once(F.split(text, "\n"), filter_lines), "\n")
    )
