"""Batch and streaming readers for Parquet tables."""

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from consensa.sources.schemas import DESCRIPTIVE_COLUMNS, SCHEMAS, require_columns

# Partition column for tables ingested from databases, which have one subdirectory per source table.
PART_COLUMN = "pulled_from"

# A sentinel for each type that never occurs in real data. Booleans have no unused value to serve as one.
_MISSING_STRING_SENTINEL = r"'\u0000no such column'"
_MISSING_COLUMN_SENTINELS = {
    "string": _MISSING_STRING_SENTINEL,
    "long": "-9223372036854775807L",
    "date": "DATE '-9999-01-01'",
    "timestamp_ntz": "TIMESTAMP_NTZ '-9999-01-01 00:00:00'",
    "array": f"array(named_struct('ethnicity_code', {_MISSING_STRING_SENTINEL}, 'source', '', 'source_date', ''))",
}


@dataclass(frozen=True)
class Tables:
    """Reader for a directory in which each table is a file or subdirectory named ``<name>.parquet``.

    Streams process a backlog in micro-batches of ``bytes_per_batch``, which limits the work lost on failure.
    """

    spark: SparkSession
    folder: str
    bytes_per_batch: int = 256 * 1024**3

    def path(self, name: str) -> str:
        """Return the table's path."""
        return f"{self.folder}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        """Read the full table with its declared schema."""
        return (
            self.spark.read.schema(SCHEMAS[name])
            .parquet(self.path(name))
            .drop(PART_COLUMN)
        )

    def read_checked(self, name: str) -> DataFrame:
        """Like ``read``, but fail if a file lacks a required column, which would otherwise be read as all nulls."""
        require_columns(name, self.spark.read.parquet(self.path(name)).columns)
        return _read_with_column_check(
            name, lambda schema: self.spark.read.schema(schema).parquet(self.path(name))
        ).drop("file")

    def stream(self, name: str, with_file: bool = False) -> DataFrame:
        """Stream the table with its declared schema, reading each new file once and optionally adding its ``file`` path.

        A file that lacks a required column fails its micro-batch, so the stream stops before marking it as processed.
        """
        # By default Spark skips new files whose timestamp is more than a week older than the newest one seen.
        reader = self.spark.readStream.options(
            maxFileAge="36500d", maxBytesPerTrigger=self.bytes_per_batch
        )
        # A plain path must be a directory, whereas a glob can also match a single file.
        df = _read_with_column_check(
            name,
            lambda schema: reader.schema(schema).parquet(
                f"{self.folder}/{{{name}.parquet}}"
            ),
        )
        return df if with_file else df.drop("file")

    def require_in_files(self, name: str, flag_column: str, df: DataFrame) -> None:
        """Fail if a source ``file`` of ``df`` lacks ``flag_column``. Only files where it is all null are opened."""
        for file_path, _ in (
            df.groupBy("file")
            .agg(F.count(flag_column).alias("n"))
            .filter("n = 0")
            .toLocalIterator()
        ):
            require_columns(name, self.spark.read.parquet(unquote(file_path)).columns)


def _read_with_column_check(
    name: str, read_fn: Callable[[StructType], DataFrame]
) -> DataFrame:
    """Read a table with sentinel defaults that Spark fills in for missing columns, and fail if a sentinel is found."""
    schema = StructType.fromDDL(SCHEMAS[name])
    file_path = F.col("_metadata.file_path")
    missing_column_exprs = []
    for field in schema:
        if field.name not in DESCRIPTIVE_COLUMNS and (
            sentinel := _MISSING_COLUMN_SENTINELS.get(field.dataType.typeName())
        ):
            field.metadata = {"EXISTS_DEFAULT": sentinel}
            missing_column_exprs.append(
                F.when(F.col(field.name) == F.expr(sentinel), field.name)
            )
    error_expr = F.raise_error(
        F.concat(
            file_path,
            F.lit(" lacks the columns "),
            F.concat_ws(", ", *missing_column_exprs),
        )
    )
    validated_df = read_fn(schema).filter(
        F.when(F.coalesce(*missing_column_exprs).isNull(), True).otherwise(error_expr)
    )
    return validated_df.select(
        *[F.col(column).alias(column, metadata={}) for column in schema.names],
        file_path.alias("file"),
    )


def literal_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from local rows. Using Arrow gives Spark a size estimate and avoids Python tasks."""
    struct_type = StructType.fromDDL(schema)
    rows = list(rows)
    columns = {
        name: [row[i] for row in rows] for i, name in enumerate(struct_type.names)
    }
    return spark.createDataFrame(pa.table(columns), struct_type)
