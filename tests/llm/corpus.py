"""Builders for small test corpora. All texts, addresses and numbers are synthetic."""

import random
from collections.abc import Iterable, Sequence
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from consensa.sources.tables import literal_table
from tests.comparison import to_tuples

# Column names that the operators use internally, plus one that needs quoting.
CLASHING_COLUMNS = (
    "key row size score shard slot rank label block pool piece start length cluster numbers digest verdict vote "
    "spans kind value before found marks turn keep batch n_words component_id dotted.name"
).split()


def make_documents_df(
    spark: SparkSession, rows: Iterable[Sequence], extra_schema: str = ""
) -> DataFrame:
    """Build a multi-partition DataFrame with ``doc_id``, ``text`` and any columns in the ``extra_schema`` DDL."""
    return literal_table(
        spark, rows, ", ".join(filter(None, ["doc_id long, text string", extra_schema]))
    ).repartition(3)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*",
        *[
            F.lit(f"my {name}").alias(name)
            for name in CLASHING_COLUMNS
            if name not in df.columns
        ],
    )


def rows_of(df: DataFrame, *columns: str) -> list[tuple]:
    return to_tuples((df.select(*columns) if columns else df).toArrow())


def generate_random_text(seed, n_words: int, alphabet: str = "abcdefghijklmnop") -> str:
    """Generate a text of random words, deterministic for a given ``seed``."""
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 11))) for _ in range(n_words)
    )


def sample_text_from_vocabulary(seed, n_words: int, vocabulary: Sequence[str]) -> str:
    """Generate a text of words sampled from ``vocabulary``, deterministic for a given ``seed``."""
    return " ".join(random.Random(str(seed)).choices(vocabulary, k=n_words))


def write_input_tables(output_dir: Path, **tables: DataFrame) -> str:
    for table_name, df in tables.items():
        pq.write_table(df.toArrow(), output_dir / f"{table_name}.parquet")
    return str(output_dir)
