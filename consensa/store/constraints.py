"""Constraint checks for store tables. Loads enforce these constraints, but imported tables may violate them."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from consensa.operators.feeds import TableReader, union_by_name
from consensa.operators.integrity import (
    find_foreign_key_violations,
    find_duplicate_keys,
)
from consensa.sources.tables import literal_table
from consensa.store.database import Table
from consensa.store.tables import CONCEPTS, CORE_TABLES, FOREIGN_KEYS, OPTIONAL_COLUMNS

_VIOLATIONS_SCHEMA = (
    "table_name string, constraint_type string, column_names string, n_rows long"
)


def check_constraints(
    read_table: TableReader, tables: Sequence[Table] = CORE_TABLES
) -> DataFrame:
    """Return the violation count (``n_rows``) for each unique, foreign key and not-null constraint on ``tables``."""
    foreign_keys = [
        key for key in FOREIGN_KEYS if key.table in {table.name for table in tables}
    ]
    unique_keys = [
        (CONCEPTS.name, ("uid",)),
        *[(table.name, table.key) for table in tables if table.key],
    ]

    def find_unique_violations(name: str, key: Sequence[str]) -> DataFrame:
        return find_duplicate_keys(read_table(name), key).select(
            F.lit(name), F.lit("unique"), F.lit(",".join(key)), "n_rows"
        )

    def count_null_violations(table: Table) -> DataFrame:
        required_columns = [
            column for column in table.columns if column not in OPTIONAL_COLUMNS
        ]
        null_counts_df = read_table(table.name).agg(
            *[
                F.count_if(F.col(column).isNull()).alias(column)
                for column in required_columns
            ]
        )
        unpivoted_df = null_counts_df.unpivot([], required_columns, "column", "n_rows")
        return unpivoted_df.select(
            F.lit(table.name), F.lit("not_null"), "column", "n_rows"
        )

    zero_counts_df = literal_table(
        read_table(CONCEPTS.name).sparkSession,
        [
            *[(key.table, "foreign_key", key.column, 0) for key in foreign_keys],
            *[(name, "unique", ",".join(key), 0) for name, key in unique_keys],
        ],
        _VIOLATIONS_SCHEMA,
    )
    violation_dfs = [
        find_foreign_key_violations(read_table, foreign_keys).select(
            "child_table", F.lit("foreign_key"), "child_column", "n_rows"
        ),
        *[find_unique_violations(name, key) for name, key in unique_keys],
        *[count_null_violations(table) for table in tables],
    ]
    combined_df = union_by_name(
        [zero_counts_df, *(df.toDF(*zero_counts_df.columns) for df in violation_dfs)]
    )
    return combined_df.groupBy("table_name", "constraint_type", "column_names").agg(
        F.sum("n_rows").alias("n_rows")
    )
