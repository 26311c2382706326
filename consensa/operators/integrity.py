"""Queries that find violations of uniqueness, foreign key and not-null constraints."""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from consensa.errors import VocabularyError
from consensa.operators.feeds import TableReader, union_by_name
from consensa.operators.screening import validate_entries, validate_participants
from consensa.operators.vocabulary import NATURAL_KEY, Vocabulary


class ForeignKey(NamedTuple):
    """``table.column`` must be null or match a value in ``parent_table.parent_column``."""

    table: str
    column: str
    parent_table: str
    parent_column: str


def find_duplicate_keys(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Return duplicate keys with their row count, ``n_rows``. Keys containing a null are ignored."""
    counts = (
        df.dropna(subset=list(key_cols))
        .groupBy(*key_cols)
        .agg(F.count("*").alias("n_rows"))
    )
    return counts.filter(F.col("n_rows") > 1)


def find_foreign_key_violations(
    read_table: TableReader, foreign_keys: Sequence[ForeignKey]
) -> DataFrame:
    """Return the orphaned values of each foreign key with their row counts.

    Each child table is scanned once for all of its foreign keys, and each parent is joined once for all of its children.
    Values are aggregated before the join, so a skewed value contributes only one row to it.
    """
    parents = list(
        dict.fromkeys((fk.parent_table, fk.parent_column) for fk in foreign_keys)
    )

    def read_child_values(table_name: str) -> DataFrame:
        references = [
            F.struct(
                F.lit(index).alias("constraint"),
                F.lit(parents.index((fk.parent_table, fk.parent_column))).alias(
                    "parent"
                ),
                F.col(fk.column).alias("value"),
            )
            for index, fk in enumerate(foreign_keys)
            if fk.table == table_name
        ]
        return read_table(table_name).select(F.inline(F.array(*references))).dropna()

    child_values = union_by_name(
        read_child_values(name)
        for name in dict.fromkeys(fk.table for fk in foreign_keys)
    )
    parent_values = union_by_name(
        read_table(name).select(
            F.lit(index).alias("parent"), F.col(column).alias("value")
        )
        for index, (name, column) in enumerate(parents)
    )
    value_counts = child_values.groupBy(*child_values.columns).agg(
        F.count("*").alias("n_rows")
    )
    orphans = value_counts.join(parent_values, ["parent", "value"], "left_anti")
    return orphans.select(
        F.lit([fk.table for fk in foreign_keys])[F.col("constraint")].alias(
            "child_table"
        ),
        F.lit([fk.column for fk in foreign_keys])[F.col("constraint")].alias(
            "child_column"
        ),
        F.col("value").alias("missing_value"),
        "n_rows",
    )


def find_null_violations(
    df: DataFrame, id_cols: Sequence[str], required_cols: Mapping[str, str]
) -> DataFrame:
    """Return one row per null in a required column, with ``id_cols``, ``column_name`` and ``raw_value``.

    ``required_cols`` maps each required column to the raw text column it was derived from.
    """
    checks = [
        F.struct(
            F.lit(column).alias("column_name"),
            F.col(raw_col).alias("raw_value"),
            F.isnull(column).alias("fails"),
        )
        for column, raw_col in required_cols.items()
    ]
    return df.select(*id_cols, F.inline(F.array(*checks))).filter("fails").drop("fails")


def find_nested_null_violations(
    records: DataFrame, vocabulary: Vocabulary
) -> DataFrame:
    """Return the required store columns that nested records would leave null, with the ``cause``.

    An ``entry_no`` of 0 refers to the top-level record.
    """
    id_cols = ["record_seq", "entry_no"]
    participants = validate_participants(records, vocabulary).withColumn(
        "entry_no", F.lit(0)
    )
    required_entry_cols = {
        "participant_id": "participant_id",
        "ethnicity_cid": "ethnicity_code",
        "source_cid": "source",
        "source_date": "date_text",
    }
    violations = find_null_violations(
        participants, id_cols, {"id": "id", "programme_cid": "programme"}
    ).unionByName(
        find_null_violations(
            validate_entries(records, vocabulary), id_cols, required_entry_cols
        )
    )
    cause = (
        F.when(F.col("raw_value").isNull(), "missing")
        .when(F.col("column_name") == "source_date", "bad_date")
        .otherwise("unknown_code")
    )
    return violations.withColumn("cause", cause)


def validate_vocabulary(concepts: DataFrame) -> None:
    """Raise ``VocabularyError`` if a uid or natural key (code and code system) is duplicated or contains a null."""
    unique_keys = F.array(F.array(*NATURAL_KEY), F.array("uid"))
    key_counts = (
        concepts.select(F.explode(unique_keys).alias("key")).groupBy("key").count()
    )
    is_invalid = (F.col("count") > 1) | F.exists("key", lambda part: part.isNull())
    invalid_key = key_counts.agg(
        F.max_by("key", F.when(is_invalid, F.size("key")))
    ).first()[0]
    if invalid_key:
        raise VocabularyError(
            f"the concept key {invalid_key} is incomplete or would be held twice"
        )


def count_concept_usage(
    concepts: DataFrame, participants: DataFrame, reports: DataFrame
) -> DataFrame:
    """Count the stored references and distinct referencing participants for every concept, including unused ones."""
    participant_refs = participants.select("id", F.array("group_cid", "programme_cid"))
    report_refs = reports.select(
        "participant_id", F.array("ethnicity_cid", "source_cid")
    )
    references = participant_refs.union(report_refs).toDF("participant_id", "uids")
    counts = (
        references.select("participant_id", F.explode("uids").alias("uid"))
        .groupBy("uid")
        .agg(
            F.count("*").alias("n_references"),
            F.count_distinct("participant_id").alias("n_participants"),
        )
    )
    usage = concepts.join(counts, "uid", "left").fillna(
        0, ["n_references", "n_participants"]
    )
    return usage.select(
        "codesystem", "concept_code", "uid", "n_references", "n_participants"
    )
