"""Migrate an external store, remapping its concept keys and keeping only the rows that satisfy every foreign key."""

from contextlib import ExitStack
from functools import partial, reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from consensa.concurrency import run_concurrently
from consensa.operators.ancestry import is_proportion
from consensa.operators.feeds import TableReader, union_by_name
from consensa.operators.integrity import validate_vocabulary
from consensa.operators.joins import broadcast_if_small, salted_join
from consensa.operators.screening import filter_valid_rows
from consensa.operators.vocabulary import concept_key
from consensa.store import loads
from consensa.store.database import Load, Snapshot, Table
from consensa.store.store import Store
from consensa.store.tables import (
    ANCESTRY,
    CONCEPTS,
    FOREIGN_KEYS,
    PARTICIPANTS,
    QUARANTINE,
    REPORTS,
    get_participant_id_column,
)

_MIGRATED_TABLES = (PARTICIPANTS, REPORTS, ANCESTRY)


def migrate(
    concepts_df: DataFrame,
    read_source: TableReader,
    name: str,
    root: str | None = None,
    buckets: int | None = None,
) -> Store:
    """Create the store ``name`` with new keys for ``concepts_df``, and migrate the source tables in one commit.

    A row is quarantined with the first reason that applies: ``no_concept`` if one of its keys is not in the source
    vocabulary, ``no_participant`` if its participant is not migrated, ``bad_prop`` if its proportion is outside [0, 1].
    A key from the wrong code system is accepted, as it would be by a foreign key constraint. The source tables are
    never modified, and the new store is dropped on failure.
    """
    validate_vocabulary(concepts_df)
    key_mapping_df = broadcast_if_small(concepts_df).select(
        "uid", concept_key().alias("new_uid")
    )
    validated_dfs = {
        PARTICIPANTS.name: _remap_concept_keys(
            PARTICIPANTS, read_source(PARTICIPANTS.name), key_mapping_df
        )
    }
    migrated_ids_df = filter_valid_rows(validated_dfs[PARTICIPANTS.name]).select(
        F.col("id").alias("participant_id"), "id"
    )
    participant_error = F.when(F.col("id").isNull(), "no_participant")
    ancestry_error = participant_error.when(~is_proportion(F.col("prop")), "bad_prop")
    for table, error_reason in (
        (REPORTS, participant_error),
        (ANCESTRY, ancestry_error),
    ):
        remapped_df = _remap_concept_keys(
            table,
            salted_join(read_source(table.name), migrated_ids_df, "participant_id"),
            key_mapping_df,
        )
        validated_dfs[table.name] = remapped_df.withColumn(
            "fault", F.coalesce("fault", error_reason)
        )

    def migrate_table(load: Load, table: Table) -> None:
        remapped_columns = {
            column: F.col(f"new_{column}") for column in _get_concept_key_columns(table)
        }
        load.append(
            table,
            filter_valid_rows(validated_dfs[table.name]).withColumns(remapped_columns),
        )

    def stage(load: Load) -> None:
        run_concurrently(
            store.spark,
            *[partial(migrate_table, load, table) for table in _MIGRATED_TABLES],
        )

    store = Store.create(
        concepts_df.sparkSession, name, root, buckets, concepts=concepts_df.drop("uid")
    )
    try:
        with ExitStack() as stack:
            count_contexts = [
                loads.tallied(
                    validated_dfs[table.name],
                    table.columns,
                    get_participant_id_column(table),
                )
                for table in _MIGRATED_TABLES
            ]
            loads.commit(
                store,
                "migration",
                union_by_name(map(stack.enter_context, count_contexts)),
                stage,
                strict=False,
            )
    except Exception:
        store.drop()
        raise
    return store


def summarise_migration(snapshot: Snapshot, source_concepts_df: DataFrame) -> DataFrame:
    """Count rows and participants per key column, ``outcome`` and concept, from the new store and its quarantine."""

    def unpivot_keys(table: Table, df: DataFrame, outcome, n_rows) -> DataFrame:
        id_columns = [
            F.lit(table.name).alias("table_name"),
            F.col(get_participant_id_column(table)).alias("participant_id"),
        ]
        id_columns += [outcome.alias("outcome"), n_rows.alias("n_rows")]
        return df.unpivot(
            id_columns, _get_concept_key_columns(table), "column_name", "uid"
        )

    def read_quarantined_keys(table: Table) -> DataFrame:
        schema = ", ".join(
            f"{column} string"
            for column in (
                get_participant_id_column(table),
                *_get_concept_key_columns(table),
            )
        )
        df = snapshot.read(QUARANTINE).filter(F.col("feed") == table.name)
        df = df.withColumn("row", F.from_json("record", schema)).select(
            "row.*", "reason", "n_copies"
        )
        return unpivot_keys(table, df, F.col("reason"), F.col("n_copies"))

    def join_concepts(df: DataFrame, concepts_df: DataFrame) -> DataFrame:
        return df.join(
            broadcast_if_small(concepts_df).select("uid", "codesystem", "concept_code"),
            "uid",
            "left",
        )

    migrated_df = union_by_name(
        unpivot_keys(table, snapshot.read(table), F.lit("moved"), F.lit(1))
        for table in _MIGRATED_TABLES
    )
    combined_df = union_by_name(
        [
            join_concepts(migrated_df, snapshot.read(CONCEPTS)),
            join_concepts(
                union_by_name(map(read_quarantined_keys, _MIGRATED_TABLES)),
                source_concepts_df,
            ),
        ]
    )
    return combined_df.groupBy(
        "table_name", "column_name", "outcome", "codesystem", "concept_code"
    ).agg(
        F.sum("n_rows").alias("n_rows"),
        F.count_distinct("participant_id").alias("n_participants"),
    )


def _get_concept_key_columns(table: Table) -> list[str]:
    return [
        key.column
        for key in FOREIGN_KEYS
        if (key.table, key.parent_table) == (table.name, CONCEPTS.name)
    ]


def _remap_concept_keys(
    table: Table, df: DataFrame, key_mapping_df: DataFrame
) -> DataFrame:
    """Add a ``new_`` column for each concept key, and set ``fault`` if a non-null key has no matching concept."""
    for column in _get_concept_key_columns(table):
        df = df.join(key_mapping_df.toDF(column, f"new_{column}"), column, "left")
    unmatched_conditions = [
        F.col(column).isNotNull() & F.col(f"new_{column}").isNull()
        for column in _get_concept_key_columns(table)
    ]
    return df.withColumns(
        {
            "feed": F.lit(table.name),
            "fault": F.when(reduce(or_, unmatched_conditions), "no_concept"),
        }
    )
