"""Create a store, extend its vocabulary and query it."""

from functools import partial
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from consensa.concurrency import run_concurrently
from consensa.operators.feeds import union_by_name
from consensa.operators.integrity import validate_vocabulary
from consensa.operators.joins import is_broadcastable
from consensa.operators.vocabulary import (
    Vocabulary,
    concept_key,
    create_concepts_df,
    build_standard_concepts,
)
from consensa.store.constraints import check_constraints
from consensa.store.database import Database, Load, Snapshot
from consensa.store.tables import (
    ANCESTRY,
    CONCEPTS,
    CORE_OBJECTS,
    CORE_TABLES,
    PARTICIPANTS,
    REPORTS,
    RESOLVED_VIEW,
)
from consensa.store.view import build_resolution_query


class Store(Database):
    """A database with the four core tables and a view that resolves each participant's reports to one code."""

    @classmethod
    def create(
        cls,
        spark: SparkSession,
        name: str,
        root: str | None = None,
        buckets: int | None = None,
        *,
        concepts: DataFrame | None = None,
        participants: DataFrame | None = None,
        reports: DataFrame | None = None,
        ancestry: DataFrame | None = None,
    ) -> Self:
        """Create a store and seed it with ``concepts``, which defaults to the standard vocabulary.

        To migrate an existing store, pass its concepts (including ``uid``) and its other tables; they are copied
        unchanged. If the name already exists or seeding fails, no partial store is left behind.
        """
        seed_concepts_df = _with_concept_keys(
            build_standard_concepts(spark) if concepts is None else concepts
        )
        validate_vocabulary(seed_concepts_df)

        def stage(load: Load) -> None:
            seed_data = (
                (CONCEPTS, seed_concepts_df),
                (PARTICIPANTS, participants),
                (REPORTS, reports),
                (ANCESTRY, ancestry),
            )
            run_concurrently(
                spark,
                *[
                    partial(load.append, table, df)
                    for table, df in seed_data
                    if df is not None
                ],
            )

        store = super().create(spark, name, root, buckets)
        try:
            store.ensure(*CORE_TABLES)
            store.apply("creation", stage)
            store._define_view()
        except Exception:
            store.drop()
            raise
        return store

    def vocabulary(self) -> Vocabulary:
        """Return the current vocabulary. Concepts are append-only, so its keys remain valid."""
        return Vocabulary(self.snapshot().read(CONCEPTS))

    def add_concepts(self, concepts: DataFrame) -> Snapshot:
        """Add ``concepts`` atomically; nothing is added if any is incomplete, duplicated or already stored."""
        new_concepts_df = _with_concept_keys(concepts)

        def stage(load: Load) -> None:
            validate_vocabulary(load.base.read(CONCEPTS).unionByName(new_concepts_df))
            load.append(CONCEPTS, new_concepts_df)

        snapshot = self.apply("concepts", stage)
        if not is_broadcastable(snapshot.read(CONCEPTS)):
            self._define_view()
        return snapshot

    def add_concept(
        self, concept_code: str, codesystem: str, description: str | None = None
    ) -> Snapshot:
        """Add one concept. Raises ``VocabularyError`` if the code already exists in its code system."""
        return self.add_concepts(
            create_concepts_df(self.spark, [(concept_code, codesystem, description)])
        )

    def resolved(self) -> DataFrame:
        """Return the resolution view: one code per participant with reports, computed from the store at read time."""
        return self.spark.table(f"{self.name}.{RESOLVED_VIEW}")

    def look_up(self, participant_id: str) -> str | None:
        """Return a participant's resolved code, or None if they have no reports."""
        row = (
            self.resolved()
            .filter(F.col("participant_id") == F.lit(participant_id))
            .first()
        )
        return row.best_ethnicity_code if row else None

    def inventory(self) -> DataFrame:
        """List the core objects with their kind, column names and row count.

        Any object that stores rows is reported as a ``table``, although the catalog lists it as a view over its
        committed loads.
        """

        def describe(name: str) -> DataFrame:
            df = self.spark.table(f"{self.name}.{name}")
            has_backing_table = self.spark.catalog.tableExists(
                f"{self.name}.{name}_rows"
            )
            return df.agg(
                F.lit(name).alias("object_name"),
                F.lit("table" if has_backing_table else "view").alias("kind"),
                F.lit(",".join(df.columns)).alias("column_names"),
                F.count("*").alias("n_rows"),
            )

        return union_by_name(describe(name) for name in CORE_OBJECTS)

    def check(self) -> DataFrame:
        """Return the number of violating rows for each core table constraint, evaluated on a single snapshot."""
        snapshot = self.snapshot()
        dfs_by_table = {table.name: snapshot.read(table) for table in CORE_TABLES}
        return check_constraints(lambda name: dfs_by_table[name])

    def _define_view(self) -> None:
        # Spark cannot estimate the vocabulary's size through a view, so measure it here and again when it grows.
        can_broadcast = is_broadcastable(self.snapshot().read(CONCEPTS))
        query = build_resolution_query(
            f"{self.name}.{REPORTS.name}",
            f"{self.name}.{CONCEPTS.name}",
            broadcast=can_broadcast,
        )
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.name}.{RESOLVED_VIEW} AS {query}")


def _with_concept_keys(concepts: DataFrame) -> DataFrame:
    keyed_df = (
        concepts
        if "uid" in concepts.columns
        else concepts.withColumn("uid", concept_key())
    )
    return keyed_df.select(*CONCEPTS.columns)
