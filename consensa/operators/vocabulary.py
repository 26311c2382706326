"""Controlled vocabulary lookups that map codes to concept keys and back."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from consensa.codes import ETHNICITY_SYSTEM, STANDARD_CATEGORIES, STANDARD_CONCEPTS
from consensa.errors import VocabularyError
from consensa.operators.joins import broadcast_if_small
from consensa.sources.tables import literal_table

NATURAL_KEY = ("concept_code", "codesystem")


class Vocabulary:
    """Lookups against a ``concept`` table that is unique on both ``uid`` and the (code, code system) pair."""

    def __init__(self, concepts: DataFrame):
        self.concepts = concepts
        self._lookup = broadcast_if_small(concepts)

    def system(self, codesystem: str) -> DataFrame:
        """Return the concepts in one code system."""
        return self.concepts.filter(F.col("codesystem") == codesystem)

    def encode(
        self, df: DataFrame, code_col: str, codesystem: str, key_col: str
    ) -> DataFrame:
        """Add the concept key for ``code_col`` as ``key_col``, which is null if the code is not in the code system."""
        keys = self._lookup.filter(F.col("codesystem") == codesystem)
        return df.join(
            keys.select(
                F.col("concept_code").alias(code_col), F.col("uid").alias(key_col)
            ),
            code_col,
            "left",
        )

    def decode(
        self,
        df: DataFrame,
        key_col: str,
        code_col: str,
        label_col: str | None = None,
        how: str = "left",
    ) -> DataFrame:
        """Add the code for ``key_col`` as ``code_col`` and, optionally, its description as ``label_col``."""
        columns = [F.col("uid").alias(key_col), F.col("concept_code").alias(code_col)]
        if label_col:
            columns.append(F.col("description").alias(label_col))
        return df.join(self._lookup.select(*columns), key_col, how)

    def decode_reports(self, stored_reports: DataFrame) -> DataFrame:
        """Replace the concept keys in stored reports with their codes.

        Reports with an unmatched ethnicity key carry no information and are dropped; an unmatched source becomes null.
        """
        reports = self.decode(
            stored_reports,
            "ethnicity_cid",
            "ethnicity_code",
            "ethnicity_label",
            how="inner",
        )
        reports = self.decode(reports, "source_cid", "source")
        return reports.select(
            "participant_id",
            "ethnicity_code",
            "ethnicity_label",
            "source",
            "source_date",
        )

    def taxonomy(self) -> DataFrame:
        """Return each ethnicity code's label and super-category. Requires a ``supercategory`` column."""
        return self.system(ETHNICITY_SYSTEM).select(
            F.col("concept_code").alias("ethnicity_id"),
            F.col("description").alias("ethnicity_label"),
            F.col("supercategory").alias("ethnicity_supercat"),
        )

    def system_sizes(self, codesystems: Sequence[str]) -> DataFrame:
        """Count the codes in each of ``codesystems``, including a row for code systems with no codes."""
        requested = literal_table(
            self.concepts.sparkSession,
            [[name] for name in codesystems],
            "codesystem string",
        )
        existing = self.concepts.filter(F.col("codesystem").isin(list(codesystems)))
        by_system = existing.unionByName(requested, allowMissingColumns=True).groupBy(
            "codesystem"
        )
        sizes = by_system.agg(F.count("uid").alias("n_codes"))
        return sizes.withColumn("is_missing", F.col("n_codes") == 0)

    def require(
        self, codesystems: Sequence[str] = (), codes: Sequence[tuple[str, str]] = ()
    ) -> dict[tuple[str, str], str]:
        """Return the key of each ``(codesystem, code)``; raise if one is missing or any of ``codesystems`` is empty."""
        requested_code = F.when(
            F.col("concept_code").isin([code for _, code in codes]),
            F.col("concept_code"),
        )
        matches = (
            self.concepts.filter(
                F.col("codesystem").isin(
                    [*codesystems, *(system for system, _ in codes)]
                )
            )
            .groupBy("codesystem", requested_code)
            .agg(F.min("uid"))
        )
        keys = {(system, code): uid for system, code, uid in matches.collect()}
        non_empty_systems = {system for system, _ in keys}
        missing = [
            f"any code of {system}"
            for system in codesystems
            if system not in non_empty_systems
        ]
        missing += [
            f"{system} {code}" for system, code in codes if (system, code) not in keys
        ]
        if missing:
            raise VocabularyError(f"the vocabulary lacks {', '.join(missing)}")
        return {pair: keys[pair] for pair in codes}


def concept_key() -> Column:
    """Return a UUID-formatted key hashed from the code and code system, so it is deterministic across task retries."""
    digest = F.md5(F.to_json(F.array(*NATURAL_KEY)))
    return F.regexp_replace(digest, "(.{8})(.{4})(.{4})(.{4})(.{12})", "$1-$2-$3-$4-$5")


def create_concepts_df(
    spark: SparkSession, concepts: Iterable[tuple[str, str, str | None]]
) -> DataFrame:
    """Create a DataFrame of concepts, without keys, from (code, code system, description) tuples."""
    return literal_table(
        spark, concepts, "concept_code string, codesystem string, description string"
    )


def build_standard_concepts(spark: SparkSession) -> DataFrame:
    """Build the default vocabulary for a new store."""
    categories = [
        (code, ETHNICITY_SYSTEM, label) for code, label, _ in STANDARD_CATEGORIES
    ]
    return create_concepts_df(spark, [*STANDARD_CONCEPTS, *categories])


def build_standard_taxonomy(spark: SparkSession) -> DataFrame:
    """Build a lookup table of labels and super-categories for the standard ethnicity codes."""
    schema = "ethnicity_id string, ethnicity_label string, ethnicity_supercat string"
    return literal_table(spark, STANDARD_CATEGORIES, schema)


def with_labels(
    df: DataFrame,
    taxonomy: DataFrame,
    code_col: str = "ethnicity_id",
    how: str = "left",
) -> DataFrame:
    """Add ``ethnicity_label`` and ``ethnicity_supercat``. Unmapped codes get nulls, or drop out of an inner join."""
    labels = broadcast_if_small(taxonomy).withColumnRenamed("ethnicity_id", code_col)
    return df.join(labels, code_col, how).select(
        *df.columns, "ethnicity_label", "ethnicity_supercat"
    )


def filter_categorised_codes(taxonomy: DataFrame) -> DataFrame:
    """Return the taxonomy rows that have both a code and a super-category."""
    return taxonomy.dropna(subset=["ethnicity_id", "ethnicity_supercat"])
