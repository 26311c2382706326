"""Entity resolution for people registered under multiple participant ids."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from consensa.operators.joins import find_skewed_keys, salted_join
from consensa.operators.policy import STANDARD_POLICY, ResolutionPolicy
from consensa.operators.resolve import resolve
from consensa.operators.vocabulary import Vocabulary
from consensa.scratch import materialise


def connected_components(edges: DataFrame) -> DataFrame:
    """Reduce (``node``, ``parent``) edges to one edge from each node to its component's root, the smallest node.

    Roots get no row of their own. This is the alternating star algorithm of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014). It never increases the edge count and roughly halves every path in each iteration.
    Each iteration is materialised to truncate the lineage, so losing an executor only affects that iteration.
    """
    oriented_edges = edges.select(
        F.greatest("node", "parent").alias("node"),
        F.least("node", "parent").alias("parent"),
    )
    edges = materialise(
        oriented_edges.filter(F.col("node") != F.col("parent")).distinct(), "links"
    )
    while not _is_star_forest(edges):
        skewed_keys = find_skewed_keys(edges, "node", "parent")
        edges = materialise(
            _small_star(_large_star(edges, skewed_keys["parent"]), skewed_keys["node"]),
            "links",
        )
    return edges


def assign_person_ids(registration: DataFrame) -> DataFrame:
    """Map each registered ``participant_id`` to a ``person_id``, the smallest id connected to it by shared subjects."""
    registrations = registration.select(
        F.col("participant_identifiers_id").alias("node"), "subject_id"
    ).dropna(subset="node")
    subject_links = registrations.dropna()
    # Linking each id only to its subject's smallest id gives the same components as linking every pair.
    id_ranges = subject_links.groupBy("subject_id").agg(
        F.min("node").alias("parent"), F.max("node").alias("last")
    )
    shared_subjects = id_ranges.filter(F.col("parent") != F.col("last")).drop("last")
    roots = connected_components(
        salted_join(subject_links, shared_subjects, "subject_id", "inner")
    )
    ids = registrations.select("node").distinct().join(roots, "node", "left")
    return ids.select(
        F.col("node").alias("participant_id"),
        F.coalesce("parent", "node").alias("person_id"),
    )


def resolve_persons(
    person_ids: DataFrame,
    stored_reports: DataFrame,
    vocabulary: Vocabulary,
    policy: ResolutionPolicy = STANDARD_POLICY,
) -> DataFrame:
    """Add ``n_ids`` to ``person_ids``, along with the code resolved from the stored reports of all the person's ids.

    Reports are deduplicated across a person's ids.
    """
    person_ids = materialise(person_ids, "persons")
    person_reports = (
        salted_join(stored_reports, person_ids, "participant_id", "inner")
        .drop("participant_id")
        .distinct()
    )
    reports = vocabulary.decode_reports(
        person_reports.withColumnRenamed("person_id", "participant_id")
    )
    resolved = resolve(reports, policy).withColumnRenamed("participant_id", "person_id")
    person_summary = (
        person_ids.groupBy("person_id")
        .agg(F.count("*").alias("n_ids"))
        .join(resolved, "person_id", "left")
    )
    return salted_join(person_ids, person_summary, "person_id").select(
        "participant_id", "person_id", "n_ids", policy.result
    )


def _find_min_parents(edges: DataFrame, join_key: str) -> DataFrame:
    return (
        edges.groupBy("node")
        .agg(F.min("parent").alias("smallest"))
        .withColumnRenamed("node", join_key)
    )


def _large_star(edges: DataFrame, skewed_parents: list) -> DataFrame:
    """Replace each edge's parent with that parent's smallest parent, if it has one."""
    joined = salted_join(
        edges, _find_min_parents(edges, "parent"), "parent", heavy=skewed_parents
    )
    return joined.select("node", F.coalesce("smallest", "parent").alias("parent"))


def _small_star(edges: DataFrame, skewed_nodes: list) -> DataFrame:
    """Keep only each node's smallest parent and attach the node's other parents to it."""
    joined = salted_join(
        edges, _find_min_parents(edges, "node"), "node", "inner", heavy=skewed_nodes
    )
    child = F.when(F.col("parent") == F.col("smallest"), F.col("node")).otherwise(
        F.col("parent")
    )
    return joined.select(
        child.alias("node"), F.col("smallest").alias("parent")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every non-root node has exactly one parent and no children."""
    endpoints = edges.select(F.posexplode(F.array("node", "parent")).alias("end", "id"))
    degrees = endpoints.groupBy("id").agg(
        F.count("*").alias("n_links"), F.bool_or(F.col("end") == 0).alias("has_parent")
    )
    return degrees.filter(F.col("has_parent") & (F.col("n_links") > 1)).isEmpty()
