"""K-means clustering of samples by predicted ancestry."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from consensa.errors import NotConvergedError
from consensa.functions.lists import literal_array, sql_literal
from consensa.operators.ancestry import filter_complete_samples, proportion_columns
from consensa.scratch import cached
from consensa.sources.schemas import PROPORTION_COLUMNS
from consensa.sources.tables import literal_table

Centroid = list[float]

_SCHEMA = "cluster_no int, centre array<double>"


@dataclass(frozen=True)
class Clusters:
    """A fitted k-means model with one centroid per ancestry, or fewer if there are too few distinct samples."""

    centres: Sequence[Centroid]

    @classmethod
    def fit(
        cls, samples: DataFrame, tolerance: float = 0.002, max_iterations: int = 200
    ) -> "Clusters":
        """Run Lloyd's algorithm on the complete samples until no centroid would move by more than ``tolerance``.

        Centroids are initialised by grouping samples by their largest proportion, which needs no seed and starts close
        to convergence. MLlib's k-means only supports random initialisation, which can merge two rare ancestries.
        """
        with cached(
            filter_complete_samples(samples).select(*proportion_columns())
        ) as points:
            means = _compute_centroids(
                points,
                F.array_position(
                    F.array(*proportion_columns()), F.greatest(*proportion_columns())
                ),
            )
            if not means:
                return cls([])
            for _ in range(max_iterations):
                centroids = _fill_missing_centroids(points, means)
                means = _compute_centroids(
                    points.withColumn("distances", _squared_distances(centroids)),
                    _nearest_centroid(),
                )
                if len(means) == len(centroids) and np.allclose(
                    means, centroids, rtol=0, atol=tolerance
                ):
                    return cls(centroids)
        raise NotConvergedError(
            f"the centres still move by over {tolerance} after {max_iterations} iterations"
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Clusters":
        """Load the centroids written by ``save``."""
        rows = (
            spark.read.schema(_SCHEMA)
            .parquet(path)
            .orderBy("cluster_no")
            .take(len(PROPORTION_COLUMNS))
        )
        return cls([row.centre for row in rows])

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the centroids as Parquet to ``path``, which must not already exist."""
        literal_table(spark, enumerate(self.centres), _SCHEMA).write.parquet(path)

    def assign(self, samples: DataFrame) -> DataFrame:
        """Assign complete samples to the nearest centroid, adding ``cluster_no``, ``centre`` and ``squared_distance``."""
        return (
            filter_complete_samples(samples)
            .withColumn("distances", _squared_distances(self.centres))
            .withColumn("cluster_no", _nearest_centroid())
            .withColumn(
                "centre",
                literal_array(self.centres).cast("array<array<double>>")[
                    F.col("cluster_no")
                ],
            )
            .withColumn("squared_distance", F.array_min("distances"))
            .drop("distances")
        )


def _squared_distances(centroids: Sequence[Centroid]) -> Column:
    def squared_distance_sql(centroid: Centroid) -> str:
        coordinates = zip(PROPORTION_COLUMNS.values(), centroid, strict=True)
        return " + ".join(
            f"pow({name} - {sql_literal(value)}, 2)" for name, value in coordinates
        )

    return F.expr(f"array({', '.join(map(squared_distance_sql, centroids))})").cast(
        "array<double>"
    )


def _nearest_centroid() -> Column:
    return (F.array_position("distances", F.array_min("distances")) - 1).cast("int")


def _compute_centroids(points: DataFrame, group_key: Column) -> list[Centroid]:
    # Round to nine decimals so that reruns do not depend on summation order. Clamp to the min and max so that the
    # centroid of identical points equals them exactly.
    mean = [
        F.least(F.greatest(F.bround(F.avg(x), 9), F.min(x)), F.max(x))
        for x in proportion_columns()
    ]
    return [
        centroid
        for _, centroid in sorted(
            points.groupBy(group_key).agg(F.array(*mean)).collect()
        )
    ]


def _fill_missing_centroids(
    points: DataFrame, centroids: list[Centroid]
) -> list[Centroid]:
    """Replace each missing centroid with the point farthest from the existing centroids."""
    while len(centroids) < len(PROPORTION_COLUMNS):
        distance, point = points.agg(
            F.max(
                F.struct(
                    F.array_min(_squared_distances(centroids)),
                    F.array(*proportion_columns()),
                )
            )
        ).first()[0]
        if distance == 0:
            break
        centroids = [*centroids, point]
    return centroids
