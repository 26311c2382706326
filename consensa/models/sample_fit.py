"""Score how well a participant's samples fit their self-declared super-category.

A poor fit suggests a sample mix-up. It is not evidence against the declaration, which is never changed.
"""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from consensa.codes import ANCESTRIES
from consensa.models.validation import Scored, fold_of
from consensa.operators.ancestry import (
    filter_complete_samples,
    compute_mean_proportions,
    proportion_columns,
)
from consensa.operators.joins import broadcast_if_small
from consensa.scratch import materialise
from consensa.sources.tables import literal_table

# Hierarchical grid over ancestry proportions. The levels are the largest ancestry, its share in bins of 0.25, the second
# ancestry (if it reaches _NOTABLE_SHARE), and the largest share refined to bins of 0.05.
_GRID_SHAPE = (len(ANCESTRIES), 4, len(ANCESTRIES), 5)
_NOTABLE_SHARE = 0.15


def score_declarations(
    samples: DataFrame, declared: DataFrame, n_folds: int = 10, smoothing: float = 10.0
) -> Scored:
    """Return the predicted class and the declared class's probability for each participant with complete samples and a
    ``declared_supercat``. The metric is accuracy; the baseline predicts the majority class for each largest ancestry.

    The model uses class frequencies in nested regions, each smoothed towards its parent region with ``smoothing``
    pseudo-counts. Mixed backgrounds lie between single-ancestry ones, so regions fit better than linear decision
    boundaries. Because the model is count-based, one aggregation trains all folds: each subtracts its own counts.
    """
    features = compute_mean_proportions(filter_complete_samples(samples)).join(
        declared.dropna(), "participant_id"
    )
    binned = features.select(
        "participant_id",
        "declared_supercat",
        fold_of("participant_id", n_folds).alias("fold"),
        _region_index().alias("region"),
    )
    binned = materialise(binned, "sample-regions")
    cell_keys = ["fold", "region", "declared_supercat"]
    observed = binned.groupBy(*cell_keys).count().collect()

    classes = sorted({row.declared_supercat for row in observed})
    counts = np.zeros((n_folds, np.prod(_GRID_SHAPE), max(len(classes), 1)))
    for fold, region, name, n in observed:
        counts[fold, region, classes.index(name)] = n
    probability = _held_out_probabilities(counts, smoothing)
    predicted = probability.argmax(axis=-1)

    predictions = literal_table(
        samples.sparkSession,
        [
            (
                fold,
                region,
                name,
                classes[predicted[fold, region]],
                probability[fold, region, classes.index(name)],
            )
            for fold, region, name, _ in observed
        ],
        "fold int, region int, declared_supercat string, expected_supercat string, declared_probability double",
    )
    scores = binned.join(broadcast_if_small(predictions), cell_keys).select(
        "participant_id",
        "declared_supercat",
        "expected_supercat",
        "declared_probability",
    )
    if not observed:
        return Scored(scores, None, None)
    n_correct = np.take_along_axis(counts, predicted[..., None], axis=-1).sum()
    by_largest_ancestry = counts.reshape(
        n_folds, len(ANCESTRIES), -1, len(classes)
    ).sum(axis=(0, 2))
    return Scored(
        scores,
        float(n_correct / counts.sum()),
        float(by_largest_ancestry.max(axis=1).sum() / counts.sum()),
    )


def _region_index() -> Column:
    """Return the row-major index of a participant's finest region in ``_GRID_SHAPE``."""
    shares = [
        F.struct((-x).alias("by_share"), F.lit(i).alias("at"))
        for i, x in enumerate(proportion_columns())
    ]
    ranked = F.sort_array(F.array(*shares))
    largest, second = ranked[0], ranked[1]
    _, n_coarse, _, n_fine = _GRID_SHAPE
    share_bin = F.least(
        F.floor(-largest["by_share"] * n_coarse * n_fine), F.lit(n_coarse * n_fine - 1)
    )
    secondary_idx = F.when(
        -second["by_share"] >= _NOTABLE_SHARE, second["at"]
    ).otherwise(largest["at"])
    region = F.lit(0)
    for size, coordinate in zip(
        _GRID_SHAPE,
        (largest["at"], F.floor(share_bin / n_fine), secondary_idx, share_bin % n_fine),
        strict=True,
    ):
        region = region * size + coordinate
    return region.cast("int")


def _held_out_probabilities(counts: np.ndarray, smoothing: float) -> np.ndarray:
    """Return class probabilities by fold and region, each estimated from the other folds' ``counts``."""
    n_folds, _, n_classes = counts.shape
    train_counts = (counts.sum(axis=0) - counts).reshape(
        n_folds, *_GRID_SHAPE, n_classes
    )
    probability = np.full(n_classes, 1 / n_classes)
    for depth in range(len(_GRID_SHAPE) + 1):
        region_counts = train_counts.sum(
            axis=tuple(range(depth + 1, len(_GRID_SHAPE) + 1)), keepdims=True
        )
        probability = (region_counts + smoothing * probability) / (
            region_counts.sum(axis=-1, keepdims=True) + smoothing
        )
    return probability.reshape(counts.shape)
