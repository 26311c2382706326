"""Jobs that analyse the laboratory's predicted ancestry proportions."""

from pyspark.sql import DataFrame, SparkSession

from consensa.operators import ancestry
from consensa.plans.inputs import Inputs


def ancestry_unpivot(spark: SparkSession, folder: str) -> DataFrame:
    """Unpivot the wide sample statistics to one row per sample and ancestry, leaving values unchanged."""
    return ancestry.unpivot_proportions(
        Inputs(spark, folder).read("sample_stats"), "participant_id"
    )


def ancestry_histogram(spark: SparkSession, folder: str, bins: int = 100) -> DataFrame:
    """Compute a histogram of positive proportions, using the same bins for all ancestries so they are comparable."""
    return ancestry.compute_histogram(Inputs(spark, folder).read("sample_stats"), bins)


def ancestry_sample_checks(spark: SparkSession, folder: str) -> DataFrame:
    """Find samples whose proportions are missing, out of range or sum wrongly, or whose donor is null or duplicated."""
    return ancestry.find_invalid_samples(Inputs(spark, folder).read("sample_stats"))


def ancestry_by_ethnicity(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the mean, exact median and range of each predicted ancestry proportion per resolved code."""
    inputs = Inputs(spark, folder)
    summary = ancestry.summarise_by_group(
        inputs.read("sample_stats"), inputs.resolved(), "best_ethnicity_code"
    )
    renames = {"n": "n_participants"} | {
        measure: f"{measure}_prop" for measure in ("mean", "median", "min", "max")
    }
    return summary.withColumnsRenamed(renames)


def ancestry_concordance(
    spark: SparkSession, folder: str, threshold: float = 0.8
) -> DataFrame:
    """Count samples by the donor's self-declared super-category and the ancestry, if any, that meets ``threshold``."""
    inputs = Inputs(spark, folder)
    samples = inputs.read("sample_stats")
    return ancestry.compute_concordance(
        samples, inputs.resolved_with_labels(), "ethnicity_supercat", threshold
    )
