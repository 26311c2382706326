"""Backfill a store from a feed's deliveries, accepting or rejecting each delivery as a whole."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from consensa.operators.feeds import ADMISSIONS, HospitalFeed, union_by_name
from consensa.operators.joins import broadcast_if_small
from consensa.operators.screening import (
    ERROR_REASONS,
    EnrolmentDefaults,
    validate_visits,
)
from consensa.scratch import materialise, materialised
from consensa.store.database import Load
from consensa.store.loads import FeedTarget
from consensa.store.store import Store
from consensa.store.tables import DELIVERIES, PARTICIPANTS, REPORTS


def backfill_deliveries(
    store: Store,
    df: DataFrame,
    feed: HospitalFeed = ADMISSIONS,
    enrolment: EnrolmentDefaults = EnrolmentDefaults(),
) -> DataFrame:
    """Merge every delivery that has no invalid rows, and return the store's delivery log for the feed.

    A delivery is the set of rows that share a ``delivered_at``, ordered with nulls last. Loading deliveries one by one
    would scan the store once for each, so they are merged in one pass and one commit. Each new report is attributed to
    the earliest accepted delivery that contains it, which gives the same data and counts. The backfill is idempotent.
    """
    target = FeedTarget.of(store, [feed.source], enrolment)
    validated_df = validate_visits(df, target.vocabulary, feed).withColumn(
        "is_bad", F.col("fault").isin(*ERROR_REASONS)
    )
    source_cid = F.lit(target.source_keys[feed.source]).alias("source_cid")
    report = F.when(
        F.col("fault").isNull(),
        F.struct("participant_id", "ethnicity_cid", source_cid, "source_date"),
    )
    counts_df = materialise(
        validated_df.groupBy("delivered_at", "is_bad", report.alias("report")).count(),
        "tally",
    )
    n_bad = F.sum(F.when(F.col("is_bad"), F.col("count")).otherwise(0)).alias("n_bad")
    stats_df = materialise(
        counts_df.groupBy("delivered_at").agg(F.sum("count").alias("n_rows"), n_bad),
        "deliveries",
    )
    rejected_df = (
        broadcast_if_small(stats_df)
        .filter("n_bad > 0")
        .select(F.col("delivered_at").alias("refused_at"))
    )
    is_rejected = F.col("delivered_at").eqNullSafe(F.col("refused_at"))
    accepted_df = (
        counts_df.dropna(subset="report")
        .select("delivered_at", "report.*")
        .join(rejected_df, is_rejected, "left_anti")
    )
    first_seen_df = accepted_df.groupBy(*REPORTS.key).agg(
        F.min("delivered_at").alias("delivered_at")
    )
    feed_filter = F.col("feed") == feed.table

    def stage(load: Load) -> None:
        load.upsert(PARTICIPANTS, target.participants_of(accepted_df))
        with materialised(
            load.absent(REPORTS, first_seen_df), "new-reports"
        ) as new_reports_df:
            new_inserts_df = new_reports_df.select(
                "delivered_at", F.lit(1).alias("n_inserted")
            )
            prior_inserts_df = (
                load.base.read(DELIVERIES)
                .filter(feed_filter)
                .select("delivered_at", "n_inserted")
            )
            load.upsert(
                DELIVERIES,
                _compute_delivery_outcomes(
                    union_by_name([stats_df, new_inserts_df, prior_inserts_df]), feed
                ),
            )
            load.append(REPORTS, new_reports_df)

    store.ensure(DELIVERIES)
    return (
        store.apply(f"{feed.table} deliveries", stage)
        .read(DELIVERIES)
        .filter(feed_filter)
        .drop("feed")
    )


def _compute_delivery_outcomes(counts_df: DataFrame, feed: HospitalFeed) -> DataFrame:
    totals_df = counts_df.groupBy("delivered_at").agg(
        F.sum("n_rows").alias("n_rows"),
        F.sum("n_bad").alias("n_bad"),
        F.coalesce(F.sum("n_inserted"), F.lit(0)).alias("n_inserted"),
    )
    input_deliveries_df = totals_df.filter(F.col("n_rows").isNotNull())
    return input_deliveries_df.withColumns(
        {"feed": F.lit(feed.table), "committed": F.col("n_bad") == 0}
    )
