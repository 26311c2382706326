"""Merge feeds into the store.

Every load validates its input, quarantines invalid rows with a reason, upserts participants and inserts new reports,
all in one commit. Loads are idempotent, so any failed load can simply be rerun.
With ``strict``, any invalid row raises ``LoadRejectedError`` before anything is written to the store.

A load reads its input once and works from a reduced, materialised copy. It compares that only with the stored rows of
the participants in the input, so a small load stays cheap in a large store.
"""

import logging
from collections import Counter
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from consensa.codes import (
    ANCESTRIES,
    ANCESTRY_SYSTEM,
    ETHNICITY_SYSTEM,
    GROUP_SYSTEM,
    PROGRAMME_SYSTEM,
    SOURCE_SYSTEM,
)
from consensa.concurrency import run_concurrently
from consensa.errors import LoadRejectedError
from consensa.operators import ancestry, screening
from consensa.operators.feeds import ADMISSIONS, STORE_SOURCE_BY_TAG, HospitalFeed
from consensa.operators.joins import build_prefilter, salted_join
from consensa.operators.screening import EnrolmentDefaults, filter_valid_rows
from consensa.operators.vocabulary import Vocabulary, concept_key, create_concepts_df
from consensa.scratch import materialised
from consensa.session import small_tasks
from consensa.sources.json_lines import MALFORMED_LINE
from consensa.store.database import Load, Prefilter, ProgressCallback, Snapshot
from consensa.store.store import Store
from consensa.store.tables import (
    ANCESTRY,
    APPLIED_RECORDS,
    CONCEPTS,
    PARTICIPANTS,
    QUARANTINE,
    QUARANTINE_JSON_OPTIONS,
    REPORTS,
)

LOG = logging.getLogger(__name__)


@dataclass(frozen=True)
class LoadResult:
    """The snapshot after a load, and its input row counts by feed and fault. The fault is None for accepted rows."""

    snapshot: Snapshot
    n_rows: Mapping[tuple[str, str | None], int]

    def n_accepted(self, feed: str | None = None) -> int:
        """Count the rows that passed validation, for one feed or all. Includes rows that were already stored."""
        return sum(
            n
            for (name, fault), n in self.n_rows.items()
            if fault is None and feed in (None, name)
        )

    def n_quarantined(self, feed: str | None = None) -> int:
        """Count the quarantined rows, for one feed or all."""
        return sum(
            n
            for (name, fault), n in self.n_rows.items()
            if fault is not None and feed in (None, name)
        )


@dataclass(frozen=True)
class FeedTarget:
    """The concept keys used to write a feed's reports and participants to a store."""

    vocabulary: Vocabulary
    source_keys: Mapping[str, str]
    participant_values: Mapping[str, str | bool]

    @classmethod
    def of(
        cls,
        store: Store,
        sources: Sequence[str],
        enrolment: EnrolmentDefaults = EnrolmentDefaults(),
    ) -> Self:
        """Look up the keys, or raise ``VocabularyError`` if the store's vocabulary does not support the feed."""
        vocabulary = store.vocabulary()
        group = (GROUP_SYSTEM, enrolment.group)
        programme = (PROGRAMME_SYSTEM, enrolment.programme)
        keys = vocabulary.require(
            [ETHNICITY_SYSTEM],
            [group, programme, *((SOURCE_SYSTEM, code) for code in sources)],
        )
        values = {
            "group_cid": keys[group],
            "in_ngrl": enrolment.in_ngrl,
            "programme_cid": keys[programme],
        }
        return cls(
            vocabulary, {code: keys[SOURCE_SYSTEM, code] for code in sources}, values
        )

    def participants_of(self, reports_df: DataFrame) -> DataFrame:
        """Build one participant row per distinct participant id in ``reports_df``."""
        ids_df = reports_df.select(F.col("participant_id").alias("id")).distinct()
        return ids_df.withColumns(
            {column: F.lit(value) for column, value in self.participant_values.items()}
        )

    def screen(self, df: DataFrame, feed: HospitalFeed) -> DataFrame:
        """Drop hospital rows that carry no report, validate the rest, and add ``feed`` and ``source_cid``."""
        validated_df = screening.validate_visits(
            screening.filter_skipped_rows(df, feed), self.vocabulary, feed
        )
        return validated_df.withColumns(
            {
                "feed": F.lit(feed.table),
                "source_cid": F.lit(self.source_keys[feed.source]),
            }
        )


def load_hospital_feed(
    store: Store,
    df: DataFrame,
    feed: HospitalFeed = ADMISSIONS,
    *,
    strict: bool = False,
    enrolment: EnrolmentDefaults = EnrolmentDefaults(),
    progress: ProgressCallback | None = None,
    origin: str = "",
) -> LoadResult:
    """Load admissions, or another hospital feed. Rows with a null date, or a null or one-digit code, are skipped.

    When loading a feed in batches, give each its own ``origin`` so that quarantine counts add up across batches.
    """
    target = FeedTarget.of(store, [feed.source], enrolment)
    return _load_feed(
        store,
        feed.table,
        target,
        target.screen(df, feed),
        df.columns,
        strict,
        progress,
        origin,
    )


def load_records(
    store: Store,
    records_df: DataFrame,
    *,
    strict: bool = False,
    enrolment: EnrolmentDefaults = EnrolmentDefaults(),
) -> LoadResult:
    """Load harmonised records from any of the five feeds, counting and quarantining them by store source.

    No records are skipped: any record that cannot be stored is treated as invalid.
    """
    target = FeedTarget.of(store, sorted(set(STORE_SOURCE_BY_TAG.values())), enrolment)
    feed = F.coalesce("store_source", F.lit("records"))
    validated_df = screening.validate_records(records_df, target.vocabulary).withColumn(
        "feed", feed
    )
    return _load_feed(
        store, "records", target, validated_df, records_df.columns, strict
    )


def load_reports(
    store: Store, reports_df: DataFrame, *, strict: bool = False
) -> LoadResult:
    """Load flat reports from any source in the vocabulary, without modifying the participants table.

    Reports have ``participant_id``, ``ethnicity_code``, ``source`` and ``source_date``. Reports whose participant is
    not in the store are invalid.
    """
    vocabulary = store.vocabulary()
    vocabulary.require([ETHNICITY_SYSTEM, SOURCE_SYSTEM])
    input_df = reports_df.select(
        "participant_id", "ethnicity_code", "source", "source_date"
    )
    joined_df = _with_stored_id(store, input_df)
    validated_df = screening.validate_reports(joined_df, vocabulary).withColumns(
        {"feed": F.lit("reports"), "fault": F.coalesce(_participant_error(), "fault")}
    )
    raw_columns = ["participant_id", "ethnicity_code", "source", "date_text"]
    with tallied(validated_df, raw_columns, keep=REPORTS.columns) as counts_df:
        valid_df = filter_valid_rows(counts_df).select(*REPORTS.columns)
        prefilter = build_prefilter(valid_df.select("participant_id"))
        return commit(
            store,
            "reports",
            counts_df,
            lambda load: load.insert(REPORTS, valid_df, prefilter),
            strict,
        )


def load_nested_records(
    store: Store,
    records_df: DataFrame,
    *,
    strict: bool = False,
    in_sequence: bool = False,
    origin: str = "",
) -> LoadResult:
    """Load participant records with nested reports. Any invalid field or entry quarantines the whole record.

    For each id, the participant is upserted from the valid record with the highest ``record_seq``; reports come from
    all valid records. The store tracks the highest ``record_seq`` per id as a high-water mark. With ``in_sequence``,
    only a record above that mark updates the participant, so a late-arriving record cannot overwrite a newer one. A
    record without a ``record_seq`` must be the only one for its id. Malformed lines from ``read_json_records`` are
    quarantined with their raw text.
    """
    if "record_seq" not in records_df.columns:
        records_df = records_df.withColumn("record_seq", F.lit(None).cast("long"))
    vocabulary = store.vocabulary()
    vocabulary.require(
        [GROUP_SYSTEM, PROGRAMME_SYSTEM, ETHNICITY_SYSTEM, SOURCE_SYSTEM]
    )
    validated_df = screening.validate_nested_records(records_df, vocabulary).withColumn(
        "feed", F.lit("participant_record")
    )
    if MALFORMED_LINE in records_df.columns:
        validated_df = validated_df.withColumn(
            "fault", F.nvl2(MALFORMED_LINE, F.lit(MALFORMED_LINE), "fault")
        )

    with materialised(validated_df, "records") as validated_df, tallied(
        validated_df, records_df.columns, "id"
    ) as counts_df:
        _validate_record_sequence(
            validated_df.filter(
                F.col("id").isNotNull() & ~F.col("fault").eqNullSafe(MALFORMED_LINE)
            )
        )
        latest_df = screening.get_latest_participants(validated_df)
        prefilter = build_prefilter(filter_valid_rows(validated_df).select("id"))
        reports_df = (
            screening.validate_entries(filter_valid_rows(validated_df), vocabulary)
            .select(*REPORTS.columns)
            .distinct()
        )

        def merge_participants(load: Load) -> None:
            store.ensure(APPLIED_RECORDS)
            newer_df = _filter_newer_than_applied(load, latest_df, prefilter)
            load.upsert(PARTICIPANTS, newer_df if in_sequence else latest_df, prefilter)

        def stage(load: Load) -> None:
            run_concurrently(
                store.spark,
                lambda: merge_participants(load),
                lambda: load.insert(REPORTS, reports_df, prefilter),
            )

        return commit(
            store, "participant_record", counts_df, stage, strict, origin=origin
        )


def upsert_participants(
    store: Store, records_df: DataFrame, *, strict: bool = False
) -> LoadResult:
    """Upsert the group, ``in_ngrl`` flag and programme from participant records, ignoring their nested reports."""
    vocabulary = store.vocabulary()
    vocabulary.require([GROUP_SYSTEM, PROGRAMME_SYSTEM])
    records_df = records_df.drop("reported_ethnicities")
    validated_df = screening.validate_participants(records_df, vocabulary).withColumn(
        "feed", F.lit("participant")
    )

    with materialised(validated_df, "records") as validated_df, tallied(
        validated_df, records_df.columns, "id"
    ) as counts_df:
        latest_df = screening.get_latest_participants(validated_df)
        prefilter = build_prefilter(filter_valid_rows(validated_df).select("id"))
        return commit(
            store,
            "participant",
            counts_df,
            lambda load: load.upsert(PARTICIPANTS, latest_df, prefilter),
            strict,
        )


def load_ancestry(
    store: Store, samples_df: DataFrame, *, strict: bool = False
) -> LoadResult:
    """Overwrite the predicted ancestries from ``samples_df``, inserting any of the five ancestry concepts if missing.

    A value is valid if its participant exists and it is in [0, 1]. The table has no key, so there is no deduplication.
    """
    error_reason = (
        _participant_error()
        .when(F.col("prop").isNull() | F.isnan("prop"), "missing_value")
        .when(~ancestry.is_proportion(F.col("prop")), "out_of_range")
    )
    concepts_df = create_concepts_df(
        store.spark, [(name, ANCESTRY_SYSTEM, "predicted") for name in ANCESTRIES]
    )

    with materialised(_with_stored_id(store, samples_df), "samples") as joined_df:
        proportions_df = ancestry.unpivot_proportions(joined_df, "participant_id", "id")
        validated_df = proportions_df.withColumns(
            {"feed": F.lit("sample_stats"), "fault": error_reason}
        )

        def stage(load: Load) -> None:
            load.insert(CONCEPTS, concepts_df.withColumn("uid", concept_key()))
            vocabulary = Vocabulary(load.staged().read(CONCEPTS))
            load.replace(
                ANCESTRY,
                vocabulary.encode(
                    filter_valid_rows(validated_df),
                    "ancestry",
                    ANCESTRY_SYSTEM,
                    "ancestry_cid",
                ),
            )

        with tallied(validated_df, ["participant_id", "ancestry", "prop"]) as counts_df:
            return commit(store, "sample_stats", counts_df, stage, strict)


@contextmanager
def tallied(
    screened: DataFrame,
    raw_columns: Sequence[str],
    owner: str = "participant_id",
    keep: Sequence[str] = (),
) -> Iterator[DataFrame]:
    """Yield the validated input, deduplicated and materialised, with each row's count in ``n_copies``.

    Invalid rows are serialised to JSON, with their participant id taken from the ``owner`` column. Valid rows are
    projected to the ``keep`` columns. Most reports are distinct, so a task holds nearly every row that it reads; the
    aggregation and the ``with`` block therefore run under ``small_tasks``.
    """
    is_invalid = F.col("fault").isNotNull()
    record_json = F.when(
        is_invalid, F.to_json(F.struct(*raw_columns), QUARANTINE_JSON_OPTIONS)
    ).alias("record")
    participant_id = F.when(is_invalid | F.lit(owner in keep), F.col(owner)).alias(
        "participant_id"
    )
    keep_columns = [
        F.when(~is_invalid, F.col(column)).alias(column)
        for column in keep
        if column != owner
    ]
    aggregated_df = screened.groupBy(
        "feed", "fault", record_json, participant_id, *keep_columns
    ).agg(F.count("*").alias("n_copies"))
    with small_tasks(screened.sparkSession), materialised(
        aggregated_df, "tally"
    ) as counts_df:
        yield counts_df


def commit(
    store: Store,
    label: str,
    counts_df: DataFrame,
    stage: Callable[[Load], None],
    strict: bool,
    progress: ProgressCallback | None = None,
    origin: str = "",
) -> LoadResult:
    """Commit ``stage`` and quarantine the invalid rows in ``counts_df`` as one load.

    With ``strict``, raise ``LoadRejectedError`` instead if any row is invalid.
    """

    def quarantine_invalid_rows(load: Load) -> None:
        invalid_df = counts_df.filter(F.col("fault").isNotNull()).withColumns(
            {"reason": F.col("fault"), "origin": F.lit(origin)}
        )
        load.insert(
            QUARANTINE,
            invalid_df,
            lambda stored_df, column: stored_df.filter(F.col(column) == origin),
        )

    def stage_with_quarantine(load: Load) -> None:
        run_concurrently(
            store.spark, lambda: quarantine_invalid_rows(load), lambda: stage(load)
        )

    n_rows = {
        (feed, fault): n
        for feed, fault, n in counts_df.groupBy("feed", "fault")
        .sum("n_copies")
        .collect()
    }
    error_counts = Counter()
    for (_, fault), n in n_rows.items():
        if fault:
            error_counts[fault] += n
    if error_counts and strict:
        raise LoadRejectedError(dict(error_counts))
    if error_counts:
        LOG.info("%s: '%s' sets rows aside: %s", store.name, label, dict(error_counts))
        store.ensure(QUARANTINE)
    return LoadResult(
        store.apply(label, stage_with_quarantine if error_counts else stage, progress),
        n_rows,
    )


def _load_feed(
    store: Store,
    label: str,
    target: FeedTarget,
    screened: DataFrame,
    raw_columns: Sequence[str],
    strict: bool,
    progress: ProgressCallback | None = None,
    origin: str = "",
) -> LoadResult:
    with tallied(screened, raw_columns, keep=REPORTS.columns) as counts_df:
        valid_df = filter_valid_rows(counts_df).select(*REPORTS.columns)
        prefilter = build_prefilter(valid_df.select("participant_id"))

        def stage(load: Load) -> None:
            upsert = partial(
                load.upsert, PARTICIPANTS, target.participants_of(valid_df), prefilter
            )
            insert = partial(load.insert, REPORTS, valid_df, prefilter)
            if progress:
                # Write sequentially so that the progress callback can abort the load between the two writes.
                upsert()
                insert()
            else:
                run_concurrently(store.spark, upsert, insert)

        return commit(store, label, counts_df, stage, strict, progress, origin)


def _with_stored_id(store: Store, df: DataFrame) -> DataFrame:
    """Left join to the participants table, adding an ``id`` column that is null for unknown participants."""
    participant_ids_df = (
        store.snapshot()
        .read(PARTICIPANTS)
        .select(F.col("id").alias("participant_id"), "id")
    )
    return salted_join(df, participant_ids_df, "participant_id")


def _participant_error() -> Column:
    is_null = F.col("participant_id").isNull()
    is_unknown = F.col("id").isNull()
    return F.when(is_null, "null_participant").when(is_unknown, "unknown_participant")


def _validate_record_sequence(records_df: DataFrame) -> None:
    if not records_df.filter(F.col("record_seq").isNull()).isEmpty():
        id_counts_df = records_df.groupBy("id").agg(
            F.count("*").alias("n"), F.count("record_seq").alias("n_numbered")
        )
        n_duplicates = (
            id_counts_df.filter("n > 1 AND n > n_numbered").agg(F.sum("n")).first()[0]
        )
        if n_duplicates:
            raise LoadRejectedError({"repeated_id_without_sequence": n_duplicates})


def _filter_newer_than_applied(
    load: Load, latest_df: DataFrame, prefilter: Prefilter
) -> DataFrame:
    """Return the records newer than their participant's last applied record, and stage them as applied in ``load``."""
    is_newer = F.col("stored.record_seq").isNull() | (
        F.col("record_seq") > F.col("stored.record_seq")
    )
    newer_df = (
        load.beside_stored(APPLIED_RECORDS, latest_df, prefilter)
        .filter(is_newer)
        .drop("stored")
    )
    load.append(APPLIED_RECORDS, newer_df.dropna(subset="record_seq"))
    return newer_df
