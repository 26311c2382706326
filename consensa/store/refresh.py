"""A materialised table of resolved codes, for consumers that cannot afford to resolve the full store on every read."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from consensa.operators.joins import salted_join
from consensa.operators.resolve import resolve
from consensa.operators.vocabulary import Vocabulary
from consensa.scratch import materialise, materialised
from consensa.store.database import Load
from consensa.store.store import Store
from consensa.store.tables import CONCEPTS, REPORTS, RESOLVED, RESOLVED_CHANGES

_LOAD_LABEL = "refresh"


def refresh_resolved(store: Store) -> DataFrame:
    """Incrementally refresh ``resolved_ethnicity``, log the changes to ``resolved_ethnicity_change`` and return them.

    Only participants with reports added since the last refresh are recomputed, using all of their reports. New reports
    are detected by store version rather than report date, so late-arriving reports of any age are included.
    """

    def stage(load: Load) -> None:
        prior_refreshes_df = store.history().filter(
            (F.col("label") == _LOAD_LABEL) & (F.col("version") <= load.base.version)
        )
        last_processed_version = prior_refreshes_df.agg(F.max("base_version")).first()[
            0
        ]
        reports_df = load.base.read(REPORTS)
        if last_processed_version is not None:
            affected_ids_df = (
                load.base.read_marked(REPORTS, last_processed_version)
                .filter("is_new")
                .select("participant_id")
                .distinct()
            )
            # Materialising the ids gives Spark a size estimate, so it can broadcast them if they are small enough.
            reports_df = salted_join(
                reports_df,
                materialise(affected_ids_df, "touched"),
                "participant_id",
                "left_semi",
            )
        resolved_df = resolve(
            Vocabulary(load.base.read(CONCEPTS)).decode_reports(reports_df)
        )
        new_code = F.col("best_ethnicity_code")
        old_code = F.col("stored.best_ethnicity_code")
        diff_df = load.beside_stored(RESOLVED, resolved_df).filter(
            ~new_code.eqNullSafe(old_code)
        )
        with materialised(diff_df, "changes") as changes_df:
            change_log_columns = {
                "old_code": old_code,
                "new_code": new_code,
                "as_of_version": F.lit(load.base.version),
            }
            load.append(RESOLVED_CHANGES, changes_df.withColumns(change_log_columns))
            load.append(RESOLVED, changes_df)

    store.ensure(RESOLVED, RESOLVED_CHANGES)
    changes_df = (
        store.apply(_LOAD_LABEL, stage).read_marked(RESOLVED_CHANGES).filter("is_new")
    )
    return changes_df.select("participant_id", "old_code", "new_code")
