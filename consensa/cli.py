"""Command-line interface: ``python -m consensa VERB ...``, or ``run_command`` in an existing Spark session."""

import argparse
import json
import logging
import sys
from collections.abc import Callable, Sequence
from functools import partial
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from consensa.errors import ConsensaError
from consensa.operators.feeds import HOSPITAL_FEEDS, read_all_records, union_by_name
from consensa.operators.vocabulary import build_standard_taxonomy
from consensa.release import publish_release
from consensa.report import read_report, write_report
from consensa.session import build_session
from consensa.sources.database import DatabaseQuery, pull
from consensa.sources.delimited import (
    read_sample_stats_tsv,
    read_taxonomy_csv,
    read_vocabulary_csv,
)
from consensa.sources.json_lines import read_json_records
from consensa.sources.schemas import SCHEMAS, conform_to_schema
from consensa.sources.tables import Tables
from consensa.store import Store, loads, migration, quarantine
from consensa.store.deliveries import backfill_deliveries
from consensa.store.refresh import refresh_resolved
from consensa.store.tables import ALL_TABLES, SEED_TABLES
from consensa.store.withdrawals import withdraw
from consensa.streaming import jobs
from consensa.streaming.runner import Runner

_FEEDS = {feed.table: feed for feed in HOSPITAL_FEEDS}
_STREAMING_STORE_JOBS = {
    **{
        name: partial(jobs.load_hospital_feed, feed=feed)
        for name, feed in _FEEDS.items()
    },
    "participant_record": jobs.load_nested_records,
    "current_code": jobs.keep_current_codes,
    "monthly_count": jobs.keep_monthly_counts,
    "conflict_alert": jobs.keep_conflict_alerts,
}


def run_command(spark: SparkSession, argv: Sequence[str]) -> DataFrame | str | None:
    """Run one command in the given session and return its result."""
    options = _build_parser().parse_args([str(arg) for arg in argv])
    return options.action(spark, options)


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command in a new session and print its result. Return exit status 1 on a ``ConsensaError``."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s %(message)s")
    logging.getLogger("consensa").setLevel(logging.INFO)
    # Use the Hive metastore instead of the in-memory catalog so that stores persist between commands.
    spark = build_session(settings={"spark.sql.catalogImplementation": "hive"})
    try:
        result = options.action(spark, options)
        if isinstance(result, DataFrame):
            result.show(options.show, truncate=False)
        elif result is not None:
            print(result)
    except ConsensaError as error:
        print(f"consensa: {error}", file=sys.stderr)
        return 1
    finally:
        spark.stop()
    return 0


def _cmd_create(spark: SparkSession, options: argparse.Namespace) -> str:
    """Create a store and seed its vocabulary, or initialise it from an exported store."""
    seed = {}
    if options.vocabulary_csv:
        seed["concepts"] = read_vocabulary_csv(spark, options.vocabulary_csv)
    elif options.vocabulary_from:
        seed["concepts"] = Tables(spark, options.vocabulary_from).read_checked(
            "concept"
        )
    elif options.copy_of:
        seed = {
            role: Tables(spark, options.copy_of).read_checked(table.name)
            for role, table in SEED_TABLES.items()
        }
    store = Store.create(spark, options.store, options.root, options.buckets, **seed)
    return f"created {store.name} at {store.location}"


def _cmd_load(spark: SparkSession, options: argparse.Namespace) -> str:
    """Merge a feed into a store."""
    store = Store.open(spark, options.store)
    reader = Tables(spark, options.tables)
    strict = not options.quarantine
    if options.feed == "all":
        result = loads.load_records(
            store, read_all_records(reader.read_checked), strict=strict
        )
    elif options.feed == "participant_record":
        result = loads.load_nested_records(
            store, reader.read_checked(options.feed), strict=strict
        )
    else:
        result = loads.load_hospital_feed(
            store,
            reader.read_checked(options.feed),
            _FEEDS[options.feed],
            strict=strict,
        )
    return _format_load_summary(result)


def _cmd_load_database(spark: SparkSession, options: argparse.Namespace) -> str:
    """Merge a hospital feed from a JDBC query into a store."""
    store = Store.open(spark, options.store)
    feed_df = conform_to_schema(
        _build_database_query(options).read(spark), options.feed
    )
    return _format_load_summary(
        loads.load_hospital_feed(
            store, feed_df, _FEEDS[options.feed], strict=not options.quarantine
        )
    )


def _cmd_load_reports(spark: SparkSession, options: argparse.Namespace) -> str:
    """Load flat reports from any source in the vocabulary for existing participants, leaving participant rows unchanged."""
    store = Store.open(spark, options.store)
    return _format_load_summary(
        loads.load_reports(
            store, spark.read.parquet(options.reports), strict=not options.quarantine
        )
    )


def _cmd_load_json(spark: SparkSession, options: argparse.Namespace) -> str:
    """Merge nested participant records from JSON Lines files into a store."""
    store = Store.open(spark, options.store)
    records = read_json_records(spark, options.json)
    return _format_load_summary(
        loads.load_nested_records(store, records, strict=not options.quarantine)
    )


def _cmd_import(spark: SparkSession, options: argparse.Namespace) -> str | None:
    """Import a JDBC query result into a directory of tables, replacing previous rows from the same source."""
    backup_path = pull(
        _build_database_query(options),
        Tables(spark, options.tables),
        options.table,
        options.source,
    )
    return backup_path and f"the earlier rows are now at {backup_path}"


def _cmd_migrate(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Migrate an exported store to a new one with new concept keys, quarantining rows that violate a foreign key."""
    read_source_table = Tables(spark, options.tables).read_checked
    concepts = union_by_name(
        [read_source_table("concept"), read_source_table("ancestry_concept")]
    )
    store = migration.migrate(
        concepts, read_source_table, options.store, options.root, options.buckets
    )
    return migration.summarise_migration(store.snapshot(), concepts).orderBy(
        "table_name", "column_name", "outcome"
    )


def _cmd_withdraw(spark: SparkSession, options: argparse.Namespace) -> str:
    """Delete the participants in the withdrawal table from a store, and print the statements that purge the old files."""
    result = withdraw(
        Store.open(spark, options.store),
        Tables(spark, options.tables).read_checked("withdrawal"),
    )
    return _format_erasure_script(
        f"withdrawn as of version {result.snapshot.version}", result.left_to_erase
    )


def _cmd_release(spark: SparkSession, options: argparse.Namespace) -> str:
    """Load all feeds and records, apply withdrawals, republish the research extract and list the changes."""
    store = Store.open(spark, options.store)
    reader = Tables(spark, options.tables)
    release = publish_release(
        store,
        reader.read_checked,
        _read_taxonomy(spark, options),
        options.extract,
        options.changes,
    )
    counts = dict(sorted(release.changes.groupBy("change").count().collect()))
    return _format_erasure_script(
        f"{counts}; earlier extract: {release.superseded_extract}",
        release.left_to_erase,
    )


def _cmd_stream(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a streaming job, resuming from its checkpoint."""
    reader = Tables(spark, options.tables)
    runner = Runner(options.checkpoint, options.every)
    if options.job == "observations":
        query = jobs.append_observations(reader, options.target, runner)
    elif options.job == "registrations":
        query = jobs.append_registrations(reader, options.target, runner, options.salts)
    else:
        query = _STREAMING_STORE_JOBS[options.job](
            reader, Store.open(spark, options.target), runner
        )
    query.awaitTermination()


def _cmd_load_ancestry(spark: SparkSession, options: argparse.Namespace) -> str:
    """Overwrite a store's predicted ancestries with those in the laboratory's file."""
    store = Store.open(spark, options.store)
    return _format_load_summary(
        loads.load_ancestry(
            store, _read_samples(spark, options), strict=not options.quarantine
        )
    )


def _cmd_backfill(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Backfill a hospital feed one delivery at a time, rejecting deliveries that contain an invalid row."""
    feed_df = Tables(spark, options.tables).read_checked(options.feed)
    return backfill_deliveries(
        Store.open(spark, options.store), feed_df, _FEEDS[options.feed]
    ).orderBy("delivered_at")


def _cmd_quarantine(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Count a store's quarantined rows by feed and reason."""
    return quarantine.summarise_quarantine(
        Store.open(spark, options.store).snapshot()
    ).orderBy("feed", "reason")


def _cmd_repair(spark: SparkSession, options: argparse.Namespace) -> str:
    """Reload the quarantined rows of a hospital feed whose only error was a padded or lower-case code."""
    return _format_load_summary(
        quarantine.load_repaired(Store.open(spark, options.store), _FEEDS[options.feed])
    )


def _cmd_add_concept(spark: SparkSession, options: argparse.Namespace) -> None:
    """Add a code to a store's vocabulary."""
    Store.open(spark, options.store).add_concept(
        options.code, options.codesystem, options.description
    )


def _cmd_resolve(spark: SparkSession, options: argparse.Namespace) -> None:
    """Write every participant's resolved code to a new Parquet directory."""
    Store.open(spark, options.store).resolved().write.parquet(options.output)


def _lookup(spark: SparkSession, options: argparse.Namespace) -> str:
    """Print one participant's resolved code."""
    return (
        Store.open(spark, options.store).look_up(options.participant_id) or "no reports"
    )


def _cmd_refresh(spark: SparkSession, options: argparse.Namespace) -> str:
    """Refresh a store's materialised table of resolved codes."""
    return f"{refresh_resolved(Store.open(spark, options.store)).count()} codes added or changed"


def _cmd_status(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """List a store's core tables and its view, with their row counts."""
    return Store.open(spark, options.store).inventory()


def _cmd_check(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Count the rows that violate each of a store's constraints."""
    return Store.open(spark, options.store).check()


def _cmd_compact(spark: SparkSession, options: argparse.Namespace) -> None:
    """Compact each of a store's tables by merging its small loads into one."""
    Store.open(spark, options.store).compact(*ALL_TABLES)


def _cmd_drop(spark: SparkSession, options: argparse.Namespace) -> None:
    """Drop a store and all of its data."""
    Store.open(spark, options.store).drop()


def _cmd_report(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Write the profiling report for the five feeds and the laboratory's file."""
    records = read_all_records(Tables(spark, options.tables).read_checked)
    write_report(
        records,
        _read_taxonomy(spark, options),
        _read_samples(spark, options),
        options.output,
    )
    return read_report(spark, options.output)


def _read_taxonomy(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    return (
        read_taxonomy_csv(spark, options.taxonomy_csv)
        if options.taxonomy_csv
        else build_standard_taxonomy(spark)
    )


def _read_samples(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    return read_sample_stats_tsv(
        spark, options.tsv, line_breaks_in_values=options.multi_line
    )


def _build_database_query(options: argparse.Namespace) -> DatabaseQuery:
    jdbc_options = (
        json.loads(options.settings.read_text(encoding="utf-8"))
        if options.settings
        else {}
    )
    return DatabaseQuery(
        options.url, options.query, jdbc_options, options.split_column, options.splits
    )


def _format_erasure_script(summary: str, statements: Sequence[str]) -> str:
    warning = (
        [
            "-- Replaced files still hold the withdrawn rows until these statements are run."
        ]
        if statements
        else []
    )
    return "\n".join(
        [f"-- {summary}", *warning, *(f"{statement};" for statement in statements)]
    )


def _format_load_summary(result: loads.LoadResult) -> str:
    return f"version {result.snapshot.version}: {result.n_accepted()} accepted, {result.n_quarantined()} quarantined"


def _build_parser() -> argparse.ArgumentParser:
    argument_help = {
        "store": "the store's name in the catalog",
        "tables": "a folder of input tables, each named <table>.parquet",
        "tsv": "the laboratory's tab-separated sample statistics",
        "url": "the database's JDBC URL",
        "query": "a SELECT with the table's columns",
        "target": "the store to write to, or a folder for the jobs observations and registrations",
        "checkpoint": "a durable, shared folder that only this stream uses",
        "output": "a folder that does not exist yet",
        "reports": "Parquet files of participant_id, ethnicity_code, source and source_date",
        "json": "a file, or a folder of files, with one record per line",
        "extract": "the folder of the research extract, which is replaced",
        "changes": "the folder of the list of changes, which is replaced",
    }
    parser = argparse.ArgumentParser(
        prog="consensa", description="Load, reconcile and profile ethnicity records."
    )
    parser.add_argument(
        "--show", type=int, default=50, help="how many rows of a result to print"
    )
    subparsers = parser.add_subparsers(required=True, metavar="VERB")

    def add_command(
        name: str, action: Callable, *positionals: str
    ) -> argparse.ArgumentParser:
        command = subparsers.add_parser(
            name, help=action.__doc__, description=action.__doc__
        )
        command.set_defaults(action=action)
        for positional in positionals:
            command.add_argument(positional, help=argument_help.get(positional))
        return command

    create_parser = add_command("create", _cmd_create, "store")
    for command in (
        create_parser,
        add_command("migrate", _cmd_migrate, "tables", "store"),
    ):
        command.add_argument(
            "--root",
            help="the folder in which the store makes its own (default: Spark's warehouse)",
        )
        command.add_argument(
            "--buckets",
            type=int,
            help="buckets per table (default: spark.sql.shuffle.partitions)",
        )
    seed_group = create_parser.add_mutually_exclusive_group()
    seed_group.add_argument(
        "--vocabulary-csv",
        help="a CSV file of concept_code, codesystem and description",
    )
    seed_group.add_argument(
        "--vocabulary-from",
        metavar="TABLES",
        help="a folder of tables whose concept table to copy",
    )
    seed_group.add_argument(
        "--copy-of",
        metavar="TABLES",
        help="a folder that holds an exported store's tables",
    )
    load_parser = add_command("load", _cmd_load, "store", "tables")
    load_parser.add_argument(
        "--feed", default="apc", choices=[*_FEEDS, "participant_record", "all"]
    )
    database_parser = add_command(
        "load-database", _cmd_load_database, "store", "url", "query"
    )
    import_parser = add_command("import", _cmd_import, "url", "query", "tables")
    import_parser.add_argument("table", choices=list(SCHEMAS))
    import_parser.add_argument(
        "--source", help="a name for these rows, if several queries add up to one table"
    )
    for command in (database_parser, import_parser):
        command.add_argument(
            "--settings",
            type=Path,
            help="a JSON file of JDBC options, such as user and password",
        )
        command.add_argument(
            "--split-column",
            help="a numeric or date column by which tasks share the read",
        )
        command.add_argument(
            "--splits", type=int, default=8, help="how many tasks share the read"
        )
    ancestry_parser = add_command("load-ancestry", _cmd_load_ancestry, "store", "tsv")
    load_reports_parser = add_command(
        "load-reports", _cmd_load_reports, "store", "reports"
    )
    for command in (
        load_parser,
        database_parser,
        ancestry_parser,
        load_reports_parser,
        add_command("load-json", _cmd_load_json, "store", "json"),
    ):
        command.add_argument(
            "--quarantine",
            action="store_true",
            help="set bad rows aside and load the others",
        )
    for command in (
        database_parser,
        add_command("backfill", _cmd_backfill, "store", "tables"),
        add_command("repair", _cmd_repair, "store"),
    ):
        command.add_argument("--feed", default="apc", choices=list(_FEEDS))
    stream_parser = add_command("stream", _cmd_stream, "tables", "target", "checkpoint")
    stream_parser.add_argument(
        "--job",
        default="apc",
        choices=[*_STREAMING_STORE_JOBS, "observations", "registrations"],
    )
    stream_parser.add_argument(
        "--salts",
        type=int,
        default=jobs.LINK_SALTS,
        help="tasks per link of the job registrations",
    )
    stream_parser.add_argument(
        "--every",
        help='how often to look for input, such as "5 minutes" (default: once)',
    )
    add_command("quarantine", _cmd_quarantine, "store")
    add_command(
        "add-concept", _cmd_add_concept, "store", "codesystem", "code"
    ).add_argument("--description")
    add_command("resolve", _cmd_resolve, "store", "output")
    add_command("lookup", _lookup, "store", "participant_id")
    add_command("refresh", _cmd_refresh, "store")
    add_command("status", _cmd_status, "store")
    add_command("check", _cmd_check, "store")
    add_command("compact", _cmd_compact, "store")
    add_command("drop", _cmd_drop, "store")
    report_parser = add_command("report", _cmd_report, "tables", "tsv", "output")
    add_command("withdraw", _cmd_withdraw, "store", "tables")
    for command in (
        report_parser,
        add_command("release", _cmd_release, "store", "tables", "extract", "changes"),
    ):
        command.add_argument(
            "--taxonomy-csv",
            help="labels and super-categories (default: the standard ones)",
        )
    for command in (report_parser, ancestry_parser):
        command.add_argument(
            "--multi-line",
            action="store_true",
            help="allow line breaks in values; one task per file",
        )
    return parser
