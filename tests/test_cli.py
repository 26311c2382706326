"""End-to-end CLI tests, from creating a store in an empty catalog to dropping it."""

from datetime import date, datetime

import pytest

from consensa import cli
from consensa.errors import LoadRejectedError, MissingColumnsError, StoreNotFoundError
from consensa.plans.inputs import Inputs
from consensa.report import read_report
from consensa.sources.delimited import read_taxonomy_csv, write_delimited
from consensa.sources.tables import literal_table
from tests.builders import generate_edge_case_tables, concepts, rows_of, write_tables


@pytest.fixture
def files(spark, tmp_path) -> tuple[str, str]:
    tables_dir = write_tables(
        tmp_path / "tables",
        apc=[("007", "A", "2001-01-01"), ("007", "b", "2002-01-01")],
        op=[("007", "A", None), ("008", "Z", "2001-01-01")],
        participant_record=[
            (1, "009", "pilot", True, "100k", [("H", "dams", "2015-01-01")])
        ],
        sample_stats=[("007", "SM1", 0.0, 0.0, 0.0, 1.0, 0.0)],
    )
    write_delimited(
        Inputs(spark, tables_dir).read("sample_stats"),
        str(tmp_path / "tsv"),
        separator="\t",
        null_text="NA",
    )
    return tables_dir, str(tmp_path / "tsv")


def test_store_lifecycle(spark, files, tmp_path):
    def run(command: str, *args: str):
        return cli.run_command(spark, [command, "study", *args])

    tables_dir, tsv_dir = files
    run("create", "--root", str(tmp_path), "--buckets", "1")
    with pytest.raises(LoadRejectedError):
        run("load", tables_dir)
    assert (
        run("load", tables_dir, "--quarantine")
        == "version 2: 1 accepted, 1 quarantined"
    )
    assert (run("lookup", "007"), run("lookup", "7")) == ("A", "no reports")
    assert rows_of(run("quarantine")) == [("apc", "unknown_code", 1, 1)]
    run("repair")
    run("add-concept", "group", "pilot")
    run("load", tables_dir, "--feed", "participant_record")
    assert run("load-ancestry", tsv_dir).endswith("5 accepted, 0 quarantined")
    run("compact")
    assert run("check").filter("n_rows > 0").isEmpty()
    run("resolve", str(tmp_path / "codes"))
    run("drop")
    assert rows_of(spark.read.parquet(str(tmp_path / "codes"))) == [
        ("007", "B"),
        ("009", "H"),
    ]
    with pytest.raises(StoreNotFoundError):
        run("drop")


def test_loads_from_jdbc_and_stream(spark, store, files, tmp_path):
    url = "jdbc:derby:memory:hospital"
    admissions_df = literal_table(
        spark,
        [(12, "C", date(2003, 4, 5))],
        "PATIENT long, ETHNOS string, ADMIDATE date",
    )
    admissions_df.write.jdbc(f"{url};create=true", "stays")
    with pytest.raises(MissingColumnsError, match="participant_id"):
        cli.run_command(
            spark, ["load-database", store.name, url, "SELECT * FROM stays"]
        )
    aliased_query = "SELECT patient AS participant_id, ethnos, admidate FROM stays"
    cli.run_command(
        spark,
        ["load-database", store.name, url, aliased_query, "--split-column", "admidate"],
    )
    cli.run_command(
        spark,
        ["stream", files[0], store.name, str(tmp_path / "checkpoint"), "--job", "op"],
    )
    assert rows_of(store.resolved()) == [("008", "99"), ("12", "C")]


def test_import_preserves_timestamps(spark, tmp_path):
    url = "jdbc:derby:memory:registry;create=true"
    event_query = "SELECT 7 AS id, TIMESTAMP('2015-06-30 23:59:59') AS event_date FROM sysibm.sysdummy1"
    cli.run_command(spark, ["import", url, event_query, str(tmp_path), "event_detail"])
    assert rows_of(Inputs(spark, str(tmp_path)).read("event_detail")) == [
        (7, datetime(2015, 6, 30, 23, 59, 59))
    ]


def test_create_copies_exported_store(spark, awkward_folder):
    cli.run_command(
        spark, ["create", "moved", "--copy-of", awkward_folder, "--buckets", "1"]
    )
    row_counts = {
        row.object_name: row.n_rows
        for row in cli.run_command(spark, ["status", "moved"]).collect()
    }
    cli.run_command(spark, ["drop", "moved"])
    for name in ("concept", "participant", "reported_ethnicity"):
        assert row_counts[name] == len(generate_edge_case_tables()[name])


def test_migrated_store_supports_loads_withdrawal_and_release(spark, tmp_path):
    tables_dir = write_tables(
        tmp_path / "tables",
        concept=concepts(),
        participant=[(participant_id, "g-A", True, "p-007") for participant_id in "12"],
        apc=[("2", "A", "2001-01-01")],
        withdrawal=[(1, "2")],
    )
    (tmp_path / "records.json").write_text(
        '{"id": "3", "group": "A", "programme": "007", "in_ngrl": true}'
    )
    reports_query = "SELECT '3' AS participant_id, 'H' AS ethnicity_code, 'dams' AS source, '2001-01-01' AS source_date"
    spark.sql(reports_query).write.parquet(str(tmp_path / "reports"))
    assert (
        cli.run_command(
            spark, ["migrate", tables_dir, "migrated", "--buckets", "1"]
        ).count()
        == 2
    )
    cli.run_command(spark, ["load-json", "migrated", tmp_path / "records.json"])
    cli.run_command(spark, ["load-reports", "migrated", tmp_path / "reports"])
    assert (
        cli.run_command(spark, ["withdraw", "migrated", tables_dir])
        == "-- withdrawn as of version 5"
    )
    release_output = cli.run_command(
        spark,
        ["release", "migrated", tables_dir, tmp_path / "extract", tmp_path / "changes"],
    )
    assert "{'joined': 2}" in release_output
    cli.run_command(spark, ["drop", "migrated"])
    published_df = spark.read.parquet(str(tmp_path / "extract")).select(
        "participant_id", "best_ethnicity_code"
    )
    assert rows_of(published_df) == [("1", None), ("3", "H")]


def test_load_rejects_feed_missing_code_column(spark, store, tmp_path):
    spark.range(1).selectExpr(
        "'1' AS participant_id", "'2001-01-01' AS admidate"
    ).write.parquet(str(tmp_path / "apc.parquet"))
    with pytest.raises(MissingColumnsError, match="ethnos"):
        cli.run_command(spark, ["load", store.name, str(tmp_path)])


def test_report_writes_taxonomy_and_sections(spark, files, tmp_path):
    output_dir = tmp_path / "report"
    cli.run_command(spark, ["report", *files, str(output_dir)])
    assert read_taxonomy_csv(spark, str(output_dir / "taxonomy")).count() == 19
    assert len(list((output_dir / "sections").iterdir())) == 5
    assert set(rows_of(read_report(spark, str(output_dir)))) >= {
        ("frequencies", "supercat", "White", 2, 0.5),
        ("record_counts", "n_records", "0", 2, 1.0),
        ("distinct_codes", "exclude_not_known", "0", 1, 0.5),
        ("modes", "label", "Not Stated", 1, 0.5),
        ("modes", "label", None, 0, 0.0),
        ("ancestry", "european", "0", 1, 1.0),
    }
