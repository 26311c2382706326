"""Test that data round-trips unchanged through files, databases and extracts."""

from dataclasses import replace
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from consensa import scratch
from consensa.errors import ConsensaError, UnmanagedDirectoryError, MissingColumnsError
from consensa.session import session_settings
from consensa.sources import delimited
from consensa.sources.extracts import publish_extract, read_extract
from consensa.sources.json_lines import read_json_records
from consensa.sources.schemas import PROPORTION_COLUMNS
from consensa.sources.tables import Tables, literal_table
from tests.builders import rows_of
from tests.comparison import assert_same_rows

EDGE_CASE_STRINGS = [
    "a,b",
    '"q"',
    '""',
    " x ",
    "a\nb",
    "a\r\nb",
    "a\r",
    "a\\",
    "#a",
    "NA",
    "99",
    "007",
    "é α",
    "\t",
    "",
]


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_vocabulary_csv_round_trips_edge_case_strings(spark, tmp_path, line_end):
    rows = [(text, "system", text) for text in [*EDGE_CASE_STRINGS, None]]
    df = literal_table(
        spark, rows, "description string, codesystem string, concept_code string"
    )
    delimited.write_delimited(df, str(tmp_path / "csv"), line_end=line_end)
    actual_df = delimited.read_vocabulary_csv(spark, str(tmp_path / "csv"))
    assert_same_rows(
        rows_of(actual_df), [(code, system, text or "") for text, system, code in rows]
    )


def test_delimited_readers_match_columns_by_header_name(spark, tmp_path):
    path = tmp_path / "taxonomy.csv"
    path.write_bytes(
        "﻿ethnicity_supercat,note,ethnicity_id,ethnicity_label\r\nNA,x,99,Not Known\r\n".encode()
    )
    assert rows_of(delimited.read_taxonomy_csv(spark, str(path))) == [
        ("99", "Not Known", None)
    ]
    with pytest.raises(
        MissingColumnsError, match="concept_code, codesystem, description"
    ):
        delimited.read_vocabulary_csv(spark, str(path))
    with pytest.raises(MissingColumnsError, match="pred_african_ancestries"):
        delimited.read_sample_stats_tsv(spark, str(path))


def test_sample_stats_tsv_round_trips(spark, awkward_folder, tmp_path):
    samples = Tables(spark, awkward_folder).read("sample_stats")
    delimited.write_statistics(samples, str(tmp_path / "tsv"), separator="\t")
    actual_df = delimited.read_sample_stats_tsv(spark, str(tmp_path / "tsv"))
    assert_same_rows(rows_of(actual_df), rows_of(samples.select(actual_df.columns)))


def test_taxonomy_csv_round_trips_literal_na_and_backslashes(spark, tmp_path):
    rows = [
        (text,) * 3
        for text in [*EDGE_CASE_STRINGS, None, "\\NA", "\\n", "\\\n", "\\\\r"]
    ]
    df = literal_table(
        spark,
        rows,
        "ethnicity_id string, ethnicity_label string, ethnicity_supercat string",
    )
    delimited.write_statistics(df, str(tmp_path / "csv"))
    assert_same_rows(
        rows_of(delimited.read_taxonomy_csv(spark, str(tmp_path / "csv"))), rows
    )


def test_large_tsv_is_split_and_multiline_records_require_opt_in(spark, tmp_path):
    path = tmp_path / "lab.tsv"
    header = "\t".join(["participant_id", *PROPORTION_COLUMNS.values(), "lab_note"])
    lines = [header, *[f'{n:05}\t0\t0\t0\t1\tNA\t"a\t""b"""' for n in range(2000)]]
    path.write_text("\n".join(lines))
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "16k"}):
        samples = delimited.read_sample_stats_tsv(spark, str(path))
        assert samples.select(F.spark_partition_id()).distinct().count() > 2
        assert rows_of(samples) == [(f"{n:05}", 0, 0, 0, 1, None) for n in range(2000)]
    path.write_text("\n".join([*lines, 'last\t0\t0\t0\t1\t0\t"two\nlines"']))
    with pytest.raises(Exception, match="FAILED_READ_FILE|MALFORMED"):
        rows_of(delimited.read_sample_stats_tsv(spark, str(path)))
    assert (
        len(
            rows_of(
                delimited.read_sample_stats_tsv(
                    spark, str(path), line_breaks_in_values=True
                )
            )
        )
        == 2001
    )


def test_json_reader_flags_malformed_lines(spark, tmp_path):
    # The malformed lines are corrupted on purpose.
    malformed = [
        '{"id": "1"',
        '{"id": "1"} {"id": "2"}',
        '{"id": "1"}]',
        '[{"id": "1"}]',
        '{"id": "1", "in_ngrl": "yes"}',
    ]
    malformed_without_id = ["", "null", "{'id': '1'}"]
    valid = [
        '{"programme": "p", "extra": [1], "group": "é\\t\\"", "id": "007"}\r',
        "{}",
    ]
    (tmp_path / "records.json").write_bytes(
        "\n".join([*malformed, *malformed_without_id, *valid]).encode()
    )
    assert_same_rows(
        rows_of(
            read_json_records(spark, str(tmp_path)).select(
                "id", "group_code", "programme", "broken_line"
            )
        ),
        [
            *[("1", None, None, line) for line in malformed],
            *[(None, None, None, line) for line in malformed_without_id],
            ("007", 'é\t"', "p", None),
            (None, None, None, None),
        ],
    )


def test_publish_extract_replaces_previous_extract_only_on_success(spark, tmp_path):
    initial_df = literal_table(
        spark,
        enumerate([*EDGE_CASE_STRINGS, None, "x" * 300]),
        "id int, programme string",
    )
    folder = str(tmp_path / "extract")
    assert publish_extract(initial_df, folder, "programme") is None
    assert (Path(folder) / "by_programme=007").is_dir()
    failing_df = spark.range(2).selectExpr(
        "id", "string(raise_error('broken')) AS programme"
    )
    with pytest.raises(Exception, match="broken"):
        publish_extract(failing_df, folder, "programme")
    assert rows_of(read_extract(spark, folder)) == rows_of(initial_df)
    previous_path = publish_extract(initial_df.filter("id = 0"), folder, "programme")
    assert rows_of(spark.read.parquet(folder).select("id", "programme")) == [(0, "a,b")]
    assert len(list(Path(folder).rglob("*.parquet"))) == 1
    assert rows_of(read_extract(spark, previous_path)) == rows_of(initial_df)
    publish_extract(initial_df.limit(0), folder, "programme")
    assert (
        spark.read.parquet(folder).dtypes,
        rows_of(read_extract(spark, folder)),
    ) == (initial_df.dtypes, [])


def test_publish_extract_rejects_unmanaged_directory(spark, tmp_path):
    (tmp_path / "thesis.txt").write_text("the only copy")
    with pytest.raises(UnmanagedDirectoryError):
        publish_extract(
            spark.range(1).selectExpr("id", "'a' AS programme"),
            str(tmp_path),
            "programme",
        )
    assert [path.name for path in tmp_path.iterdir()] == ["thesis.txt"]


def test_scratch_data_is_written_to_checkpoint_directory(spark):
    [file] = scratch.materialise(spark.range(1, numPartitions=1), "test").inputFiles()
    assert spark.conf.get("spark.checkpoint.dir") in file
    with scratch.materialised(spark.range(1, numPartitions=1), "test") as temp_df:
        [temp_file] = temp_df.inputFiles()
    assert scratch.path_exists(spark, file)
    assert not scratch.path_exists(spark, temp_file)


def test_scratch_path_requires_checkpoint_directory_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ConsensaError, match="spark.checkpoint.dir"):
        scratch.new_scratch_path(SimpleNamespace(sparkContext=context, conf={}), "test")
