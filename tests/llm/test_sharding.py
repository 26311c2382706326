"""Tests for sharding with balanced label propagation."""

import zlib
from itertools import combinations

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from consensa.llm import jobs
from consensa.llm.sharding import (
    assign_balanced_shards,
    find_cut_edges,
    build_group_edges,
    write_shards,
)
from consensa.session import session_settings
from consensa.sources.tables import literal_table
from tests.llm.corpus import (
    make_documents_df,
    rows_of,
    with_clashing_columns,
    write_input_tables,
)

EDGE_SCHEMA = "doc_id long, neighbour long"


def loads(shards_df) -> list[int]:
    """Assert that each shard's slots are contiguous from zero, and return the total size of each shard."""
    shard_stats = rows_of(
        shards_df.groupBy("shard").agg(
            F.sum("size"), F.sort_array(F.collect_list("slot"))
        )
    )
    assert all(slots == list(range(len(slots))) for _, _, slots in shard_stats)
    return [load for _, load, _ in shard_stats]


def test_label_propagation_reduces_cut_edges_within_capacity(spark):
    nodes_df = spark.range(400).select(
        F.col("id").alias("doc_id"), F.lit(10).alias("size")
    )
    edges_df = literal_table(
        spark,
        [pair for n in range(0, 400, 8) for pair in combinations(range(n, n + 8), 2)],
        EDGE_SCHEMA,
    )
    initial_df, refined_df = (
        assign_balanced_shards(nodes_df, edges_df, 4, slack=0.2, max_passes=passes)
        for passes in (0, 8)
    )
    assert loads(initial_df) == [1000] * 4 and max(loads(refined_df)) <= 1200
    assert (
        find_cut_edges(refined_df, edges_df).count()
        < find_cut_edges(initial_df, edges_df).count() / 4
    )


def test_oversized_group_fills_a_shard_regardless_of_partitioning(spark):
    rows = [(n, n % 9 + 1, n if n % 3 else -1) for n in range(1500)]
    nodes_df = literal_table(spark, rows, "doc_id long, size int, of long")
    shards_df = assign_balanced_shards(nodes_df, build_group_edges(nodes_df, "of"), 8)
    mean_load = sum(loads(shards_df)) / 8
    assert all(
        abs(load - mean_load) <= 0.01 * mean_load + 9 for load in loads(shards_df)
    )
    assert (
        max(
            load
            for _, load in rows_of(
                shards_df.filter("of = -1").groupBy("shard").sum("size")
            )
        )
        >= mean_load
    )
    with session_settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        repartitioned_rows = rows_of(
            assign_balanced_shards(
                nodes_df.repartition(5), build_group_edges(nodes_df, "of"), 8
            )
        )
    assert sorted(repartitioned_rows) == sorted(rows_of(shards_df))


def test_handles_edge_case_rows(spark):
    sizes = [
        (None, 5),
        (None, 5),
        (1, None),
        (2, 3),
        (2, 3),
        (3, 0),
        (4, 10**12),
        (5, 1),
    ]
    nodes_df = with_clashing_columns(
        literal_table(spark, sizes, "doc_id long, size long")
    )
    edges_df = with_clashing_columns(
        literal_table(spark, [(2, 5), (5, 2), (2, 2), (1, None), (3, 77)], EDGE_SCHEMA)
    )
    shards_df = assign_balanced_shards(nodes_df, edges_df, 3)
    assert sum(filter(None, loads(shards_df))) == 10**12 + 17
    assert rows_of(shards_df.filter("shard BETWEEN 0 AND 2"), "before") == [
        ("my before",)
    ] * len(sizes)
    assert len(set(rows_of(shards_df.filter("doc_id IN (2, 5)"), "shard"))) == 1
    assert (
        rows_of(assign_balanced_shards(nodes_df.limit(0), edges_df.limit(0), 3)) == []
    )


def test_writes_all_rows_in_slot_order(spark, tmp_path):
    rows = [(None, "nameless"), (None, None), *[(n, str(n)) for n in range(40)]]
    assignments = [
        (None, 0, 40),
        (None, 1, 40),
        *[(n, n % 2, 39 - n) for n in range(40)],
    ]
    shards_df = literal_table(spark, assignments, "doc_id long, shard int, slot long")
    write_shards(
        with_clashing_columns(make_documents_df(spark, rows)),
        shards_df,
        str(tmp_path / "out"),
    )
    for shard, expected_ids in enumerate(
        [[*range(38, -1, -2), None, None], [*range(39, 0, -2)]]
    ):
        assert (
            pq.read_table(tmp_path / "out" / f"shard={shard}")["doc_id"].to_pylist()
            == expected_ids
        )


def test_job_computes_size_and_checksum_for_edge_case_texts(spark, tmp_path):
    texts = [None, "", "é😀", "x" * 3_000_000]
    shards_df = jobs.assign_document_shards(
        spark,
        write_input_tables(
            tmp_path, documents=make_documents_df(spark, enumerate(texts))
        ),
    )
    encoded_texts = [(text or "").encode() for text in texts]
    expected = [
        (len(text_bytes) + 1, zlib.crc32(text_bytes)) for text_bytes in encoded_texts
    ]
    assert rows_of(shards_df.orderBy("doc_id"), "size", "text_crc32") == expected


def test_job_balances_shards_and_colocates_duplicates_on_sample_data(
    spark, sample_folder
):
    shards_df = jobs.assign_document_shards(spark, sample_folder)
    sizes = loads(shards_df)
    assert len(sizes) == 16 and max(sizes) < 1.04 * min(sizes)
    joined_df = shards_df.join(
        jobs.read(spark, sample_folder, "documents"), "doc_id", "right"
    )
    assert set(
        rows_of(
            joined_df.groupBy("text").agg(F.count_distinct("shard").alias("n")), "n"
        )
    ) == {(1,)}
