"""Tests for best-fit bin packing with conflict constraints."""

from collections import Counter, defaultdict

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer, models

from consensa.llm import jobs
from consensa.llm.packing import pack_best_fit, count_model_tokens, pack_documents
from tests.llm.corpus import (
    make_documents_df,
    generate_random_text,
    rows_of,
    with_clashing_columns,
)

LABELS = st.one_of(st.none(), st.integers(0, 4))


def assert_valid_bins(packed_df, capacity: int) -> int:
    """Assert that each bin is contiguous, within capacity and free of conflicts, and return the bin count."""
    bins = defaultdict(list)
    for row in packed_df.orderBy("bin_offset").collect():
        assert (
            row.bin_offset
            == sum(piece.n_tokens for piece in bins[row.bin_id])
            <= capacity - row.n_tokens
        )
        for column in ("source", "cluster"):
            assert row[column] is None or row[column] not in [
                piece[column] for piece in bins[row.bin_id]
            ]
        bins[row.bin_id].append(row)
    return len(bins)


@given(st.lists(st.tuples(st.integers(1, 10), LABELS, LABELS), min_size=1, max_size=40))
@settings(deadline=None, database=None)
def test_assigns_each_piece_to_best_fit_bin_without_conflict(pieces):
    bins, expected = [], []
    for piece in pieces:
        loads = [sum(size for size, _, _ in bin_pieces) for bin_pieces in bins]
        candidate_bins = [
            bin_id
            for bin_id, bin_pieces in enumerate(bins)
            if loads[bin_id] + piece[0] <= 10
            and not any(
                piece[i] is not None and piece[i] == other[i]
                for other in bin_pieces
                for i in (1, 2)
            )
        ]
        bin_id = max(candidate_bins, key=loads.__getitem__, default=len(bins))
        if not candidate_bins:
            bins.append([])
        expected.append((bin_id, loads[bin_id] if candidate_bins else 0))
        bins[bin_id].append(piece)
    assert pack_best_fit(*zip(*pieces), 10) == expected


def test_packs_all_edge_case_rows(spark):
    rows = [
        (1, None, "a"),
        (2, "", None),
        (None, "one two", None),
        (3, "x y", "b"),
        (3, "x y", "b"),
    ]
    df = make_documents_df(
        spark, [*rows, (4, generate_random_text(4, 200_000), "a")], "source string"
    )
    packed_df = pack_documents(with_clashing_columns(df), 1000, pool_pieces=50)
    assert_valid_bins(packed_df, 1000)
    assert dict(rows_of(packed_df.groupBy("doc_id").sum("n_tokens"))) == {
        1: 1,
        2: 1,
        None: 3,
        3: 6,
        4: 200_001,
    }
    assert sorted(rows_of(packed_df.filter("doc_id = 4"), "piece", "start")) == [
        (i, 1000 * i) for i in range(201)
    ]
    assert rows_of(pack_documents(df.limit(0), 1000)) == []


def test_skewed_cluster_is_spread_across_pools_regardless_of_input_order(spark):
    df = make_documents_df(
        spark,
        [(n, None, n % 7 + 1, n if n % 3 else -1) for n in range(600)],
        "tokens int, family long",
    )
    options = {
        "length": F.col("tokens"),
        "source": F.lit(None),
        "cluster": F.col("family"),
        "pool_pieces": 100,
    }
    packed_df = pack_documents(df, 10, **options)
    assert_valid_bins(packed_df, 10)
    assert (
        max(
            Counter(bin_id >> 32 for (bin_id,) in rows_of(packed_df, "bin_id")).values()
        )
        < 150
    )
    assert sorted(rows_of(packed_df)) == sorted(
        rows_of(pack_documents(df.orderBy(F.desc("doc_id")), 10, **options))
    )


def test_identical_rows_are_spread_across_pools(spark):
    rows = [
        (
            (n, generate_random_text(n, 3), f"site {n}")
            if n % 3
            else (None, "same old text", "mirror")
        )
        for n in range(3000)
    ]
    packed_df = pack_documents(
        make_documents_df(spark, rows, "source string"), 16, pool_pieces=100
    )
    assert_valid_bins(packed_df, 16)
    pool_sizes = Counter(bin_id >> 32 for (bin_id,) in rows_of(packed_df, "bin_id"))
    assert pool_sizes.total() == 3000 and max(pool_sizes.values()) < 200


def test_token_counts_ignore_tokenizer_truncation(spark, tmp_path):
    tokenizer = Tokenizer(models.BPE({"a": 0, "b": 1, "ab": 2}, [("a", "b")]))
    tokenizer.enable_truncation(4)
    tokenizer.save(str(tmp_path / "tokenizer.json"))
    df = make_documents_df(
        spark, [(1, None, "s"), (2, "abb" * 10, "s")], "source string"
    )
    packed_df = pack_documents(
        df, 8, length=count_model_tokens(spark, str(tmp_path / "tokenizer.json"))
    )
    assert dict(rows_of(packed_df.groupBy("doc_id").sum("n_tokens"))) == {1: 1, 2: 21}


def test_job_packs_sample_data_efficiently(spark, sample_folder):
    packed_df = jobs.pack_sequences(spark, sample_folder)
    texts = rows_of(jobs.read(spark, sample_folder, "documents"), "doc_id", "text")
    token_counts = {doc_id: len(text.encode().split()) + 1 for doc_id, text in texts}
    assert dict(rows_of(packed_df.groupBy("doc_id").sum("n_tokens"))) == token_counts
    assert (
        sum(token_counts.values())
        > 0.97
        * assert_valid_bins(packed_df, jobs.SEQUENCE_TOKENS)
        * jobs.SEQUENCE_TOKENS
    )
