"""Tests for word and shingle hashing, array expressions, and bounded sampling."""

import re
from itertools import accumulate
from operator import add

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from consensa.llm.arrays import exclusive_scan
from consensa.llm.frames import sample_labelled_examples
from consensa.llm.shingles import compute_shingle_sets
from consensa.llm.words import ALPHANUMERIC_TABLE, hash_words
from consensa.sources.tables import literal_table
from tests.llm.corpus import make_documents_df, generate_random_text, rows_of

TEXT_FRAGMENTS = [
    "a",
    "A",
    "b",
    "é",
    "É",
    " ",
    "\n",
    "\0",
    "-",
    "abcdefgh",
    "abcdefghabcdefgh",
]
TEXTS = st.lists(
    st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=40).map("".join).map(str.encode),
    min_size=1,
    max_size=6,
)


def assert_one_to_one(hashes: list, originals: list) -> None:
    assert (
        len(set(hashes))
        == len(set(originals))
        == len(set(zip(hashes, originals, strict=True)))
    )


@given(TEXTS)
@settings(deadline=None, database=None)
def test_word_hashes_are_equal_iff_words_are_equal(texts):
    expected = [
        re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text.lower()) for text in texts
    ]
    hashes, offsets = hash_words(texts, ALPHANUMERIC_TABLE)
    assert offsets.tolist() == [0, *accumulate(map(len, expected))]
    assert_one_to_one(hashes.tolist(), [word for words in expected for word in words])


@given(TEXTS, st.integers(1, 5))
@settings(deadline=None, database=None)
def test_shingle_hashing_preserves_set_and_intersection_sizes(texts, width):
    tokenised = [text.lower().split() for text in texts]
    expected = [
        {tuple(words[i : i + width]) for i in range(max(len(words) - width + 1, 1))}
        - {()}
        for words in tokenised
    ]
    hashes, offsets = compute_shingle_sets(texts, width)
    actual = [hashes[start:end].tolist() for start, end in zip(offsets, offsets[1:])]
    assert [len(shingles) for shingles in actual] == [
        len(shingles) for shingles in expected
    ]
    assert [len({*a} & {*b}) for a in actual for b in actual] == [
        len(a & b) for a in expected for b in expected
    ]


def test_exclusive_scan_accumulates_across_chunk_boundaries(spark):
    arrays = [
        [(i * 37) % 101 for i in range(length)]
        for length in (0, 1, 127, 128, 129, 256, 1000)
    ]
    df = literal_table(spark, [(values,) for values in arrays], "each array<int>")
    for values, sums, maxima in rows_of(
        df,
        "each",
        exclusive_scan(F.col("each"), add),
        exclusive_scan(F.col("each"), F.greatest),
    ):
        assert sums == list(accumulate(values, initial=0))[:-1]
        assert maxima == list(accumulate(values, max, initial=0))[:-1]


def test_sampling_respects_row_and_size_limits(spark):
    documents_df = make_documents_df(
        spark, [(doc_id, generate_random_text(doc_id, 20)) for doc_id in range(100)]
    )
    labels_df = spark.range(500).select(
        F.col("id").alias("doc_id"), F.lit(1).alias("grade")
    )
    assert (
        sample_labelled_examples(documents_df, labels_df, "grade", 30, 10**6).count()
        == 30
    )
    sizes = [
        len(text)
        for (text,) in rows_of(
            sample_labelled_examples(documents_df, labels_df, "grade", 30, 1000), "text"
        )
    ]
    assert 800 < sum(sizes) <= 1000


def test_sampling_handles_nulls_and_duplicates(spark):
    documents_df = make_documents_df(
        spark,
        [
            (1, "same"),
            (2, "same"),
            (3, None),
            (4, "twice"),
            (4, "twice"),
            (5, "no"),
            (None, "x"),
        ],
    )
    grades = [(1, 0), (2, 1), (3, 1), (4, 0), (4, 2), (5, None), (None, 1)]
    labels_df = literal_table(spark, grades, "doc_id long, grade int")
    examples_df = sample_labelled_examples(documents_df, labels_df, "grade", 100, 1000)
    assert sorted(rows_of(examples_df, "doc_id", "text", "label")) == [
        (1, "same", 0),
        (3, "", 1),
        (4, "twice", 2),
    ]
