"""Tests for compression-based language identification, using synthetic languages."""

import pytest
from pyspark.sql import functions as F

from consensa.llm import jobs
from consensa.llm.language import fit_dictionaries, identify_languages
from tests.llm.corpus import (
    make_documents_df,
    generate_random_text,
    rows_of,
    sample_text_from_vocabulary,
    with_clashing_columns,
    write_input_tables,
)

# The first two languages share an alphabet, so only their vocabularies distinguish them.
LETTERS = {"aa": "abcdefghijklmnop", "bb": "abcdefghijklmnop", "cc": "äöüéxyz"}
VOCABULARIES = {
    language: generate_random_text(language, 300, letters).split()
    for language, letters in LETTERS.items()
}
LANGUAGES = list(VOCABULARIES)


@pytest.fixture(scope="module")
def labelled(spark):
    rows = [
        (
            n,
            sample_text_from_vocabulary(n, 60, VOCABULARIES[LANGUAGES[n % 3]]),
            LANGUAGES[n % 3],
        )
        for n in range(300)
    ]
    return make_documents_df(
        spark,
        [*rows, (300, None, "dd"), (301, "123", "dd"), (302, "unlabelled", None)],
        "lang string",
    )


@pytest.fixture(scope="module")
def dictionaries(labelled):
    return fit_dictionaries(with_clashing_columns(labelled.filter("doc_id >= 90")))


def test_identifies_held_out_texts_ignoring_case_and_non_letters(
    labelled, dictionaries
):
    held_out_df = labelled.filter("doc_id < 90").withColumn(
        "text", F.upper(F.replace("text", F.lit(" "), F.lit("!! 7 ")))
    )
    assert list(dictionaries) == LANGUAGES
    for row in identify_languages(held_out_df, dictionaries).collect():
        assert (row.lang_pred, row.rejected) == (
            LANGUAGES[row.doc_id % 3],
            False,
        ) and 0.99 < row.score <= 1


def test_rejects_low_margin_predictions(spark, dictionaries):
    word_pairs = zip(
        *(sorted(VOCABULARIES[language], key=len) for language in ("aa", "bb"))
    )
    mixed_text = " ".join(
        f"{aa_word} {bb_word}"
        for aa_word, bb_word in word_pairs
        if len(aa_word) == len(bb_word)
    )
    df = make_documents_df(
        spark, [(1, mixed_text), (2, generate_random_text("greek", 200, "αβγδεζηθ"))]
    )
    for row in identify_languages(df, dictionaries).collect():
        assert row.rejected and row.lang_pred in LANGUAGES and row.score < 0.9
    identical_dictionaries = {"second": dictionaries["aa"], "first": dictionaries["aa"]}
    assert rows_of(
        identify_languages(df.filter("doc_id = 1"), identical_dictionaries)
    ) == [(1, "first", 0.5, 0.0, True)]


def test_handles_edge_case_rows(spark, dictionaries):
    long_text = (
        sample_text_from_vocabulary(0, 2000, VOCABULARIES["aa"])
        + " "
        + sample_text_from_vocabulary(0, 300_000, VOCABULARIES["bb"])
    )
    short_text = sample_text_from_vocabulary(1, 30, VOCABULARIES["cc"])
    rows = [
        (1, None),
        (2, ""),
        (3, "12 ² ½ _ … 😀"),
        (4, long_text),
        (None, short_text),
        (5, short_text),
        (5, short_text),
    ]
    df = with_clashing_columns(make_documents_df(spark, rows))
    actual = rows_of(
        identify_languages(df, dictionaries).orderBy("doc_id"),
        "lang_pred",
        F.round("score", 3),
        "rejected",
    )
    assert actual == [
        ("cc", 1, False),
        *[("und", 0, True)] * 3,
        ("bb", 1, False),
        *[("cc", 1, False)] * 2,
    ]
    assert rows_of(identify_languages(df.limit(0), dictionaries)) == []


def test_handles_single_language_and_empty_models(labelled, dictionaries):
    df = labelled.filter("doc_id IN (0, 300)").orderBy("doc_id")
    single_language_df = identify_languages(df, {"aa": dictionaries["aa"]})
    assert rows_of(single_language_df, "lang_pred", "rejected") == [
        ("aa", False),
        ("und", True),
    ]
    assert fit_dictionaries(labelled.limit(0)) == {}
    assert rows_of(identify_languages(df, {}), "lang_pred", "rejected") == [
        ("und", False),
        ("und", True),
    ]


def test_max_passages_limits_model_size_and_keeps_all_languages(labelled):
    capped_dictionaries = fit_dictionaries(labelled, max_passages=6)
    assert list(capped_dictionaries) == LANGUAGES and all(
        len(content.decode()) <= 2 * 258 for content in capped_dictionaries.values()
    )


def test_job_excludes_held_out_rows_from_training(spark, labelled, tmp_path):
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    mislabelled_df = labelled.withColumn(
        "lang", F.when(is_held_out, "zz").otherwise(F.col("lang"))
    )
    input_dir = write_input_tables(tmp_path, documents=mislabelled_df)
    assert {
        row.lang_pred for row in jobs.predict_languages(spark, input_dir).collect()
    } == {*LANGUAGES, "und"}


def test_job_accuracy_on_sample_data(spark, sample_folder):
    predictions_df = jobs.predict_languages(spark, sample_folder).join(
        jobs.read(spark, sample_folder, "documents"), "doc_id"
    )
    metrics = [
        F.avg(flag.cast("int"))
        for flag in (F.col("lang_pred") == F.col("lang"), F.col("rejected"))
    ]
    accuracy, rejection_rate = predictions_df.filter("held_out").agg(*metrics).first()
    assert accuracy > 0.97 and rejection_rate < 0.02
