"""Per-stage and end-to-end tests for the corpus pipeline."""

import pytest

import corpus_pipeline
from consensa.llm.frames import checkpoint_and_clean_shuffles
from consensa.sources.tables import literal_table
from tests.llm.corpus import (
    make_documents_df,
    generate_random_text,
    rows_of,
    sample_text_from_vocabulary,
    with_clashing_columns,
    write_input_tables,
)

VOCABULARIES = {
    "aa": generate_random_text("aa", 300).split(),
    "bb": generate_random_text("bb", 300).split(),
}
METADATA_SCHEMA = "lang string, source string, n_chars long"


def text(seed, n_words: int = 150, lang: str = "aa") -> str:
    return sample_text_from_vocabulary(seed, n_words, VOCABULARIES[lang])


def make_document_row(
    doc_id: int | None, content: str | None, lang: str | None = "aa"
) -> tuple:
    return (
        doc_id,
        content,
        lang,
        f"source {(doc_id or 0) % 7}",
        content and len(content) or 0,
    )


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    clean_rows = [
        make_document_row(n, text(n, lang=lang), lang)
        for n, lang in enumerate(["aa", "bb"] * 40)
    ]
    dirty_rows = [
        make_document_row(100, "12345 !!!"),
        make_document_row(101, f"{text(101)}\n{text('footer', 60)}"),
        make_document_row(102, f"{text(102)}\n{text('footer', 60)}"),
        make_document_row(103, f"{text(0)} {text('more', 3)}"),
        make_document_row(104, f"{text(104)} {text('item', 30)}"),
    ]
    benchmark_df = literal_table(
        spark, [(1, text("item", 30))], "item_id long, text string"
    )
    documents_df = make_documents_df(spark, clean_rows + dirty_rows, METADATA_SCHEMA)
    return write_input_tables(
        tmp_path_factory.mktemp("corpus"),
        documents=documents_df,
        benchmark=benchmark_df,
    )


def test_pipeline_removes_only_injected_defects(spark, folder):
    token_counts = dict(
        rows_of(corpus_pipeline.run(spark, folder).groupBy("doc_id").sum("n_tokens"))
    )
    assert token_counts == dict.fromkeys([*range(80), 102], 151) | {101: 211}


@pytest.mark.parametrize(
    ("name", "kept"),
    [
        ("language_id", [None, 3, 3, 4, 5]),
        ("line_dedup", [None, 1, 2, 3, 3, 4, 5]),
        ("jaccard_join", [None, 1, 2, 3, 4, 5]),
        ("decontamination", [None, 1, 2, 3, 3, 4, 5]),
        ("packing", [None, 1, 2, 3, 3, 4, 5]),
    ],
)
def test_stages_handle_edge_case_rows(spark, folder, name, kept):
    rows = [
        make_document_row(None, text(0)),
        (1, None, None, None, None),
        make_document_row(2, ""),
        *[make_document_row(3, text(3))] * 2,
        make_document_row(4, text(4), None),
    ]
    df = with_clashing_columns(
        make_documents_df(
            spark, [*rows, make_document_row(5, text(5, 100_000))], METADATA_SCHEMA
        )
    )
    stage = dict(corpus_pipeline.STAGES)[name]
    result_df = checkpoint_and_clean_shuffles(stage(spark, df, folder), name)
    if name == "packing":
        result_df = result_df.filter("piece = 0")
    else:
        assert result_df.dtypes == df.dtypes and set(
            rows_of(result_df, "key", "row")
        ) == {("my key", "my row")}
    assert [
        doc_id for (doc_id,) in rows_of(result_df.orderBy("doc_id"), "doc_id")
    ] == kept
    assert (
        rows_of(checkpoint_and_clean_shuffles(stage(spark, df.limit(0), folder), name))
        == []
    )
