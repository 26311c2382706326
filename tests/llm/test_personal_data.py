"""Finding personal data. Every address, number, key and password is made up for the tests."""

import hashlib
import random
import re

from pyspark.sql import functions as F

from consensa.llm import jobs
from consensa.llm.personal_data import BootstrapConfig, find_personal_data, redact_spans
from consensa.sources.tables import literal_table
from tests.llm.corpus import (
    make_documents_df,
    rows_of,
    with_clashing_columns,
    write_input_tables,
)


def extract_digits(value: str) -> list[int]:
    return [int(digit) for digit in re.findall("[0-9]", value)]


def is_card(value: str) -> bool:
    luhn_sum = sum(
        sum(divmod(digit * (1 + i % 2), 10))
        for i, digit in enumerate(reversed(extract_digits(value)))
    )
    return 12 <= len(extract_digits(value)) <= 19 and luhn_sum % 10 == 0


PII_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: all(int(octet) <= 255 for octet in value.split(".")),
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
}


def detect_pii_reference(doc_id: int, text: str | None) -> tuple:
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in PII_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    serialised_spans = ",".join(
        ":".join(map(str, span)) for span in sorted(spans, key=lambda span: span[1])
    )
    counts = [sum(span[0] == kind for span in spans) for kind in PII_RULES]
    return (
        doc_id,
        *counts,
        hashlib.sha256(serialised_spans.encode()).hexdigest(),
        serialised_spans,
    )


def assert_job_matches_reference(spark, input_dir: str) -> None:
    texts = dict(rows_of(jobs.read(spark, input_dir, "documents"), "doc_id", "text"))
    actual = rows_of(jobs.detect_pii_spans(spark, input_dir))
    assert len(actual) == len(texts)
    for *summary, spans, _ in actual:
        rule_spans = ",".join(
            span for span in spans.split(",") if not span.startswith("likely_")
        )
        assert (*summary, rule_spans) == detect_pii_reference(
            summary[0], texts[summary[0]]
        )


def detect_learned_spans(
    spark, texts: list[str], **options
) -> set[tuple[int, str, str]]:
    spans_df = find_personal_data(
        make_documents_df(spark, enumerate(texts)), **options
    ).select("doc_id", F.inline("spans"))
    spans = rows_of(spans_df.filter("NOT by_rule"), "doc_id", "kind", "start", "end")
    return {
        (doc_id, kind, texts[doc_id][start:end]) for doc_id, kind, start, end in spans
    }


def test_rules_match_reference_regexes_on_fuzzed_texts(spark, tmp_path):
    fragments = "a@b.c x_ @ . . - + ( ) 1 0 25 256 0001 10.0.0.1 4111111111111111 4111-1111 +44 2079460958 é 😀".split()
    rng = random.Random(4)
    rows = [
        (n, "".join(rng.choices([*fragments, " ", " ", "\n"], k=rng.randint(0, 40))))
        for n in range(1500)
    ]
    assert_job_matches_reference(
        spark,
        write_input_tables(
            tmp_path, documents=make_documents_df(spark, [*rows, (-1, None)])
        ),
    )


def test_bootstrapping_finds_new_identifiers_over_multiple_passes(spark):
    local_numbers = [f"020 7946 000{n}" for n in range(8)]
    texts = [
        "Her fax is 0161-496-0000 now.",
        "Order 7654321 left on 2020-01-02.",
        *[f"Please ring me on {number} today." for number in local_numbers],
        *[f"Her fax is {number} now." for number in local_numbers],
        *[f"Please ring me on +44 20 7946 01{n:02} today." for n in range(40)],
    ]
    first_pass_spans = {
        (doc_id, "phone", number)
        for doc_id, number in enumerate(local_numbers * 2, start=2)
    }
    assert (
        detect_learned_spans(spark, texts, bootstrap=BootstrapConfig(max_passes=1))
        == first_pass_spans
    )
    assert detect_learned_spans(spark, texts) == first_pass_spans | {
        (0, "phone", "0161-496-0000")
    }


def test_does_not_learn_from_ambiguous_contexts_or_duplicates(spark):
    texts = [
        f"See the {value} here."
        for n in range(20)
        for value in (f"u{n}@example.org", f"10.0.0.{n}")
    ]
    texts += ["Write to me@example.org soon."] * 50
    assert (
        detect_learned_spans(
            spark, [*texts, "See the 7654321 here.", "Write to 7654322 soon."]
        )
        == set()
    )


def test_learns_new_pii_kind_from_custom_seeds(spark):
    seeds_df = literal_table(
        spark, [(f"AB-100{n}", "staff") for n in range(8)], "value string, kind string"
    )
    spans = detect_learned_spans(
        spark,
        ["Staff number XY/77/21.", *[f"Staff number AB-100{n}." for n in range(8)]],
        seeds=seeds_df,
    )
    assert len(spans) == 9 and (0, "staff", "XY/77/21") in spans


def test_bootstrapping_finds_secrets_with_other_labels_and_formats(spark):
    # Fake credentials: hashes of small integers, and keys made of one repeated letter.
    tokens = [hashlib.sha1(bytes([n])).hexdigest() for n in range(60)]
    passwords = [hashlib.md5(bytes([n])).hexdigest()[:20] for n in range(12)]
    keys = ["AKIA" + "X" * 16, "ghp_" + "x" * 36]
    secrets = [
        *[(f'api_token = "{token}"', token) for token in tokens],
        *[(f"passwd={password}", password) for password in [*passwords, "tulip-42"]],
        *[(f"Use {key}.", key) for key in keys],
    ]
    non_secrets = [
        f"Fixed in {hashlib.sha1(b'commit').hexdigest()}.",
        "timeout = 3600000",
        "AKIA" + "X" * 17,
    ]
    texts = [text for text, _ in secrets] + non_secrets
    expected = {(doc_id, "secret", value) for doc_id, (_, value) in enumerate(secrets)}
    assert detect_learned_spans(
        spark, texts, bootstrap=BootstrapConfig(max_passes=1)
    ) == expected - {(72, "secret", "tulip-42")}
    assert detect_learned_spans(spark, texts) == expected


def test_secret_containing_card_number_is_fully_redacted(spark):
    # Fake keys that embed a well-known test card number.
    card = "4111111111111111"
    expected_by_text = {
        f'token = "abcdefab{card}cdefabcd"': ('token = "[secret]"', ["secret", "card"]),
        f"Use AKIA{card}.": ("Use [secret].", ["secret", "card"]),
        f"Fixed in abcd{card}ef.": ("Fixed in abcd[card]ef.", ["card"]),
        f"AKIA{'X' * 16}%me@example.org": ("[email]", ["email"]),
    }
    df = make_documents_df(spark, enumerate(expected_by_text))
    spans_df = df.join(find_personal_data(df), "doc_id").orderBy("doc_id")
    rows = spans_df.select(
        redact_spans(F.col("text"), F.col("spans")), "spans.kind"
    ).collect()
    assert list(map(tuple, rows)) == list(expected_by_text.values())


def test_handles_edge_case_rows(spark):
    pathological_text = " , ".join(
        ["1 " * 100_000, "a" * 300_000 + "@", "7" * 300_000, "a@b" + ".c" * 100_000]
    )
    rows = [
        (None, "a@b.c"),
        (1, None),
        (2, ""),
        (3, "1.2.3.4"),
        (3, "1.2.3.4"),
        (4, pathological_text),
        (5, "é a@b.c " * 30_000),
    ]
    df = with_clashing_columns(make_documents_df(spark, rows))
    last_span_end = F.try_element_at("spans.end", F.lit(-1))
    actual = rows_of(
        find_personal_data(df).orderBy("doc_id"), F.size("spans"), last_span_end
    )
    assert actual == [
        (1, 5),
        (0, None),
        (0, None),
        (1, 7),
        (1, 7),
        (1, len(pathological_text)),
        (30_000, 239_999),
    ]
    assert rows_of(find_personal_data(df.limit(0))) == []


def test_redaction_replaces_spans_with_placeholders(spark):
    df = make_documents_df(
        spark,
        enumerate([None, "nothing", "😀 a@b.c, then\n10.0.0.1.", "1.2.3.4@b.c is one"]),
    )
    spans_df = df.join(find_personal_data(df), "doc_id").orderBy("doc_id")
    redacted_texts = [
        text
        for (text,) in rows_of(spans_df, redact_spans(F.col("text"), F.col("spans")))
    ]
    assert redacted_texts == [
        None,
        "nothing",
        "😀 [email], then\n[ip].",
        "[email] is one",
    ]


def test_job_matches_reference_on_sample_data(spark, sample_folder):
    assert_job_matches_reference(spark, sample_folder)
