"""Tests that compare column expressions with plain Python results."""

import random
import re
from datetime import date

from pyspark.sql import functions as F

from consensa.functions.bins import bin_index
from consensa.functions.dates import leading_date
from consensa.functions.ethnicity import is_legacy, tidied
from consensa.functions.lists import (
    literal_array,
    collect_indexes,
    position_in,
    map_lookup,
)
from consensa.sources.tables import literal_table


def evaluate(spark, expression, values, data_type="string") -> list:
    df = literal_table(spark, enumerate(values), f"at int, x {data_type}")
    return [
        value for _, value in sorted(df.select("at", expression(F.col("x"))).collect())
    ]


def test_leading_date_accepts_only_valid_iso_dates(spark):
    def parse_expected(text):
        try:
            return date.fromisoformat(re.match(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", text)[0])
        except (TypeError, ValueError):
            return None

    # Edge cases, plus a valid date deliberately corrupted one character at a time.
    texts = [
        None,
        "",
        "2016",
        "20160101",
        "1900-02-29",
        "2000-02-29",
        "0000-01-01",
        "0001-01-01",
        "2016-01-011",
    ]
    texts += [
        "2016-02-29"[:i] + char + "2016-02-29"[i + 1 :]
        for i in range(10)
        for char in "039 -+T\n٣"
    ]
    assert evaluate(spark, leading_date, texts) == [
        parse_expected(text) for text in texts
    ]


def test_only_single_ascii_digits_are_legacy_codes(spark):
    assert evaluate(spark, is_legacy, ["0", "9", "99", "09", "1 ", "٣", None]) == [
        True,
        True,
        *[False] * 4,
        None,
    ]


def test_normalisation_preserves_tabs_and_non_ascii_letters(spark):
    assert evaluate(spark, tidied, [" a ", "\ta", "ſ", "é"]) == ["A", "\tA", "ſ", "é"]


def test_bins_are_closed_on_the_right(spark):
    assert evaluate(
        spark, lambda x: bin_index(x, F.lit(100)), [1, 50, 51, 150, 151], "long"
    ) == [0, 0, 1, 1, 2]


def test_lookups_handle_special_characters(spark):
    texts = ["it's", "back\\slash", "{x}", "${spark.app.name}", "two\nlines", ""]
    assert evaluate(
        spark, lambda x: position_in(x, texts), [*texts, "other", None]
    ) == [1, 2, 3, 4, 5, 6, None, None]
    assert evaluate(
        spark, lambda x: map_lookup(x, {"a": "it's"}), ["a", "b", None]
    ) == ["it's", None, None]


def test_literal_array_preserves_float_precision(spark):
    numbers = [[0.1 + 0.2, 5e-324], [float("-inf"), 1e300]]
    assert spark.range(1).select(literal_array(numbers)).first()[0] == numbers


def test_collect_indexes_spans_multiple_64_bit_words(spark):
    rng = random.Random(3)
    rows = [
        (rng.randrange(4), rng.choice([0, 63, 64, 127, 128, None, rng.randrange(150)]))
        for _ in range(60)
    ]
    rows.append((9, None))
    indexes_df = (
        literal_table(spark, rows, "key int, at int")
        .groupBy("key")
        .agg(collect_indexes(F.col("at"), 150))
    )
    assert dict(indexes_df.collect()) == {
        key: sorted({index for k, index in rows if k == key} - {None})
        for key, _ in rows
    }
