"""Tests that skew-aware joins match plain joins and distribute skewed keys across partitions."""

import random
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from consensa.operators.joins import (
    as_of_join,
    broadcast_if_small,
    find_skewed_keys,
    salted_join,
)
from consensa.session import session_settings
from consensa.sources.tables import literal_table
from tests.builders import rows_of

FORCE_SHUFFLE_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.enabled": "false",
}


@pytest.fixture
def lopsided(spark):
    """Return a skewed DataFrame of 90,000 rows: a third share one key and a third have a null key."""
    key = F.when(F.col("id") % 3 == 0, "hot").when(
        F.col("id") % 3 == 1, F.col("id").cast("string")
    )
    day = F.date_from_unix_date((F.col("id") % 1000).cast("int"))
    return spark.range(90_000, numPartitions=32).select(
        key.alias("key"), day.alias("day")
    )


def largest_task_share(df) -> float:
    partition_sizes = [
        n
        for _, n in df.groupBy(F.spark_partition_id())
        .agg(F.count(F.hash("*")))
        .collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


def test_finds_skewed_keys_and_ignores_nulls(spark, lopsided):
    with session_settings(spark, FORCE_SHUFFLE_SETTINGS):
        assert find_skewed_keys(lopsided.coalesce(2), "key", "day") == {
            "key": ["hot"],
            "day": [],
        }
    assert find_skewed_keys(lopsided.filter("length(key) > 99"), "key") == {"key": []}


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(spark, how):
    keys = ["hot"] * 9 + ["cold", "alone", None, None]
    df = literal_table(spark, [[key] for key in keys], "key string").repartition(4)
    lookup_df = literal_table(
        spark,
        [("hot", 1), ("hot", 2), ("cold", 3), (None, 4), ("unused", 5)],
        "key string, v int",
    )
    with session_settings(spark, FORCE_SHUFFLE_SETTINGS):
        joined_df = salted_join(df, lookup_df, "key", how, heavy=["hot", "alone"])
        assert rows_of(joined_df) == rows_of(df.join(lookup_df, "key", how))


def test_skewed_key_is_split_across_partitions(spark, lopsided):
    lookup_df = literal_table(
        spark,
        [("hot", date(1970, 1, 9), None)],
        "key string, valid_from date, valid_to date",
    )
    with session_settings(spark, FORCE_SHUFFLE_SETTINGS):
        assert largest_task_share(lopsided.join(lookup_df, "key", "left")) > 1 / 3
        assert largest_task_share(salted_join(lopsided, lookup_df, "key")) < 1 / 4
        assert largest_task_share(as_of_join(lopsided, lookup_df, "key", "day")) < 1 / 4


@pytest.mark.parametrize("heavy", [[], ["a"], ["a", "b", "z"]])
def test_as_of_join_matches_events_to_validity_periods(spark, heavy):
    rng = random.Random(2)
    days = [date(1969, 12, 28) + timedelta(offset) for offset in range(12)]
    periods = [
        ("a", days[2], days[4], 1),
        ("a", days[4], days[5], 2),
        ("a", days[7], None, 3),
        ("b", days[4], None, 4),
    ]
    events = [
        (rng.choice(["a", "a", "b", "z", None]), rng.choice([*days, None]))
        for _ in range(200)
    ]

    def get_expected_row(key, day):
        matches = (
            v
            for k, start, end, v in periods
            if k == key and day and start <= day < (end or date.max)
        )
        return key, day, next(matches, None)

    joined_df = as_of_join(
        literal_table(spark, events, "key string, day date"),
        literal_table(
            spark, periods, "key string, valid_from date, valid_to date, v int"
        ),
        "key",
        "day",
        heavy,
    )
    assert rows_of(joined_df.select("key", "day", "v")) == sorted(
        (get_expected_row(*event) for event in events), key=repr
    )


def test_only_small_dataframes_get_broadcast_hint(spark):
    small_df = spark.range(10)
    large_df = spark.range(10**9)
    assert broadcast_if_small(small_df) is not small_df
    assert broadcast_if_small(large_df) is large_df
