"""Small input tables. Every id, label and note in them is made up for the tests."""

import random
from collections.abc import Sequence
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from consensa.codes import ANCESTRIES, ETHNICITY_SYSTEM, STANDARD_CATEGORIES
from consensa.sources.schemas import SCHEMAS

DELIVERED_AT = datetime(2020, 1, 5, 1, 0, 0, 123456)


def make_arrow_table(table_name: str, rows: Sequence[Sequence]) -> pa.Table:
    """Build an input table in Arrow format, padding missing trailing columns with nulls."""
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[table_name]))
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=False)) for row in rows], schema
    )


def make_df(
    spark: SparkSession, table_name: str, rows: Sequence[Sequence]
) -> DataFrame:
    """Return the result of ``make_arrow_table`` as a DataFrame."""
    return spark.createDataFrame(
        make_arrow_table(table_name, rows), StructType.fromDDL(SCHEMAS[table_name])
    )


def write_tables(output_dir: Path, **rows: Sequence[Sequence]) -> str:
    """Write every input table to ``output_dir`` as Parquet; tables that are not provided are written empty."""
    output_dir.mkdir(parents=True, exist_ok=True)
    for table_name in SCHEMAS:
        pq.write_table(
            make_arrow_table(table_name, rows.get(table_name, [])),
            output_dir / f"{table_name}.parquet",
        )
    return str(output_dir)


def rows_of(df: DataFrame) -> list[tuple]:
    """Collect a DataFrame's rows as tuples in a deterministic order."""
    return sorted(map(tuple, df.collect()), key=repr)


def concepts() -> list[tuple]:
    """Return a vocabulary with readable keys, codes shared by two systems, and descriptions that need CSV escaping."""
    label_overrides = {
        "B": None,
        "C": ' "quoted", padded ',
        "H": "two\nlines é",
        "J": "",
        "K": "back\\slash\r\n",
    }
    return [
        *[
            (
                f"e-{code}",
                code,
                ETHNICITY_SYSTEM,
                label_overrides.get(code, label),
                group,
            )
            for code, label, group in STANDARD_CATEGORIES
        ],
        *[
            (f"s-{code}", code, "source", None)
            for code in ("hes_apc", "hes_op", "hes_ae", "dams", "clinic")
        ],
        *[(f"g-{code}", code, "group", "NA") for code in ("100k_ca", "A", "dams")],
        *[
            (f"p-{code}", code, "programme", "99")
            for code in ("100k", "007", "a/b=ü c", "long" * 80)
        ],
    ]


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[tuple]]:
    """Generate tables that satisfy their key constraints but no others.

    Low-cardinality codes and dates make ties common, and one hot id accounts for a third of each feed. Every column
    that can hold null, malformed, duplicate or orphaned values does so in some row. The malformed text is intentional.
    """
    rng = random.Random(seed)
    ids = [f"{i:03}" for i in range(60)] + [
        "7",
        " 008",
        "o'x\"",
        "",
        "é",
        "￮",
        "\U00010000",
    ]
    dates = [date(1, 1, 1), date(1582, 10, 10), date(1900, 1, 1), date(9999, 12, 31)]
    dates += [date(2014, 12, 30) + timedelta(offset) for offset in (0, 1, 2, 400)] * 3
    dates += [date(2019, 10, 7), date(2019, 10, 6)]
    codes = list("AAABBCHJKRSSSXZ") + ["99"]
    malformed_codes = [
        None,
        "0",
        "9",
        "09",
        "1 ",
        "Q",
        "a",
        " b ",
        "\tA",
        "NA",
        "",
        "А",
        "ſ",
        "٣",
        "word " * 500,
    ]
    malformed_dates = [
        None,
        "",
        "2016",
        "2017-02-30",
        "0000-01-01",
        " 2015-01-01",
        "2015-1-1 00",
    ]
    malformed_dates += ["２０15-01-01", "+2015-01-01"]
    timestamps = [
        None,
        datetime(2015, 1, 1),
        datetime(2015, 1, 1, 23, 59, 59, 999999),
        datetime(1969, 12, 31, 12),
    ]

    def biased_choice(common: Sequence, rare: Sequence, rare_rate: float = 0.15):
        return rng.choice(rare if rng.random() < rare_rate else common)

    def random_date_string(malformed_rate: float = 0.15) -> str | None:
        return biased_choice(
            [rng.choice(dates).isoformat() + rng.choice(["", "", " 10:30:00", "0x"])],
            malformed_dates,
            malformed_rate,
        )

    def random_join_key(null_rate: float = 0.1) -> int | None:
        return biased_choice(range(45), [None], null_rate)

    def make_visit() -> tuple:
        if rng.random() < 0.3:
            delivered_at = rng.choice(
                [None, DELIVERED_AT + timedelta(microseconds=1), datetime(2015, 1, 1)]
            )
            return (
                rng.choice(ids),
                rng.choice(codes),
                random_date_string(0),
                random_join_key(),
                "PV1",
                delivered_at,
            )
        participant_id = biased_choice([*ids, None, None], ["999"], 0.45)
        provider = rng.choice(["PV1", "pv1", "", None, "￮", "\U00010000"])
        return (
            participant_id,
            biased_choice(codes, malformed_codes),
            random_date_string(),
            random_join_key(),
            provider,
            DELIVERED_AT,
        )

    def make_sample(index: int) -> tuple:
        weights = [rng.choice([0, 0, 0, 1, 1, 4, 40]) for _ in range(5)]
        proportions = [weight / max(sum(weights), 1) for weight in weights]
        if rng.random() < 0.25:
            proportions[rng.randrange(5)] = rng.choice(
                [None, float("nan"), float("inf"), -0.01, 1.01, 0.5, 1e-7]
            )
        note = rng.choice([None, 'tab\there "quoted', "line\nbreak", "NA", "\\"])
        return (
            rng.choice([*ids, None, "stranger"]),
            biased_choice([f"SM{index}"], [None]),
            *proportions,
            30.0,
            note,
        )

    def make_participant_record(index: int) -> tuple:
        def make_report() -> tuple | None:
            source = biased_choice(
                ["dams", "hes_apc", "clinic"], [None, "DAMS", "100k"], 0.04
            )
            return biased_choice(
                [
                    (
                        biased_choice(codes, malformed_codes, 0.04),
                        source,
                        random_date_string(0.04),
                    )
                ],
                [None],
                0.02,
            )

        return (
            index * 7 % 101,
            biased_choice(ids[30:], [None, "newcomer"]),
            biased_choice(["100k_ca", "A"], [None, "100k"], 0.08),
            rng.choice([True, False, None]),
            biased_choice(["100k", "007"], [None, "", "A"], 0.08),
            biased_choice(
                [[make_report() for _ in range(rng.randrange(4))] * rng.choice([1, 2])],
                [None],
            ),
        )

    def with_duplicates(rows: list[tuple]) -> list[tuple]:
        return rng.sample(rows + rows[: len(rows) // 8], len(rows) + len(rows) // 8)

    programme_uids = [uid for uid, *_ in concepts() if uid.startswith("p-")]
    reports = {
        (
            biased_choice(ids[:25], [*ids[25:55], *ids[60:]], 0.2),
            biased_choice(
                [f"e-{code}" for code in codes], ["g-A", "p-007", "nowhere"], 0.08
            ),
            biased_choice(
                ["s-hes_apc", "s-dams"],
                ["s-hes_op", "s-hes_ae", "s-clinic", "g-dams", "nowhere"],
                0.3,
            ),
            rng.choice(dates),
        )
        for _ in range(300)
    }
    return {
        **{
            feed: with_duplicates([make_visit() for _ in range(400)])
            for feed in ("apc", "op", "ae")
        },
        "registration": with_duplicates(
            [
                (
                    random_join_key(),
                    rng.choice([*ids, None]),
                    biased_choice(codes, malformed_codes),
                    random_join_key(0.5),
                    random_join_key(0.5),
                )
                for _ in range(110)
            ]
        ),
        "event_detail": with_duplicates(
            [(random_join_key(), rng.choice(timestamps)) for _ in range(60)]
        ),
        "rare_diseases_subject": with_duplicates(
            [(random_join_key(), random_join_key()) for _ in range(70)]
        ),
        "rare_diseases_message": with_duplicates(
            [(random_join_key(), rng.choice(timestamps)) for _ in range(60)]
        ),
        "sample_stats": with_duplicates([make_sample(i) for i in range(90)]),
        "participant_record": [make_participant_record(i) for i in range(100)],
        "concept": concepts(),
        "participant": [
            (
                participant_id,
                biased_choice(["g-100k_ca", "g-A"], [None, "nowhere", "e-A"]),
                rng.choice([True, True, False, None]),
                biased_choice(programme_uids, ["nowhere", "g-A"]),
            )
            for participant_id in ids[3:]
        ],
        "reported_ethnicity": sorted(reports),
        "ancestry_concept": [
            (f"a-{name}", name, "ancestry", None) for name in ANCESTRIES
        ],
        "predicted_ancestry": with_duplicates(
            [
                (
                    rng.choice(ids),
                    biased_choice(
                        [f"a-{name}" for name in ANCESTRIES], ["african", "e-A"]
                    ),
                    biased_choice([0.0, 0.25, 1.0], [-0.01, 1.01, float("nan")]),
                )
                for _ in range(150)
            ]
        ),
        "withdrawal": list(
            enumerate(
                [*ids[::5], *ids[:2], "999", "8", "010 ", "newcomer", "o'x\"", None]
            )
        ),
    }
