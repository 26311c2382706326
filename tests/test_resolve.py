"""Test the resolver on hand-written cases and on random reports against a brute-force reference."""

import random
from datetime import date

import pytest

from consensa.codes import USABLE_CODES
from consensa.operators import resolve
from consensa.operators.history import build_resolved_periods
from consensa.operators.policy import ResolutionPolicy
from consensa.plans.resolution import best_ethnicity
from consensa.sources.tables import literal_table
from consensa.streaming.live import current_codes
from tests.builders import concepts, make_df, rows_of

SCHEMA = "participant_id string, ethnicity_code string, source string, source_date date"

# Maps reports, written as code/source/year, to the expected code and deciding rule.
CASES = {
    "A/dams/2000 B/hes_apc/1900 C/hes_apc/1900": ("A", "recency"),
    "A/dams/2000 B/hes_apc/1900 A/hes_apc/1900": ("A", "recency"),
    "A/dams/1900 B/hes_apc/1900 C/dams/1900": ("B", "source"),
    "H/dams/1900 C/dams/1900 J/dams/1900": ("C", "prevalence"),
    "S/dams/1900 J/dams/1900": ("J", "only_code"),
    "S/dams/1900 Z/dams/1900": ("S", "other_fallback"),
    "99/dams/1900 X/dams/1900 Z/dams/1900": ("99", "unknown_fallback"),
    "B/hes_apc/2001 B/hes_apc/2002 A/hes_apc/2010": ("B", "count"),
    "A/dams/2001 A/hes_apc/2002 B/dams/2003": ("B", "recency"),
    "S/dams/2001 S/dams/2002 J/dams/1999": ("J", "only_code"),
    "A/hes_op/2001": ("99", "unknown_fallback"),
    "A/hes_op/2001 S/hes_op/2000": ("S", "other_fallback"),
    "R/dams/2001 S/dams/2002": ("R", "only_code"),
    "E/dams/1 E/dams/2 A/hes_apc/9999": ("E", "count"),
    "X/dams/2001": ("99", "unknown_fallback"),
}


@pytest.fixture(scope="module")
def worked_cases(spark):
    reports = [(case, *report.split("/")) for case in CASES for report in case.split()]
    return literal_table(
        spark, [(*report, date(int(year), 1, 1)) for *report, year in reports], SCHEMA
    )


@pytest.fixture(scope="module")
def random_reports():
    rng = random.Random(5)
    ids = ["busy"] * 40 + [str(number) for number in range(80)]
    sources = ["hes_apc", "dams", "hes_op", None]
    days = [date(2001, 1, day) for day in range(1, 20)]
    return list(
        {tuple(map(rng.choice, (ids, "ABCESX", sources, days))) for _ in range(900)}
    )


def brute_force_resolve(reports) -> str:
    def ranking_key(candidate):
        days = [day for _, code, source, day in reports if (code, source) == candidate]
        return (
            len(days),
            max(days),
            candidate[1] == "hes_apc",
            -USABLE_CODES.index(candidate[0]),
        )

    candidates = {
        report[1:3]
        for report in reports
        if report[1] in USABLE_CODES and report[2] in ("hes_apc", "dams")
    }
    if candidates:
        return max(candidates, key=ranking_key)[0]
    return "S" if any(code == "S" for _, code, _, _ in reports) else "99"


@pytest.mark.parametrize("resolver", [resolve.resolve, current_codes])
def test_resolves_expected_codes(worked_cases, resolver):
    assert dict(resolver(worked_cases).collect()) == {
        case: code for case, (code, _) in CASES.items()
    }


def test_explain_returns_deciding_rule(worked_cases):
    explained = resolve.explain(worked_cases).collect()
    assert {
        row.participant_id: (row.best_ethnicity_code, row.decided_by)
        for row in explained
    } == CASES


def test_resolve_pooled_sums_votes_across_sources(worked_cases):
    pooled = {
        case: (code, n_votes)
        for case, code, n_votes in resolve.resolve_pooled(worked_cases).collect()
    }
    assert pooled["A/dams/2001 A/hes_apc/2002 B/dams/2003"] == ("A", 2)
    assert pooled["A/hes_op/2001"] == ("A", 1)
    assert pooled["S/dams/1900 Z/dams/1900"] == ("S", 0)


@pytest.mark.parametrize("resolver", [resolve.resolve, resolve.explain, current_codes])
@pytest.mark.parametrize("partitions", [1, 5])
def test_random_reports_match_brute_force(spark, random_reports, resolver, partitions):
    resolved = resolver(
        literal_table(spark, random_reports, SCHEMA).repartition(partitions)
    )
    ids = {report[0] for report in random_reports}
    codes = dict(resolved.select("participant_id", "best_ethnicity_code").collect())
    assert codes == {
        pid: brute_force_resolve([r for r in random_reports if r[0] == pid])
        for pid in ids
    }


def test_resolved_periods_match_point_in_time_resolution(spark, random_reports):
    expected = []
    for pid, day in sorted({(report[0], report[3]) for report in random_reports}):
        code = brute_force_resolve(
            [
                report
                for report in random_reports
                if report[0] == pid and report[3] <= day
            ]
        )
        if expected and expected[-1][0] == pid:
            if expected[-1][3] == code:
                continue
            expected[-1][2] = day
        expected.append([pid, day, None, code])
    periods = build_resolved_periods(literal_table(spark, random_reports, SCHEMA))
    assert rows_of(periods) == sorted(map(tuple, expected), key=repr)


def test_resolve_participant_treats_id_as_literal(spark):
    injection_id = "x' OR '1'='1"
    day = date(2001, 1, 1)
    reports = literal_table(
        spark, [(injection_id, "B", "dams", day), ("x", "A", "dams", day)], SCHEMA
    )
    assert rows_of(resolve.resolve_participant(reports, injection_id)) == [
        (injection_id, "B")
    ]
    assert rows_of(resolve.resolve_participant(reports, "x ")) == []


def test_directory_view_reflects_appended_reports(spark, tmp_path):
    def append_rows(name, rows):
        make_df(spark, name, rows).write.mode("append").parquet(
            str(tmp_path / f"{name}.parquet")
        )

    append_rows("concept", concepts())
    append_rows("reported_ethnicity", [("1", "e-A", "s-dams", date(2001, 1, 1))])
    assert (
        rows_of(best_ethnicity(spark, str(tmp_path), view="codes"))
        == rows_of(spark.table("codes"))
        == [("1", "A")]
    )
    append_rows("reported_ethnicity", [("1", "e-B", "s-dams", date(2002, 1, 1))])
    assert rows_of(spark.table("codes")) == [("1", "B")]


def test_resolves_custom_attribute(spark):
    day = date(2001, 1, 1)
    rows = [
        ("1", "Welsh", "form", day),
        ("1", "Urdu", "form", day),
        ("2", None, "form", day),
    ]
    reports = literal_table(
        spark,
        rows,
        "participant_id string, language string, source string, source_date date",
    )
    assert rows_of(
        resolve.resolve(reports, ResolutionPolicy("language", ["form"]))
    ) == [("1", "Urdu"), ("2", None)]
    ranked_policy = ResolutionPolicy(
        "language", ["form"], ["Welsh", "Urdu"], unknown="?"
    )
    assert rows_of(resolve.resolve(reports, ranked_policy)) == [
        ("1", "Welsh"),
        ("2", "?"),
    ]


def test_priority_lists_reject_duplicates(worked_cases):
    with pytest.raises(ValueError, match="repeat"):
        resolve.compare_source_lists(
            worked_cases, {"twice": ["dams", "hes_apc", "dams"]}
        )
    with pytest.raises(ValueError, match="repeat"):
        ResolutionPolicy("colour", ["form"], ["red", "red"])
