"""Example-based tests for conflict counts and modes."""

from consensa.operators import profile
from consensa.operators.vocabulary import build_standard_taxonomy, with_labels
from consensa.sources.tables import literal_table

# Maps one participant's codes ("-" for null) to the expected record count, distinct code counts
# (excluding and including unknown codes), modal label and modal supercategory.
CASES = {
    "A A B": (3, 2, 2, "White: British", "White"),
    "A B": (2, 2, 2, "Unclear", "White"),
    "99 X A": (3, 1, 3, "Not Known", "White"),
    "A A H J K": (5, 4, 4, "White: British", "Asian"),
    "A H - -": (4, 2, 3, "Unclear", "Unclear"),
    "Z": (1, 0, 1, "Not Stated", None),
    "Q": (1, 0, 1, None, None),
}


def test_computes_conflict_counts_and_modes(spark):
    rows = [
        (case, None if code == "-" else code) for case in CASES for code in case.split()
    ]
    records_df = literal_table(
        spark, rows, "participant_id string, ethnicity_id string"
    )
    code_counts_df = with_labels(
        profile.count_codes(records_df), build_standard_taxonomy(spark)
    )
    profile_df = profile.conflict_profile(code_counts_df).join(
        profile.participant_modes(code_counts_df), "participant_id"
    )
    assert {case: tuple(values) for case, *values in profile_df.collect()} == CASES


def test_category_frequencies_rank_null_last_and_include_it_when_count_is_zero(spark):
    records_df = literal_table(spark, [["H"], ["A"], ["Z"]], "ethnicity_id string")
    frequencies_df = profile.compute_category_frequencies(
        with_labels(profile.with_unit_count(records_df), build_standard_taxonomy(spark))
    )
    assert [
        (row.category, row.n)
        for row in frequencies_df.orderBy("level", "position").collect()
    ] == [
        ("Asian or Asian British: Indian", 1),
        ("Not Stated", 1),
        ("White: British", 1),
        (None, 0),
        ("Asian", 1),
        ("White", 1),
        (None, 1),
    ]
