"""Tests that compare identity resolution with a brute-force connected components implementation."""

import random

import pytest

from consensa.operators.identity import assign_person_ids
from tests.builders import make_df


def brute_force_identities(forms) -> dict[str, str]:
    components = {node: {node} for node, _ in forms if node is not None}
    for subject in {subject for _, subject in forms} - {None}:
        merged = set().union(
            *(
                components[node]
                for node, s in forms
                if s == subject and node is not None
            )
        )
        components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def make_link_chain(ids, first_subject):
    return [
        (node, first_subject + i + offset)
        for i, node in enumerate(ids)
        for offset in (0, 1)
    ]


def make_identity_graph():
    rng = random.Random(11)
    ordered_ids = [f"a{i:03}" for i in range(130)]
    shuffled_ids = rng.sample([f"b{i}" for i in range(130)], 130)
    star_edges = [(f"c{i}", 5_000) for i in range(200)]
    random_edges = [
        (
            rng.choice([f"d{rng.randrange(90)}", None]),
            rng.choice([6_000 + rng.randrange(60), None]),
        )
        for _ in range(400)
    ]
    return [
        *make_link_chain(ordered_ids, 0),
        *make_link_chain(shuffled_ids, 1_000),
        *star_edges,
        *star_edges,
        *random_edges,
    ]


@pytest.mark.parametrize(
    "forms",
    [[], [("a", None), ("b", None), (None, 1), ("c", 1)], make_identity_graph()],
    ids=len,
)
def test_assign_person_ids_matches_brute_force(spark, forms):
    registration_df = make_df(
        spark,
        "registration",
        [
            (None, participant_id, None, None, subject)
            for participant_id, subject in forms
        ],
    )
    assert sorted(assign_person_ids(registration_df).collect()) == sorted(
        brute_force_identities(forms).items()
    )
