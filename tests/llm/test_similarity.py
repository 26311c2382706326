"""The grouped prefix join."""

import random
from itertools import combinations

import pyarrow as pa
import pytest

from consensa.llm import jobs, similarity, sql
from consensa.llm.shingles import _count_block_shingles, build_ordered_shingle_sets
from consensa.llm.similarity import (
    SimilarityConfig,
    find_similar_pairs,
    cluster_near_duplicates,
    remove_near_duplicates,
)
from tests.comparison import assert_matches_sql
from tests.llm.corpus import (
    make_documents_df,
    generate_random_text,
    rows_of,
    with_clashing_columns,
)


def generate_near_duplicates(count: int) -> list[str]:
    """Texts that descend from one another by small edits, so that many pairs lie close to the threshold."""
    draw = random.Random(3)
    texts = [generate_random_text(n, 30 + 15 * n).split() for n in range(5)]
    while len(texts) < count:
        words = list(draw.choice(texts))
        for _ in range(draw.randint(0, 2)):
            at = draw.randrange(len(words))
            words[at : at + draw.randint(0, 2)] = draw.choices(
                ["x", "y", generate_random_text(len(texts), 1)], k=draw.randint(0, 2)
            )
        texts.append(words)
    draw.shuffle(texts)
    return [" ".join(words) for words in texts]


def shingles(text: str, width: int) -> frozenset:
    words = text.split()
    return frozenset(
        tuple(words[at : at + width]) for at in range(max(len(words) - width + 1, 1))
    )


def brute_force_similar_pairs(
    texts: list[str], rule: SimilarityConfig
) -> list[tuple[int, int]]:
    sets = [shingles(text, rule.width) for text in texts]
    pairs = combinations(enumerate(sets), 2)
    return [
        (i, j)
        for (i, a), (j, b) in pairs
        if 100 * len(a & b) >= rule.percent * len(a | b)
    ]


def find_connected_components(count: int, links: list[tuple[int, int]]) -> list[int]:
    labels = list(range(count))
    for one, other in links:
        low, high = sorted((labels[one], labels[other]))
        labels = [low if label == high else label for label in labels]
    return labels


@pytest.mark.parametrize(
    ("rule", "crowded"), [(SimilarityConfig(), False), (SimilarityConfig(2, 90), True)]
)
def test_classes_equal_brute_force(spark, monkeypatch, rule, crowded):
    if crowded:
        limits = {
            "_SLICE_POSTINGS": 3,
            "_AFFORDABLE_RIVALS": 0,
            "_MAX_ANCHOR_PASSES": 2,
            "_LINKS_PER_TASK": 10,
        }
        for name, value in limits.items():
            monkeypatch.setattr(similarity, name, value)
    texts = generate_near_duplicates(300)
    labels = find_connected_components(
        len(texts), brute_force_similar_pairs(texts, rule)
    )
    assert 10 < len(set(labels)) < 200
    expected = [
        (n, len(shingles(text, rule.width)), labels[n], labels[n] == n)
        for n, text in enumerate(texts)
    ]
    assert (
        sorted(
            rows_of(
                cluster_near_duplicates(
                    make_documents_df(spark, enumerate(texts)), rule
                ).drop("key")
            )
        )
        == expected
    )


def test_pairs_equal_brute_force(spark):
    texts = generate_near_duplicates(200)
    sets = [shingles(text, 5) for text in texts]
    first = [sets.index(each) for each in sets]
    links = brute_force_similar_pairs(texts, SimilarityConfig())
    pairs, membership = find_similar_pairs(make_documents_df(spark, enumerate(texts)))
    of_firsts = [(i, j) for i, j in links if (first[i], first[j]) == (i, j)]
    assert sorted(rows_of(pairs)) == [
        (i, j, len(sets[i] & sets[j]) / len(sets[i] | sets[j])) for i, j in of_firsts
    ]
    assert sorted(rows_of(membership)) == [
        (n, first[n], sum(n in link for link in links)) for n in range(len(texts))
    ]


def test_a_large_family_takes_linear_work(spark, monkeypatch):
    base = generate_random_text("base", 400).split()
    texts = [
        " ".join([*base[: n % 400], f"edit{n}", *base[n % 400 + 1 :]])
        for n in range(1500)
    ]
    verify, n_pairs = similarity._verified, []

    def counting(pairs, *rest):
        n_pairs.append(pairs.count())
        return verify(pairs, *rest)

    monkeypatch.setattr(similarity, "_verified", counting)
    assert set(
        rows_of(
            cluster_near_duplicates(make_documents_df(spark, enumerate(texts))),
            "component_id",
        )
    ) == {(0,)}
    assert sum(n_pairs) < 5 * len(texts)


def test_odd_rows(spark):
    long = generate_random_text("long", 200_000)
    nine = generate_random_text("nine", 9)
    rows = [
        (None, "nameless text"),
        (None, "One\tTWO"),
        (1, None),
        (2, " \n"),
        (3, " \n"),
        (4, "one two"),
        (4, "one two"),
        (5, "one two three"),
        (6, nine),
        (7, nine.rsplit(" ", 1)[0]),
        (8, nine.rsplit(" ", 2)[0]),
        (9, long),
        (10, f"another start {long}"),
    ]
    table = with_clashing_columns(make_documents_df(spark, rows))
    assert rows_of(
        cluster_near_duplicates(table).orderBy("doc_id", "component_id"),
        "n_shingles",
        "component_id",
    ) == [
        *[(1, None), (1, 4)],
        *[(0, 1), (0, 2), (0, 3)],
        *[(1, 4), (1, 4), (1, 5)],
        *[(5, 6), (4, 6), (3, 8)],
        *[(199_996, 9), (199_998, 9)],
    ]
    kept = remove_near_duplicates(table)
    assert kept.columns == table.columns
    assert [doc_id for (doc_id,) in rows_of(kept.orderBy("doc_id"), "doc_id")] == [
        None,
        1,
        2,
        3,
        4,
        5,
        6,
        8,
        9,
    ]
    assert rows_of(cluster_near_duplicates(table.limit(0))) == []


def test_job_on_the_samples(spark, sample_folder):
    assert_matches_sql(
        jobs.find_near_duplicate_clusters(spark, sample_folder),
        sql.NEAR_DUPLICATE_CLUSTERS_SQL,
        sample_folder,
    )


def test_ordering_the_sets_shuffles_the_texts_once(spark, sample_folder):
    ordered = build_ordered_shingle_sets(
        jobs.read(spark, sample_folder, "documents"),
        width=5,
        percent=80,
        block_bytes=100_000,
    )
    assert len(ordered.collect()) == 1000
    plan = (
        ordered._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("Initial Plan")[0]
    )
    assert (
        plan.count("FileScan"),
        plan.count("- Exchange"),
        plan.count("Broadcast"),
    ) == (1, 3, 0)


@pytest.mark.parametrize("block_bytes", [1_000, 20_000])
def test_relays_order_the_sets_alike_and_tally_once(spark, block_bytes):
    texts = [
        *generate_near_duplicates(300),
        *[generate_random_text(f"lone {n}", 60) for n in range(30)],
        *["one hot text"] * 150,
        None,
        "",
    ]
    table = make_documents_df(spark, enumerate(texts))
    direct, relayed = (
        build_ordered_shingle_sets(table, 5, 80, block_bytes, direct_blocks)
        for direct_blocks in (10_000, 1)
    )
    by_id = [
        {row.key.doc_id: row for row in frame.collect()} for frame in (direct, relayed)
    ]
    assert by_id[0] == by_id[1] and len(by_id[0]) == len(texts)
    plan = (
        relayed._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("Initial Plan")[0]
    )
    assert (plan.count("_pass_on"), plan.count("ReusedExchange")) == (1, 2)


def test_relays_without_any_shingle(spark):
    table = make_documents_df(spark, [(1, None), (2, " ")])
    assert (
        rows_of(
            build_ordered_shingle_sets(table, 5, 80, direct_blocks=0), "size", "digest"
        )
        == [(0, None)] * 2
    )
    assert (
        rows_of(build_ordered_shingle_sets(table.limit(0), 5, 80, direct_blocks=0))
        == []
    )


def test_a_block_among_millions_still_sends_long_arrays():
    side = 5_000
    text = " ".join(map(str, range(600_000))).encode()
    block = pa.table({"block": pa.array([side * side - 1], pa.int32()), "text": [text]})
    receivers = _count_block_shingles(block, 5, side * side, side)[
        "receiver"
    ].to_pylist()
    assert receivers == list(range(side * (side - 1), side * side))
