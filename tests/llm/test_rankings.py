"""Highest products and hard negatives against comparisons of all pairs."""

from __future__ import annotations

import numpy as np
import pytest

from eventide.llm.hard_negatives import hard_negatives, packed_products
from eventide.llm.top_scores import SlicedIndex, top_scores
from eventide.llm.vector_blocks import large_products

SCHEMA = "vec_id long, embedding array<float>, label int, row string"


@pytest.fixture(scope="module")
def made():
    """Made-up vectors: groups around common directions, exact copies (so that
    scores tie), and some of another length or without a value."""
    rng = np.random.default_rng(11)
    centres = rng.standard_normal((12, 24))
    near = centres[rng.integers(0, 12, 500)] + 0.5 * rng.standard_normal((500, 24))
    vectors = [*near, *near[:60], *[near[0]] * 40]
    vectors = [(v / np.linalg.norm(v)).astype(np.float32).tolist() for v in vectors]
    rows = [(i, v, int(rng.integers(0, 4)), "r") for i, v in enumerate(vectors)]
    rows += [(700, [1.0] * 8, 1, "r"), (710, [0.5] * 8, 1, "r"), (703, [0.4] * 8, 2, "r")]
    odd = [
        (720, None, 1, "r"), (730, [], 1, "r"), (740, [None] * 24, 1, "r"), (750, [float("nan")] * 24, 1, "r"),
        (None, vectors[0], 1, "r"), (760, [float("inf")] * 24, 1, "r"),
    ]
    return rows, odd


def products(rows: list[tuple], scale: int) -> dict[int, list[tuple[int, int]]]:
    """For each row the others of its length, best first, as (score, place)."""
    whole = [np.floor(scale * np.array(r[1], np.float64)).astype(np.int64) for r in rows]
    ranked = {}
    for i, a in enumerate(whole):
        scores = [(int(a @ b), j) for j, b in enumerate(whole) if j != i and len(a) == len(b)]
        ranked[i] = sorted(scores, key=lambda s: (-s[0], rows[s[1]][0]))
    return ranked


def test_highest_products_match_all_pairs(spark, made):
    rows, odd = made
    got = sorted(tuple(r) for r in top_scores(spark.createDataFrame(rows + odd, SCHEMA), "vec_id % 10 = 0", 7).collect())
    ranked = products(rows, 1024)
    want = [
        (r[0], place, rows[j][0], score)
        for i, r in enumerate(rows) if r[0] % 10 == 0
        for place, (score, j) in enumerate(ranked[i][:7], 1)
    ]
    assert got == sorted(want)


def test_hard_negatives_match_all_pairs(spark, made):
    rows, odd = made
    unlabelled = [(770, rows[0][1], None, "r")]
    found = hard_negatives(spark.createDataFrame(rows + odd + unlabelled, SCHEMA), "vec_id % 10 = 0", low=30)
    ranked = products(rows, 256)
    want = []
    for i, r in enumerate(rows):
        if r[0] % 10:
            continue
        for score, j in [s for s in ranked[i] if rows[s[1]][2] == r[2]][:5]:
            fit = [(s, n) for s, n in ranked[i] if rows[n][2] != r[2] and 30 * score <= 100 * s <= 95 * score]
            want += [(r[0], rows[j][0], place, rows[n][0], score, s) for place, (s, n) in enumerate(fit[:3], 1)]
    assert len(want) > 300
    assert sorted(tuple(r) for r in found.collect()) == sorted(want)


def test_huge_components_and_empty_tables(spark):
    """Components far beyond the others keep their exact order; scores stop at
    the limits of 64 bits."""
    rows = [(0, [1.0, 1.0], 0, ""), (1, [1e30, 0.0], 0, ""), (2, [3e6, 1.0], 1, ""), (3, [3e6, 2.0], 0, ""), (4, [-1e30, 0.0], 0, "")]
    table = spark.createDataFrame(rows, SCHEMA)
    found = top_scores(table, "vec_id = 0", 4).collect()
    assert [r.vec_id for r in found] == [1, 3, 2, 4]
    assert [r.score for r in found[:3]] == [2**63 - 1, 1024**2 * 3_000_002, 1024**2 * 3_000_001]
    assert hard_negatives(table, "vec_id = 3", low=-1000).count() >= 1
    for job in (top_scores, hard_negatives):
        assert job(table.limit(0), "true").collect() == []
        assert job(table, "vec_id = 99").collect() == []


@pytest.mark.parametrize("spread", [1, 40, 900, 2**17])
def test_packed_products_are_exact(spread):
    rng = np.random.default_rng(spread)
    a, b = (rng.integers(-spread, spread + 1, (n, 30)).astype(np.float64) for n in (9, 101))
    assert (packed_products(a, b) == large_products(a, b)).all()


def test_the_index_rules_out_most_rows():
    """Candidates hold every best row, yet are few."""
    rng = np.random.default_rng(2)
    values = np.floor(1024 * rng.standard_normal((4000, 64)) / 8)
    index = SlicedIndex(values)
    for query in values[:20]:
        places = index.candidates(query, np.ones(4000, bool), 10)
        assert set(np.argsort(-(values @ query))[:10]) <= set(places)
        assert len(places) < 400
