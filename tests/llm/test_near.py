"""Near-duplicate texts and vectors against comparisons of all pairs."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from eventide.llm.near_text import drop_near_duplicates, near_duplicates
from eventide.llm.near_vectors import near_duplicate_vectors
from eventide.llm.tables import components

from .conftest import odd_rows, prose, word

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def shingle_set(text: str | None) -> frozenset:
    low = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = WORD.findall(low)
    return frozenset(tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))) if words else frozenset()


def roots(ids: list, linked) -> dict:
    """Smallest reachable id of every id, by comparing all pairs."""
    root = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a in range(len(ids)):
            for b in range(a):
                x, y = root[ids[a]], root[ids[b]]
                if x != y and linked(a, b):
                    low = min(x, y)
                    root = {k: low if v in (x, y) else v for k, v in root.items()}
                    changed = True
    return root


def edited(text: str, edits: int, rng: random.Random) -> str:
    words = text.split(" ")
    for _ in range(edits):
        words[rng.randrange(len(words))] = word(rng)
    return " ".join(words)


def test_texts_match_all_pairs(spark):
    rng = random.Random(7)
    rows = [(i, prose(i, rng.randint(1, 200))) for i in range(30)]
    for i in range(30, 150):
        rows.append((i, edited(rows[rng.randrange(30)][1], rng.randint(0, 8), rng)))
    rng.shuffle(rows)
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    sets = [shingle_set(t) for _, t in rows]
    want = roots([i for i, _ in rows], lambda a, b: 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]) > 0)
    # Blocks of 8 texts make one neighbourhood span several blocks.
    for block in (256, 8):
        found = {r.doc_id: r for r in near_duplicates(docs, block=block).collect()}
        assert {i: r.component_id for i, r in found.items()} == want
        assert all(r.kept == (want[i] == i) for i, r in found.items())
        assert all(found[i].n_shingles == len(s) for (i, _), s in zip(rows, sets, strict=True))


def test_odd_texts(odd_docs, no_docs):
    found = near_duplicates(odd_docs).collect()
    assert len(found) == len(odd_rows())
    groups = {r.doc_id: r.component_id for r in found}
    assert [groups[i] for i in (1, 2, 3, 4)] == [1, 1, 1, 1]
    assert [groups[i] for i in (5, 6, 7, 8, 9)] == [5, 6, 7, 8, 8]
    assert all(r.kept and r.component_id is None for r in found if r.doc_id is None)
    assert near_duplicates(no_docs).collect() == []
    left = drop_near_duplicates(odd_docs)
    assert left.columns == odd_docs.columns
    assert sorted(r.doc_id or 0 for r in left.collect()) == [0, 0, 1, 5, 6, 7, 8, 10, 11, 12, 13]


@pytest.fixture(scope="module")
def clustered():
    """Made-up vectors: groups around common directions, and exact copies."""
    rng = np.random.default_rng(3)
    centres = rng.standard_normal((40, 64))
    near = centres[rng.integers(0, 40, 800)] + 0.22 * rng.standard_normal((800, 64)) * rng.random((800, 1))
    return np.concatenate([near, near[:50], rng.standard_normal((400, 64))]).astype(np.float32)


def test_vectors_reach_nearly_all_links(spark, clustered):
    rows = [(i, v.tolist()) for i, v in enumerate(clustered)]
    found = {r.vec_id: r for r in near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>")).collect()}
    units = clustered.astype(np.float64)
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    links = (units @ units.T >= 0.95).sum(axis=1) - 1
    got = np.array([found[i].n_links for i in range(len(rows))])
    assert (got <= links).all()
    assert got.sum() >= 0.98 * links.sum() > 1000
    assert all(r.kept == (r.component_id == r.vec_id) for r in found.values())


def test_odd_vectors(spark):
    far = [0.0] * 63 + [1.0]
    rows = [
        (1, None, 0), (2, [], 0), (3, [0.0] * 64, 0), (4, [None] + [1.0] * 63, 0), (5, [float("nan")] * 64, 0),
        (6, [float("inf")] + [1.0] * 63, 0), (7, [1.0] * 64, 0), (8, [2.0] * 64, 0), (9, [1.0] * 64, 0), (9, [1.0] * 64, 0),
        (10, far, 0), (11, [1.0] * 8, 0), (None, [1.0] * 64, 0), (12, [1e30] * 64, 0),
    ]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>, links int")
    found = near_duplicate_vectors(vectors).collect()
    assert len(found) == len(rows)
    links = {r.vec_id: (r.n_links, r.component_id) for r in found}
    assert [links[i] for i in (1, 2, 3, 4, 5, 6, 10, 11)] == [(0, i) for i in (1, 2, 3, 4, 5, 6, 10, 11)]
    assert [links[i] for i in (7, 8, 9, 12)] == [(4, 7)] * 4
    assert near_duplicate_vectors(vectors.limit(0)).collect() == []


def test_components_of_a_chain_and_a_hub(spark):
    chain = [(i, i + 1) for i in range(100, 160)]
    hub = [(5, i) for i in range(6, 40)] + [(3, 39)]
    found = dict(components(spark.createDataFrame(chain + hub, "a long, b long"), "test").collect())
    assert found == {i: 100 for i in range(101, 161)} | {i: 3 for i in range(5, 40)}
