"""Small tables that the corpus tests build."""

from __future__ import annotations

import random

import pytest

DOCS = "doc_id long, text string, lang string, source string, shard int, hash long, kept string"


def word(rng: random.Random) -> str:
    return "".join(rng.choice("abcdefghijklmnopqrstuvwxyz") for _ in range(rng.randint(2, 8)))


def prose(seed: int, words: int, per_line: int = 12) -> str:
    rng = random.Random(seed)
    made = [word(rng) for _ in range(words)]
    return "\n".join(" ".join(made[i : i + per_line]) for i in range(0, words, per_line))


def odd_rows() -> list[tuple]:
    """Made-up documents: nulls, empty, blank and very long texts, copies,
    repeated rows, a repeated id, and columns named like results."""
    base = prose(1, 200)
    rows = [
        (1, base),
        (2, base.upper()),
        (3, base.replace(" ", "  ")),
        (4, base + " extra words"),
        (5, None),
        (6, ""),
        (7, " \n\t "),
        (8, "two words"),
        (9, "two words"),
        (9, "two words"),
        (10, prose(2, 60)),
        (10, prose(3, 60)),
        (None, prose(4, 80)),
        (None, None),
        (11, prose(5, 30_000)),
        (12, "é🙂 中文 " * 30),
        (13, "same same same same same same " * 20),
    ]
    return [(i, t, None if i == 5 else "en", None if i == 6 else f"src{(i or 0) % 3}", 7, 8, "x") for i, t in rows]


@pytest.fixture(scope="session")
def odd_docs(spark):
    return spark.createDataFrame(odd_rows(), DOCS)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], DOCS)
