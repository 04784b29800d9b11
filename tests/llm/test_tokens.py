"""BPE coding and token counts against the tokenizer libraries."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
import tiktoken
from tokenizers import Tokenizer

from eventide.llm import bpe, token_counts
from eventide.llm.queries import BYTE_BPE, WORD_BPE, tokenizer_file

# Made-up pieces that stress boundaries: contractions, marks, white space of
# several kinds, digits, combining characters and special strings.
PIECES = ["a", "é", "中", " ", "  ", "\n", "\t", "'", "'s", "'LL", "1", "23", "!", "..", "the", "\x1c", "́", "🙂", "\x85", "²", "İ", "<|endoftext|>"]


def made(n: int, seed: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices(PIECES, k=rng.randint(0, 40))) for _ in range(n)]


@pytest.fixture(scope="module")
def ranks() -> bytes:
    with open(tokenizer_file(BYTE_BPE), "rb") as f:
        return f.read()


@pytest.fixture(scope="module")
def library(ranks) -> tiktoken.Encoding:
    return bpe.Codec(ranks)._coder


@pytest.mark.parametrize(("leaf", "window"), [(1, 1), (3, 2), (16, 4)])
def test_joined_parts_equal_one_encoding(ranks, library, leaf, window):
    codec = bpe.Codec(ranks, leaf=leaf, window=window)
    for text in [*made(1500, leaf), "a" * 500, " " * 300, "中" * 300]:
        ids = codec.encode(text)
        assert ids.tolist() == library.encode_ordinary(text), text
        assert codec.decode(ids) == text.encode()


#: Made-up pieces around which long runs stand.
AROUND = ["", " ", "\n", "  ", "a", "'", "x'", " '", "!", "7", "\n\n", "'s", " b", "é", "\t "]


@pytest.mark.parametrize(("leaf", "window"), [(16, 1), (20, 2), (64, 8)])
def test_runs_longer_than_a_part(ranks, library, leaf, window):
    """Runs of spaces, letters, digits and marks, whatever stands around them."""
    rng = random.Random(leaf)
    codec = bpe.Codec(ranks, leaf=leaf, window=window)
    for _ in range(4000):
        text = "".join(
            rng.choice(AROUND) + rng.choice(AROUND) + "".join(rng.choices(rng.choice([" ", " \n", "a", "etaoin", "é中", "123", "!", "'.", "🙂!"]), k=rng.randint(1, 150)))
            for _ in range(rng.randint(1, 4))
        ) + rng.choice(AROUND)
        ids = codec.encode(text)
        assert ids.tolist() == library.encode_ordinary(text), text


@pytest.mark.parametrize("like", [" ", "a", "!", "\n", "0", "é"])
def test_a_million_like_characters(ranks, library, like):
    ids = bpe.Codec(ranks).encode(f"word{like * 1_000_000} end")
    assert library.decode_bytes(ids.tolist()).decode() == f"word{like * 1_000_000} end"
    # Far from its ends a run is encoded like a short one.
    short = library.encode_ordinary(f"word{like * 4000} end")
    assert ids[:100].tolist() == short[:100] and ids[-3:].tolist() == short[-3:]


def test_encoded_documents(spark, odd_docs, no_docs, ranks, library):
    shared = bpe.load_ranks(spark, tokenizer_file(BYTE_BPE))
    texts = sorted((r.doc_id or 0, r.text or "") for r in odd_docs.collect())
    found = sorted((r.doc_id or 0, r.n_tokens, r.ids) for r in bpe.encode(odd_docs, shared).collect())
    assert found == sorted((i, len(t), t) for i, t in ((i, library.encode_ordinary(t)) for i, t in texts))
    packed = bpe.encode(odd_docs, shared, packed=True)
    back = packed.select("doc_id", "ids", bpe.decode(shared, packed.ids).alias("bytes")).collect()
    assert sorted((r.doc_id or 0, bytes(r.bytes).decode()) for r in back) == texts
    both = bpe.encode(odd_docs, shared, decoded=True).collect()
    assert sorted((r.doc_id or 0, bytes(r.decoded).decode()) for r in both) == texts
    assert sorted(r.ids for r in both) == sorted(ids for _, _, ids in found)
    assert sorted(np.frombuffer(r.ids, "<u4").tolist() for r in back) == sorted(ids for _, _, ids in found)
    assert bpe.encode(no_docs, shared).collect() == []


def test_token_counts_equal_the_library(spark, odd_docs, no_docs):
    path = tokenizer_file(WORD_BPE, os.environ["TOKENIZER_DIR"])
    library = Tokenizer.from_file(path)
    definition = token_counts.load_tokenizer(spark, path)
    rows = list(enumerate(made(3000, 5)))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    for table in (docs, odd_docs):
        want = sorted(
            (r.doc_id or 0, len(t.encode()), n, n > 50)
            for r in table.collect()
            for t in [r.text or ""]
            for n in [len(library.encode(t, add_special_tokens=False))]
        )
        found = token_counts.token_counts(table, definition, limit=50).collect()
        assert sorted((r.doc_id or 0, r.n_bytes, r.n_tokens, r.over_limit) for r in found) == want
    assert token_counts.token_counts(no_docs, definition).collect() == []
