"""Byte-level BPE encoding and decoding as a tree reduction.

A text is halved until a part is short enough to encode at once.  Two encoded
neighbours are joined by encoding again only the window around their seam: it
grows on both sides until it ends at places where every tokenisation of the
text must have a boundary, so the tokens outside it cannot change.  Joining is
associative, so any tree over the parts gives the same tokens.  Decoding
concatenates token bytes up the same kind of tree.

A run of one kind of character can be longer than a part: a million spaces, say.
The split pattern makes it a single piece, which is halved too.  There the window
around a seam grows until its outer tokens are those found before; as every two
neighbours are then known to stand side by side, the whole row of tokens stands.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: The split pattern of the rank files; pieces are encoded one by one.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SPLIT = regex.compile(PATTERN)
#: Where a piece must end whatever surrounds it: after a letter or digit when
#: another kind of character follows, and after any other mark when white
#: space or a digit follows.  No piece goes on across these.
BOUNDARY = regex.compile(
    r"(?<=\p{L})(?=\P{L})|(?<=\p{N})(?=\P{N})|(?<=[^\s\p{L}\p{N}])(?=[\s\p{N}])"
)
#: A run of more than this many like characters is encoded as a piece of its
#: own.  Where it begins shows within a few characters.
SHORTEST_RUN, OPENING = 16, 4
#: Characters that are encoded at once, and the first width of a seam's window.
LEAF, WINDOW = 8192, 32
#: Texts whose tokens a worker holds at once.
ROWS = 256


class Codec:
    """Encoder and decoder over one rank file's contents."""

    def __init__(self, ranks: bytes, leaf: int = LEAF, window: int = WINDOW):
        pairs = (line.split() for line in ranks.splitlines() if line)
        table = {base64.b64decode(token): int(rank) for token, rank in pairs}
        self._leaf, self._window = max(leaf, 1), window
        least = max(self._leaf, SHORTEST_RUN)
        self._runs = regex.compile(rf"\s{{{least},}}+|\p{{L}}{{{least},}}+|\p{{N}}{{{least},}}+|[^\s\p{{L}}\p{{N}}]{{{least},}}+")
        self._coder = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=table, special_tokens={})

    def encode(self, text: str) -> np.ndarray:
        """Token ids of ``text`` (unsigned 32-bit)."""
        parts, done = [], 0
        for run in self._runs.finditer(text) if len(text) > self._leaf else ():
            # Cut where a piece must end, and walk the pieces up to the run's own.
            certain = self._stable_before(text, done, max(run.start(), done))
            parts.append(self._encode(text, done, certain))
            for piece in SPLIT.finditer(text, certain, run.start() + OPENING):
                if piece.end() < run.start() + OPENING:
                    parts.append(self._piece(piece.group().encode()))
            # The last white space before a word belongs to what follows.
            done = run.end() - (text[run.start()].isspace() and run.end() < len(text))
            parts.append(self._piece(text[piece.start() : done].encode()))
        return np.concatenate([*parts, self._encode(text, done, len(text))])

    def _piece(self, piece: bytes) -> np.ndarray:
        """Token ids of one piece of the split pattern."""
        if len(piece) <= self._leaf:
            return np.array(self._coder._encode_single_piece(piece), np.uint32)
        seam = len(piece) // 2
        left, right = self._piece(piece[:seam]), self._piece(piece[seam:])
        width = self._window
        while width < max(len(left), len(right)):
            before, after = left[-width:], right[:width]
            joined = self._coder.decode_bytes([*before.tolist(), *after.tolist()])
            window = np.array(self._coder._encode_single_piece(joined), np.uint32)
            if (width >= len(left) or window[0] == before[0]) and (width >= len(right) or window[-1] == after[-1]):
                return np.concatenate([left[:-width], window, right[width:]])
            width *= 2
        return np.array(self._coder._encode_single_piece(piece), np.uint32)

    def _part(self, text: str, start: int, end: int) -> np.ndarray:
        return np.array(self._coder.encode_ordinary(text[start:end]), np.uint32)

    def _encode(self, text: str, start: int, end: int) -> np.ndarray:
        if end - start <= self._leaf:
            return self._part(text, start, end)
        seam = (start + end) // 2
        return self._join(text, start, seam, end, self._encode(text, start, seam), self._encode(text, seam, end))

    def _join(self, text: str, start: int, seam: int, end: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        low, high = self._stable_before(text, start, seam), self._stable_after(text, seam, end)
        cut = len(left) - len(self._part(text, low, seam))
        rest = len(self._part(text, seam, high))
        return np.concatenate([left[:cut], self._part(text, low, high), right[rest:]])

    def _stable_before(self, text: str, start: int, seam: int) -> int:
        """The last certain boundary before the seam, or the start."""
        width = self._window
        while seam - width > start:
            found = [m.start() for m in BOUNDARY.finditer(text, seam - width, seam - 1)]
            if found:
                return found[-1]
            width *= 2
        found = [m.start() for m in BOUNDARY.finditer(text, start, max(seam - 1, start)) if m.start() > start]
        return found[-1] if found else start

    def _stable_after(self, text: str, seam: int, end: int) -> int:
        """The first certain boundary after the seam, or the end."""
        found = BOUNDARY.search(text, seam + 1, end)
        return found.start() if found else end

    def decode(self, ids: np.ndarray) -> bytes:
        """The bytes the ids stand for."""
        if len(ids) <= self._leaf:
            return self._coder.decode_bytes(ids.tolist())
        half = len(ids) // 2
        return self.decode(ids[:half]) + self.decode(ids[half:])


def load_ranks(spark: SparkSession, path: str):
    """Broadcast a rank file (one to two megabytes), so that executors need
    no copy of the folder it lies in."""
    with open(path, "rb") as f:
        return spark.sparkContext.broadcast(f.read())


_codecs: dict[int, Codec] = {}


def _codec(ranks) -> Codec:
    key = hash(ranks.value)
    if key not in _codecs:
        _codecs.clear()
        _codecs[key] = Codec(ranks.value)
    return _codecs[key]


def _to_arrow(parts: list[np.ndarray], packed: bool) -> pa.Array:
    if packed:
        return pa.array([p.astype("<u4").tobytes() for p in parts], pa.binary())
    offsets = np.zeros(len(parts) + 1, np.int32)
    np.cumsum([len(p) for p in parts], out=offsets[1:])
    ids = np.concatenate(parts).astype(np.int32) if parts else np.zeros(0, np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(ids))


def encode(
    docs: DataFrame, ranks, id_col: str = "doc_id", text_col: str = "text", packed: bool = False, decoded: bool = False
) -> DataFrame:
    """Encode every text (null: empty) by the broadcast ``ranks``.

    Returns the id column, ``n_tokens`` and ``ids``: an array of ints, or with
    ``packed`` the same ids as little-endian unsigned 32-bit binary.  With
    ``decoded`` the bytes that the ids stand for follow, decoded by the same
    Python worker.  Texts are read a few at a time and nothing is shuffled.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(ranks)
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS):
                ids, texts = batch.slice(start, ROWS).columns
                parts = [codec.encode(t.as_py() or "") for t in texts]
                columns = {id_col: ids, "n_tokens": pa.array([len(p) for p in parts], pa.int64()), "ids": _to_arrow(parts, packed)}
                if decoded:
                    columns["decoded"] = pa.array([codec.decode(p) for p in parts], pa.binary())
                yield pa.RecordBatch.from_arrays(list(columns.values()), names=list(columns))

    kind = docs.select(id_col).dtypes[0][1]
    schema = f"`{id_col}` {kind}, n_tokens bigint, ids {'binary' if packed else 'array<int>'}"
    return docs.select(id_col, text_col).mapInArrow(run, schema + (", decoded binary" if decoded else ""))


def decode(ranks, packed_ids: Column) -> Column:
    """The bytes of packed token ids, as a binary column."""

    @F.pandas_udf("binary")
    def run(ids: pd.Series) -> pd.Series:
        codec = _codec(ranks)
        return ids.map(lambda raw: codec.decode(np.frombuffer(raw, "<u4")))

    return run(packed_ids)
