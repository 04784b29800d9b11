"""The rows with the highest inner products, from a bit-sliced index.

A block of rows is kept as bitmaps, one for each dimension and bit of the
quantised components.  A query's approximate scores are the sum of those slices,
shifted by the bits of its own components, added as whole bitmaps.  The sum is
again a list of slices: read from the most significant one downward, they give
the approximate score of the last row wanted.  Rows that the rounding cannot rule
out are then scored exactly.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from eventide.llm.vector_blocks import EXACT, Side, best, compare, large_products, usable_vectors

#: Bits kept of each component of a row and of a query.
ROW_BITS, QUERY_BITS = 7, 6


def _unit(largest: float, bits: int) -> float:
    """The step in which values up to ``largest`` fit into ``bits``."""
    return max(largest / (2**bits - 1), 1.0)


class SlicedIndex:
    """The bit slices of a block of integer vectors."""

    def __init__(self, values: np.ndarray):
        lowest = values.min(axis=0)
        self.unit = _unit(float((values - lowest).max()), ROW_BITS)
        cut = np.floor((values - lowest) / self.unit)
        near = lowest + (cut + 0.5) * self.unit - 0.5
        self.largest = np.sqrt((near**2).sum(axis=1)).max()
        self.error = np.sqrt(((values - near) ** 2).sum(axis=1)).max()
        self.rows = len(values)
        bits = np.zeros((values.shape[1], -(-self.rows // 64) * 64), np.uint8)
        bits[:, : self.rows] = cut.T
        self.slices = np.stack([np.packbits((bits >> b) & 1, axis=1).view(np.uint64) for b in range(ROW_BITS)])

    def bitmap(self, members: np.ndarray) -> np.ndarray:
        bits = np.zeros(self.slices.shape[2] * 64, np.uint8)
        bits[: self.rows] = members
        return np.packbits(bits).view(np.uint64)

    def _scores(self, weights: np.ndarray) -> list[np.ndarray]:
        """The sum of the slices times ``weights``, as slices from the least
        significant one.  A negative weight counts the inverted slice."""
        size = np.abs(weights).astype(np.int64)
        signed = np.where((weights < 0)[None, :, None], ~self.slices, self.slices)
        levels = [[np.zeros((0, signed.shape[2]), np.uint64)] for _ in range(ROW_BITS + QUERY_BITS + int(signed.shape[1]).bit_length() + 2)]
        for q in range(QUERY_BITS):
            weighty = np.flatnonzero((size >> q) & 1)
            for b in range(ROW_BITS):
                levels[q + b].append(signed[b, weighty])
        total = []
        for level, parts in enumerate(levels):
            held = np.concatenate(parts)
            while len(held) > 1:
                # Three bitmaps of one weight become one, and one of twice it.
                third = max(len(held) // 3, 1)
                a, b = held[:third], held[third : 2 * third]
                c = held[2 * third : 3 * third] if len(held) > 2 else np.zeros_like(a)
                half = a ^ b
                levels[level + 1].append((a & b) | (half & c))
                held = np.concatenate([half ^ c, held[3 * third :]])
            total.append(held[0] if len(held) else np.zeros(signed.shape[2], np.uint64))
        return total

    def candidates(self, query: np.ndarray, members: np.ndarray, count: int) -> np.ndarray:
        """Places of all rows that may be among the ``count`` best ``members``
        for a query."""
        unit = _unit(float(np.abs(query).max()), QUERY_BITS)
        weights = np.rint(query / unit)
        slices = self._scores(weights)
        open_rows = self.bitmap(members)
        above, last = 0, 0
        for level in range(len(slices) - 1, -1, -1):
            high = open_rows & slices[level]
            n = int(np.bitwise_count(high).sum())
            if above + n >= count:
                open_rows, last = high, last | 1 << level
            else:
                open_rows, above = open_rows & ~slices[level], above + n
        error = np.linalg.norm(query) * self.error + np.linalg.norm(query - weights * unit) * self.largest
        least = last - int(np.ceil(2 * error / (unit * self.unit) * (1 + 1e-9))) - 1
        equal = self.bitmap(members)
        if least <= 0:
            return np.flatnonzero(members)
        more = np.zeros_like(equal)
        for level in range(len(slices) - 1, -1, -1):
            if least >> level & 1:
                equal = equal & slices[level]
            else:
                more, equal = more | (equal & slices[level]), equal & ~slices[level]
        return np.flatnonzero(np.unpackbits((more | equal).view(np.uint8))[: self.rows])


def _best_of(count: int):
    def found(queries: Side, rows: Side) -> list[np.ndarray]:
        index = SlicedIndex(rows.values)
        ids, numbers = rows.column("vec_id"), rows.column("row")
        tops = np.abs(rows.values).max(axis=1)
        out = []
        for query, number, vec_id in zip(queries.values, queries.column("row"), queries.column("vec_id"), strict=True):
            places = index.candidates(query, numbers != number, count)
            near = rows.values[places]
            if np.abs(query).sum() * tops[places].max(initial=0) < EXACT:
                scores = (near @ query).astype(np.int64)
            else:
                scores = large_products(near, query[None])[:, 0]
            chosen = best(scores, ids[places], count)
            out.append((np.full(len(chosen), number), np.full(len(chosen), vec_id), ids[places][chosen], scores[chosen]))
        return [np.concatenate(c) for c in zip(*out, strict=True)]

    return found


def top_scores(
    vectors: DataFrame, queries: str, count: int = 10, scale: float = 1024, id_col: str = "vec_id", vector_col: str = "embedding"
) -> DataFrame:
    """For each row that fulfils the SQL condition ``queries`` (over
    ``vec_id``), the ``count`` other rows with the highest inner products.

    Each component counts as ``floor(scale * x)``, so scores are exact integers;
    beyond 64 bits they stay at the limit.  Returns ``query_id``, ``rank`` (from
    1; equal scores by smaller id), ``vec_id`` and ``score``.

    Rows without an id, and vectors that are null, empty or hold null or
    non-finite components, take no part; vectors of different lengths never
    meet.  Rows that share an id are different rows, each a query of its own.
    """
    rows = usable_vectors(vectors, id_col, vector_col)
    found = compare(rows, rows.filter(queries), scale, _best_of(count), "row bigint, query_id bigint, vec_id bigint, score bigint")
    place = F.row_number().over(W.partitionBy("row").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", place).filter(F.col("rank") <= count).select("query_id", "rank", "vec_id", "score")
