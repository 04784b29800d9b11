"""Hard negatives for contrastive training, from packed inner products.

Components are whole numbers.  Those of several candidates are shifted to be
positive and put into separate bit fields of one wide number, so that one
multiplication per component of the anchor serves all of them; the sums stay
below the width of a field, and each field then holds one exact score.  The wide
numbers are doubles within their 53 exact bits, so a matrix product does the work.

The first comparison finds each anchor's positives, the second the candidates
whose scores lie in the range that each positive sets.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from eventide.llm.tables import staged
from eventide.llm.vector_blocks import Side, best, compare, large_products, usable_vectors

#: Anchors scored at once, and the largest component that is packed.
ANCHORS, PACKED = 64, 2.0**18


def packed_products(anchors: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Exact inner products of two matrices of whole numbers."""
    size = anchors.shape[1]
    anchor_shift, row_shift = anchors.min(), rows.min()
    a, b = anchors - anchor_shift, rows - row_shift
    width = int(size * max(a.max(), 1) * max(b.max(), 1)).bit_length()
    fields = 53 // width
    if not fields:
        return large_products(anchors, rows)
    each = -(-len(rows) // fields)
    spread = np.zeros((fields * each, size))
    spread[: len(rows)] = b
    wide = (spread.reshape(fields, each, size) * 2.0 ** (width * np.arange(fields))[:, None, None]).sum(axis=0)
    sums = (a @ wide.T).astype(np.int64)
    scores = np.concatenate([(sums >> width * f) & ((1 << width) - 1) for f in range(fields)], axis=1)[:, : len(rows)]
    shifts = row_shift * a.sum(axis=1)[:, None] + anchor_shift * b.sum(axis=1)[None, :] + size * anchor_shift * row_shift
    return scores + shifts.astype(np.int64)


def _products(anchors: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """As :func:`packed_products`, with unusually large rows apart, so that
    they don't widen the others' fields."""
    large = np.abs(rows).max(axis=1) > PACKED
    if not large.any():
        return packed_products(anchors, rows)
    scores = np.empty((len(anchors), len(rows)), np.int64)
    scores[:, large] = large_products(anchors, rows[large])
    if not large.all():
        scores[:, ~large] = packed_products(anchors, rows[~large])
    return scores


def _scored(anchors: Side, rows: Side):
    """Each anchor's place and its scores against all rows."""
    for first in range(0, len(anchors.values), ANCHORS):
        yield from enumerate(_products(anchors.values[first : first + ANCHORS], rows.values), first)


def _positives(count: int):
    def found(anchors: Side, rows: Side) -> list[np.ndarray]:
        ids, labels, numbers = (rows.column(c) for c in ("vec_id", "label", "row"))
        own_labels, own_numbers = anchors.column("label"), anchors.column("row")
        out = []
        for i, scores in _scored(anchors, rows):
            same = np.flatnonzero((labels == own_labels[i]) & (numbers != own_numbers[i]))
            chosen = same[best(scores[same], ids[same], count)]
            out.append((np.full(len(chosen), own_numbers[i]), ids[chosen], scores[chosen]))
        return [np.concatenate(c) for c in zip(*out, strict=True)]

    return found


def _negatives(count: int, low: int, high: int):
    def found(anchors: Side, rows: Side) -> list[np.ndarray]:
        ids, labels = rows.column("vec_id"), rows.column("label")
        own_labels, own_numbers = anchors.column("label"), anchors.column("row")
        positives = anchors.table.column("positives").to_pylist()
        out = [(np.zeros(0, np.int64),) * 4]
        for i, scores in _scored(anchors, rows):
            other = np.flatnonzero(labels != own_labels[i])
            theirs = scores[other]
            for positive in positives[i]:
                # The range in whole numbers: scores times 100 could overflow.
                least, most = -(-low * positive["score"] // 100), high * positive["score"] // 100
                fit = other[(theirs >= least) & (theirs <= most)]
                chosen = fit[best(scores[fit], ids[fit], count)]
                out.append((np.full(len(chosen), own_numbers[i]), np.full(len(chosen), positive["place"]), ids[chosen], scores[chosen]))
        return [np.concatenate(c) for c in zip(*out, strict=True)]

    return found


def hard_negatives(
    vectors: DataFrame,
    anchors: str,
    positives: int = 5,
    negatives: int = 3,
    low: int = 50,
    high: int = 95,
    scale: float = 256,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
) -> DataFrame:
    """For each row that fulfils the SQL condition ``anchors`` (over ``vec_id``
    and ``label``) and each of its best ``positives`` other rows of the same
    label, the best ``negatives`` rows of other labels that score from ``low`` to
    ``high`` percent of the positive.

    Scores are inner products of the components ``floor(scale * x)``, exact in
    64 bits and cut to that range; equal ones go by smaller id.  Returns
    ``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``,
    ``positive_score`` and ``negative_score``.

    Rows without an id or a label, and vectors that are null, empty or hold null
    or non-finite components, take no part; vectors of different lengths never
    meet.  Rows that share an id are different rows, each an anchor of its own.
    """
    rows = usable_vectors(vectors.filter(F.col(label_col).isNotNull()), id_col, vector_col, F.col(label_col).cast("bigint").alias("label"))
    asking = rows.filter(anchors)
    found = compare(rows, asking, scale, _positives(positives), "row bigint, positive_id bigint, score bigint")
    place = F.row_number().over(W.partitionBy("row").orderBy(F.desc("score"), "positive_id"))
    near = staged(found.withColumn("place", place).filter(F.col("place") <= positives), "hard_negatives/positives")
    lists = near.groupBy("row").agg(F.collect_list(F.struct("place", "score")).alias("positives"))
    asking = staged(asking.join(lists, "row"), "hard_negatives/anchors")
    schema = "row bigint, place bigint, negative_id bigint, negative_score bigint"
    hard = compare(rows, asking, scale, _negatives(negatives, low, high), schema)
    rank = F.row_number().over(W.partitionBy("row", "place").orderBy(F.desc("negative_score"), "negative_id"))
    hard = hard.withColumn("rank", rank).filter(F.col("rank") <= negatives)
    named = near.join(rows.select("row", F.col("vec_id").alias("anchor_id")), "row").withColumnRenamed("score", "positive_score")
    return hard.join(named, ["row", "place"]).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"
    )
