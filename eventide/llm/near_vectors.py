"""Near-duplicate vectors by spherical-cap filters.

Filter directions form random product codes: a direction is a code word for
one half of the dimensions joined to one for the other half.  Each vector is
list-decoded to all directions whose cap it lies in, found from the inner
products with the few words of each half, never by trying every direction.
Several codes, which halve the dimensions differently, make misses independent.
Vectors that share a filter are compared exactly, in double precision.

The number of directions follows the number of vectors, so a cap holds a few
vectors however large the table is.  A crowded cap is compared in blocks, and
every linked pair counts once, in the first filter the two share.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.llm.arrays import lowest_labels, runs, shared_counts
from eventide.llm.tables import components, staged

#: Codes, and filters of each that a vector falls into on average.
CODES, FILTERS = 8, 4
#: Vectors that a filter is meant to hold, and vectors compared at once.
HELD, BLOCK = 64, 512
SMALLEST_CODE, LARGEST_CODE = 32, 8192


@lru_cache(32)
def _code(number: int, dimensions: int, words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """An order of the dimensions, and code words for its two halves; a pair
    of words has length 1."""
    rng = np.random.default_rng([number, dimensions, words])
    halves = []
    for size in (dimensions - dimensions // 2, dimensions // 2):
        code = rng.standard_normal((words, size))
        halves.append(code / np.sqrt((code**2).sum(axis=1, keepdims=True) + 1e-300) * np.sqrt(size / dimensions))
    return rng.permutation(dimensions), halves[0], halves[1]


@lru_cache(32)
def _cap(dimensions: int, share: float) -> float:
    """The height above which a cap holds ``share`` of the unit sphere."""
    height = np.linspace(0, 1, 200_001)
    ring = np.maximum(1 - height**2, 0) ** (max(dimensions - 3, 0) / 2)
    above = np.cumsum(ring[::-1])[::-1]
    return float(height[np.argmax(above <= 2 * share * above[0])])


def _decode(vector: np.ndarray, words: int, filters: float) -> np.ndarray:
    """All filters whose cap holds the unit ``vector``, in no order."""
    cap = _cap(len(vector), filters / words**2)
    found = [np.zeros(0, np.int64)]
    for number in range(CODES):
        turn, first, second = _code(number, len(vector), words)
        turned = vector[turn]
        a, b = first @ turned[: first.shape[1]], second @ turned[first.shape[1] :]
        order = np.argsort(-b)
        able = np.flatnonzero(a + b[order[0]] >= cap)
        hits = np.searchsorted(-b[order], a[able] - cap, "right")
        found += [(number * words + i) * words + order[:n] for i, n in zip(able, hits, strict=True)]
    return np.concatenate(found).astype(np.int32)


def _units(column: pa.Array | pa.ChunkedArray) -> list[np.ndarray]:
    """Each vector scaled to length 1 in double precision."""
    lists = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    if not len(lists):
        return []
    sizes = pc.list_value_length(lists).to_numpy()
    starts = np.cumsum(sizes) - sizes
    values = lists.flatten().to_numpy().astype(np.float64)
    values /= np.repeat(np.maximum.reduceat(np.abs(values), starts), sizes)
    values /= np.repeat(np.sqrt(np.add.reduceat(values**2, starts)), sizes)
    return np.split(values, starts[1:])


def _filter(words: int, filters: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = [_decode(v, words, filters) for v in _units(batch.column("embedding"))]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(own, pa.list_(pa.int32()))], names=[*batch.schema.names, "filters"]
            )

    return run


def _compare(threshold: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Links of each vector that this block is the first to hold, and its
        smallest linked relative here."""
        for group in runs(batches, "block"):
            if group.num_rows < 2:
                continue
            group = group.sort_by("node")
            node = group.column("node").to_numpy()
            copies = group.column("copies").to_numpy()
            part = group.column("part").to_numpy()
            here = group.column("filter").to_numpy()
            units = _units(group.column("embedding"))
            sizes = np.array([len(v) for v in units])
            linked = np.zeros((len(node), len(node)), bool)
            for size in np.unique(sizes):
                own = np.flatnonzero(sizes == size)
                matrix = np.stack([units[i] for i in own])
                linked[np.ix_(own, own)] = matrix @ matrix.T >= threshold
            linked &= here[:, None] == here[None, :]
            # A block of two parts compares across them, not within.
            if part.min() != part.max():
                linked &= part[:, None] != part[None, :]
            np.fill_diagonal(linked, False)
            if not linked.any():
                continue
            lists = group.column("filters").combine_chunks()
            filters = lists.flatten().to_numpy()
            owner = np.repeat(np.arange(len(node)), pc.list_value_length(lists).to_numpy())
            earlier = filters < here[owner]
            first = linked & (shared_counts(filters[earlier], owner[earlier], len(node)) == 0)
            links = first @ copies
            root = node[lowest_labels(linked)]
            told = (links > 0) | (root != node)
            yield pa.RecordBatch.from_arrays(
                [pa.array(node[told]), pa.array(links[told].astype(np.int64)), pa.array(root[told])], names=["node", "links", "root"]
            )

    return run


def near_duplicate_vectors(
    vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", threshold: float = 0.95, filters: float = FILTERS
) -> DataFrame:
    """Link vectors whose cosine is ``threshold`` or more.

    Returns one row per input row: ``vec_id``, ``n_links`` (other vectors
    linked directly), ``component_id`` (the smallest id reachable over links,
    itself included) and ``kept`` (whether it is that id).

    Null, empty and zero vectors, vectors with null or non-finite components
    and rows without an id are linked with nothing; vectors of different
    lengths never are.  Rows that share an id each count, under that id.
    """
    finite = F.forall(vector_col, lambda x: x.isNotNull() & (F.abs(x) < F.lit(float("inf"))))
    usable = F.coalesce(finite & F.exists(vector_col, lambda x: x != 0), F.lit(False)) & F.col(id_col).isNotNull()
    source = vectors.select(F.col(id_col).cast("bigint").alias("vec_id"), F.col(vector_col).alias("embedding"), usable.alias("usable"))
    same = [F.xxhash64("embedding").alias("hash_a"), F.hash("embedding").alias("hash_b")]
    keyed = source.filter("usable").select("vec_id", "embedding", *same)
    distinct = staged(
        keyed.groupBy("hash_a", "hash_b").agg(
            F.min(F.struct("vec_id", "embedding")).alias("first"), F.count(F.lit(1)).alias("copies")
        ),
        "near_vectors/distinct",
    )
    nodes = distinct.select(F.col("first.vec_id").alias("node"), "copies", "first.embedding")
    count = distinct.count()
    words = int(min(max(np.ceil(np.sqrt(count * filters / HELD)), SMALLEST_CODE), LARGEST_CODE))
    kind = vectors.select(vector_col).dtypes[0][1]
    caught = staged(
        nodes.mapInArrow(_filter(words, filters), f"node bigint, copies bigint, embedding {kind}, filters array<int>"),
        "near_vectors/filters",
    )
    members = caught.select("node", F.explode("filters").alias("filter"))
    crowds = members.groupBy("filter").agg(F.count(F.lit(1)).alias("held")).filter("held > 1")
    parts = F.ceil(F.col("held") / F.lit(BLOCK)).cast("int")
    part = F.pmod(F.xxhash64("node"), F.col("parts")).cast("int")
    blocks = (
        members.join(crowds, "filter")
        .withColumn("parts", parts)
        .withColumn("part", part)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        .select("node", "filter", "part", F.xxhash64("filter", F.least("part", "other"), F.greatest("part", "other")).alias("block"))
    )
    found = staged(
        blocks.join(caught, "node")
        .repartition("block")
        .sortWithinPartitions("block")
        .mapInArrow(_compare(threshold), "node bigint, links bigint, root bigint"),
        "near_vectors/links",
    )
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    copied = keyed.join(
        distinct.select("hash_a", "hash_b", F.col("first.vec_id").alias("node"), "copies"), ["hash_a", "hash_b"]
    ).select("vec_id", "hash_a", "node", "copies")
    roots = components(
        found.select("node", "root").unionByName(copied.filter("vec_id != node").select(F.col("vec_id").alias("node"), F.col("node").alias("root"))),
        "near_vectors/components",
    )
    described = copied.join(links, "node", "left").select(
        "vec_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).cast("bigint").alias("n_links")
    )
    alone = source.filter("NOT usable").select("vec_id", F.lit(0).cast("bigint").alias("n_links"))
    root = F.coalesce("root", "vec_id")
    return (
        described.unionByName(alone)
        .join(roots.withColumnRenamed("node", "vec_id"), "vec_id", "left")
        .select("vec_id", "n_links", root.alias("component_id"), F.coalesce(root == F.col("vec_id"), F.lit(True)).alias("kept"))
    )
