"""Near-duplicate texts by a forest of sorted MinHash signatures.

Every distinct text gets a MinHash signature of its five-word shingles.  The
forest keeps several orders of all signatures, each sorting them from another
component on.  A text's neighbours in an order are those with the longest
common prefix, so the depth at which two texts meet adapts to how crowded
their region is.  Neighbours whose signatures agree well enough are joined
into neighbourhoods; inside a neighbourhood the full shingle sets decide
which texts are linked, in blocks of bounded size.

Nothing is capped: copies with equal shingle sets are folded into one text
first, and a neighbourhood of any size is compared block by block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.llm.arrays import HASH_BITS, lowest_labels, mixed, runs, shared_counts, shingles, text_blocks
from eventide.llm.tables import components, staged, text_key

SHINGLE = 5
#: Signature components, one byte each, and orders of the forest.
SIGNATURE, TREES = 64, 12
#: Signatures agree in about the similarity of their texts, with a deviation
#: of 0.045 to 0.05 near 0.8; neighbours whose signatures agree in less than the
#: wanted overlap minus this margin are not followed.
MARGIN = 0.2
#: Distinct texts of a neighbourhood that are compared with each other at once.
BLOCK = 256

_rng = np.random.default_rng(20240229)
_FACTORS = (_rng.integers(1, 1 << 31, SIGNATURE, dtype=np.uint32) << np.uint32(1)) | np.uint32(1)
_SHIFTS = _rng.integers(0, 1 << 32, SIGNATURE, dtype=np.uint32)
_HASH = np.uint64((1 << HASH_BITS) - 1)


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Shingle count, set hashes and signature of each text."""
    for batch in batches:
        counts, sets, signatures = [], [], []
        for texts in text_blocks(batch.column("text")):
            values = shingles(texts.lowered(), SHINGLE)
            owner = (values >> np.uint64(HASH_BITS)).astype(np.int64)
            value = values & _HASH
            n = np.bincount(owner, minlength=len(texts))
            signature = np.zeros((len(texts), SIGNATURE), np.uint8)
            both = np.zeros((2, len(texts)), np.uint64)
            if len(values):
                full = np.flatnonzero(n)
                firsts = np.searchsorted(owner, full)
                for k in range(2):
                    both[k, full] = np.add.reduceat(mixed(value + np.uint64(k << 50)), firsts)
                small = (value ^ (value >> np.uint64(16))).astype(np.uint32)
                for k in range(SIGNATURE):
                    least = np.minimum.reduceat(small * _FACTORS[k] + _SHIFTS[k], firsts)
                    signature[full, k] = (least * np.uint32(0x9E3779B1)) >> np.uint32(24)
            counts.append(n)
            sets.append(both)
            signatures.append(signature)
        if not counts:
            continue
        raw = np.concatenate(signatures).tobytes()
        low, high = np.concatenate(sets, axis=1).view(np.int64)
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("doc_id"),
                batch.column("key"),
                pa.array(np.concatenate(counts), pa.int64()),
                pa.array(low),
                pa.array(high),
                pa.array([raw[i : i + SIGNATURE] for i in range(0, len(raw), SIGNATURE)], pa.binary()),
            ],
            names=["doc_id", "key", "n_shingles", "set_a", "set_b", "signature"],
        )


def _neighbours(percent: int):
    def neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Pairs of adjacent rows of one order whose signatures agree."""
        last = None
        for batch in batches:
            if not batch.num_rows:
                continue
            tree = batch.column("tree").to_numpy()
            node = batch.column("node").to_numpy()
            signature = np.frombuffer(b"".join(batch.column("path").to_pylist()), np.uint8).reshape(-1, SIGNATURE)
            if last:
                tree, node, signature = (np.concatenate(x) for x in zip(last, (tree, node, signature), strict=True))
            near = (signature[1:] == signature[:-1]).mean(axis=1) >= percent / 100 - MARGIN
            near &= tree[1:] == tree[:-1]
            yield pa.RecordBatch.from_arrays([pa.array(node[1:][near]), pa.array(node[:-1][near])], names=["a", "b"])
            last = (tree[-1:], node[-1:], signature[-1:])

    return neighbours


def set_links(values: np.ndarray, owner: np.ndarray, n: int, percent: int) -> np.ndarray:
    """Which of ``n`` sets are linked: 100 * shared >= percent * united."""
    sizes = np.bincount(owner, minlength=n)
    shared = shared_counts(values, owner, n)
    united = sizes[:, None] + sizes[None, :] - shared
    linked = (100 * shared >= percent * united) & (united > 0)
    np.fill_diagonal(linked, False)
    return linked


def _confirm(percent: int):
    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each text's smallest linked relative in its block."""
        for run in runs(batches, "block"):
            if run.num_rows < 2:
                continue
            run = run.sort_by("node")
            node = run.column("node").to_numpy()
            values, owner, seen = [], [], 0
            for texts in text_blocks(run.column("text")):
                found = shingles(texts.lowered(), SHINGLE)
                values.append(found & _HASH)
                owner.append((found >> np.uint64(HASH_BITS)).astype(np.int64) + seen)
                seen += len(texts)
            linked = set_links(np.concatenate(values), np.concatenate(owner), len(node), percent)
            root = lowest_labels(linked)
            moved = root != np.arange(len(node))
            yield pa.RecordBatch.from_arrays(
                [pa.array(node[moved]), pa.array(node[root[moved]])], names=["a", "b"]
            )

    return confirm


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", percent: int = 85, block: int = BLOCK
) -> DataFrame:
    """Group texts whose shingle sets overlap by ``percent`` or more.

    A text's set holds its distinct five-word shingles (A-Z lower-cased; a
    shorter text is one shingle).  Returns one row per input row: the id as
    ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id reachable
    over links, itself included) and ``kept`` (whether it is that id).

    Null or wordless texts are linked with nothing.  Rows without an id are
    kept, with a null component.  Rows that share an id count as one document
    with several texts: whatever links one of them links the id.
    """
    source = docs.select(
        F.col(id_col).cast("bigint").alias("doc_id"), text_key(F.col(text_col)).alias("key"), F.col(text_col).alias("text")
    )
    described = staged(
        source.mapInArrow(
            _describe, "doc_id long, key long, n_shingles long, set_a long, set_b long, signature binary"
        ),
        "near_text/described",
    )
    worded = described.filter("n_shingles > 0 AND doc_id IS NOT NULL")
    sets = staged(
        worded.groupBy("set_a", "set_b", "n_shingles").agg(
            F.min(F.struct("doc_id", "key", "signature")).alias("first"), F.count(F.lit(1)).alias("copies")
        ),
        "near_text/sets",
    )
    distinct = sets.select(F.col("first.doc_id").alias("node"), "first.key", "first.signature")

    # The orders of the forest: signatures turned so that each order starts at
    # another component.  A range partitioning splits crowded regions too.
    step = SIGNATURE // TREES
    turned = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(t).alias("tree"),
                    F.concat(F.expr(f"substring(signature, {t * step + 1})"), F.expr(f"substring(signature, 1, {t * step})")).alias("path"),
                )
                for t in range(TREES)
            ]
        )
    )
    orders = distinct.select("node", turned.alias("t")).select("node", "t.tree", "t.path")
    candidates = (
        orders.repartitionByRange("tree", "path", "node")
        .sortWithinPartitions("tree", "path", "node")
        .mapInArrow(_neighbours(percent), "a long, b long")
    )
    near = components(candidates, "near_text/candidates")
    members = near.unionByName(near.select(F.col("root").alias("node"), "root").distinct())

    # A neighbourhood over the block size is dealt into parts; every two parts
    # meet in one block.
    parts = members.groupBy("root").agg(F.ceil(F.count(F.lit(1)) / F.lit(block)).cast("int").alias("parts"))
    part = F.pmod(F.xxhash64("node"), F.col("parts")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    blocks = (
        members.join(parts, "root")
        .withColumn("part", part)
        .withColumn("other", other)
        .select("node", F.xxhash64("root", F.least("part", "other"), F.greatest("part", "other")).alias("block"))
    )
    wanted = distinct.select("node", "key").join(members.select("node"), "node")
    texts = source.join(
        wanted.select(F.col("node").alias("doc_id"), "key"), ["doc_id", "key"], "left_semi"
    ).dropDuplicates(["doc_id", "key"])
    links = (
        texts.select(F.col("doc_id").alias("node"), "text")
        .join(blocks, "node")
        .repartition("block")
        .sortWithinPartitions("block")
        .mapInArrow(_confirm(percent), "a long, b long")
    )
    # Copies of one set are linked through their first document; an id with
    # several texts brings their groups together.
    copies = worded.join(sets.filter("copies > 1"), ["set_a", "set_b", "n_shingles"]).select(
        F.col("doc_id").alias("a"), F.col("first.doc_id").alias("b")
    )
    roots = components(links.unionByName(copies), "near_text/links")
    found = F.coalesce(F.col("root"), F.col("doc_id"))
    return (
        described.select("doc_id", "key", "n_shingles")
        .join(roots.withColumnRenamed("node", "doc_id"), "doc_id", "left")
        .select(
            "doc_id",
            "n_shingles",
            found.alias("component_id"),
            F.coalesce(found == F.col("doc_id"), F.lit(True)).alias("kept"),
        )
    )


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", percent: int = 85) -> DataFrame:
    """Keep one document of each group of near duplicates: the one with the
    smallest id.  Of rows that repeat a kept id one stays; rows without an id
    all stay."""
    kept = near_duplicates(docs, id_col, text_col, percent).filter("kept AND doc_id IS NOT NULL").select(F.col("doc_id").alias(id_col))
    named = docs.join(kept.distinct(), id_col, "left_semi").dropDuplicates([id_col])
    return named.select(docs.columns).unionByName(docs.filter(F.col(id_col).isNull()))
