"""The prefix tree of conversations, with totals for every subtree.

Conversations that start with the same turns share the nodes of those turns.  A
node is known by a 128-bit key: the exclusive or of a hash of each turn with its
depth, so the keys of a conversation are a running aggregate and a very long one
is scanned in parts.

Totals go up the tree by bands of ``HEIGHT`` levels.  A node adds its own values
only to its ancestors within its band.  The tops of the bands form a smaller
tree, which is completed in the same way, and each completed top then adds its
total to its ancestors in the band above.  Rounds grow with the logarithm of the
depth, and no row is repeated more than ``HEIGHT`` times.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from eventide.llm.tables import numbered, staged

HEIGHT = 16
#: Turns numbered at once, and conversation ids joined into one string at once.
TURNS, IDS = 64, 4096

KEY = ["x", "y"]


def _steps(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Each conversation's way through the tree, from the root (depth 0): the
    keys of a node and of its parent, the bytes of its last text, and whether
    the conversation ends there."""
    block = F.coalesce(F.floor(F.col("turn") / TURNS), F.lit(-(1 << 62)))
    placed = numbered(turns, "conv_id", block, ["turn", "a", "b"], "place")
    steps = placed.select(
        "conv_id",
        (F.col("place") + 1).alias("depth"),
        F.xxhash64("place", "a").alias("own_x"),
        F.xxhash64("place", "b").alias("own_y"),
        "size",
    )
    zero = F.lit(0).cast("bigint")
    tops = conversations.select("conv_id", zero.alias("depth"), zero.alias("own_x"), zero.alias("own_y"), zero.alias("size"))
    steps = tops.unionByName(steps).withColumn("part", F.floor(F.col("depth") / TURNS))

    parts = steps.groupBy("conv_id", "part").agg(
        F.max("depth").alias("last"), *[F.bit_xor(f"own_{c}").alias(c) for c in KEY]
    )
    whole = W.partitionBy("conv_id")
    before = whole.orderBy("part").rowsBetween(W.unboundedPreceding, -1)
    parts = parts.select(
        "conv_id",
        "part",
        F.max("last").over(whole).alias("last"),
        *[F.coalesce(F.bit_xor(c).over(before), zero).alias(f"before_{c}") for c in KEY],
    )
    so_far = W.partitionBy("conv_id", "part").orderBy("depth").rowsBetween(W.unboundedPreceding, W.currentRow)
    steps = steps.select("*", *[F.bit_xor(f"own_{c}").over(so_far).alias(f"in_{c}") for c in KEY]).join(parts, ["conv_id", "part"])
    keys = [F.col(f"in_{c}").bitwiseXOR(F.col(f"before_{c}")) for c in KEY]
    return steps.select(
        "conv_id",
        "depth",
        "size",
        (F.col("depth") == F.col("last")).alias("ends"),
        *[key.alias(c) for c, key in zip(KEY, keys, strict=True)],
        *[key.bitwiseXOR(F.col(f"own_{c}")).alias(f"parent_{c}") for c, key in zip(KEY, keys, strict=True)],
    )


def _with_paths(steps: DataFrame, unit: int) -> DataFrame:
    """Add ``path``, the keys from the top of the band down to each step, to the
    steps at every ``unit``-th depth.

    The top of a band is there twice: once in its own band, and once as
    ``below``, under the band above, with the path to it."""
    band = F.floor(F.col("depth") / F.lit(unit * HEIGHT))
    is_top = (F.col("depth") % F.lit(unit * HEIGHT) == 0) & (F.col("depth") > 0)
    rows = steps.filter(F.col("depth") % F.lit(unit) == 0).withColumn(
        "band", F.explode(F.when(is_top, F.array(band - 1, band)).otherwise(F.array(band)))
    )
    down = W.partitionBy("conv_id", "band").orderBy("depth").rowsBetween(W.unboundedPreceding, W.currentRow)
    below = F.col("depth") == (F.col("band") + 1) * F.lit(unit * HEIGHT)
    return rows.withColumn("path", F.collect_list(F.struct(*KEY)).over(down)).withColumn("below", below)


def _add_up(rows: DataFrame, values: list[str]) -> DataFrame:
    """Add each row's ``values`` to every node on its path."""
    spread = rows.select(F.explode("path").alias("node"), *values)
    return spread.groupBy(*[F.col(f"node.{c}").alias(c) for c in KEY]).agg(*[F.sum(v).alias(v) for v in values])


def _completed(steps: DataFrame, paths: DataFrame, own: DataFrame, values: list[str], unit: int, deepest: int) -> DataFrame:
    """Totals over whole subtrees for the nodes at every ``unit``-th depth,
    from their ``own`` values and their paths."""
    in_band = _add_up(own.join(paths.filter("NOT below"), KEY), values)
    if deepest < unit * HEIGHT:
        return in_band
    in_band = staged(in_band, "prefix_trie/bands")
    unit *= HEIGHT
    higher = staged(_with_paths(steps, unit).groupBy(*KEY, "below").agg(F.min("path").alias("path")), "prefix_trie/paths")
    tops = in_band.join(higher.select(*KEY).distinct(), KEY, "left_semi")
    totals = _completed(steps, higher, tops, values, unit, deepest)
    above = paths.filter("below").withColumn("path", F.slice("path", 1, F.size("path") - 1))
    from_below = _add_up(totals.join(above, KEY), values)
    return in_band.unionByName(from_below).groupBy(*KEY).agg(*[F.sum(v).alias(v) for v in values])


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each node's ids, fed to the hash piece by piece."""
    node, digest = None, None
    for batch in batches:
        done = []
        for x, y, ids in zip(*[batch.column(c).to_pylist() for c in (*KEY, "ids")], strict=True):
            if (x, y) == node:
                digest.update(b"," + ids.encode())
                continue
            if node is not None:
                done.append((*node, digest.hexdigest()))
            node, digest = (x, y), hashlib.sha256(ids.encode())
        if done:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*done, strict=True)], names=[*KEY, "ends_sha256"])
    if node is not None:
        yield pa.RecordBatch.from_arrays([pa.array([v]) for v in (*node, digest.hexdigest())], names=[*KEY, "ends_sha256"])


def _ends(steps: DataFrame) -> DataFrame:
    """A digest of the conversations that end at each node.  The ids are joined
    in pieces, so a node where very many end is read as a few long strings."""
    piece = F.floor(F.col("conv_id") / IDS)
    ids = F.array_join(F.transform(F.array_sort(F.collect_list("conv_id")), lambda i: i.cast("string")), ",")
    pieces = steps.filter("ends").groupBy(*KEY, piece.alias("piece")).agg(ids.alias("ids"))
    ordered = pieces.repartition(*KEY).sortWithinPartitions(*KEY, "piece")
    return ordered.select(*KEY, "ids").mapInArrow(_digests, "x bigint, y bigint, ends_sha256 string")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per distinct sequence of first turns, from the root (no turns).

    ``turns`` has ``conv_id, turn, role, text``; other columns are ignored.  A
    conversation's turns are taken by ``turn``, null first.  Null roles and texts
    count as empty, repeated rows as turns of their own; turns with equal numbers
    stand in an order that their content decides.  Rows without a ``conv_id``
    belong to no conversation and are left out.  ``conversations`` may name
    further conversations, in ``conv_id``, that have no turns.  Without any
    conversation there is no row.

    Returns ``conv_id`` (the smallest conversation that starts so), ``depth``,
    ``parent_conv_id`` (null for the root), ``n_convs``, ``n_children``,
    ``n_leaves`` (in the subtree), ``saved_tokens`` (bytes that the subtree
    shares: for each node its last text's size times its conversations but one)
    and ``ends_sha256`` (of the comma-joined ids that end here).
    """
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    rows = turns.filter("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("bigint").alias("conv_id"),
        "turn",
        F.xxhash64(F.lit(1), role, text).alias("a"),
        F.xxhash64(F.lit(2), role, text).alias("b"),
        F.octet_length(text).cast("bigint").alias("size"),
    )
    named = rows.select("conv_id")
    if conversations is not None:
        named = named.unionByName(conversations.filter("conv_id IS NOT NULL").select(F.col("conv_id").cast("bigint").alias("conv_id")))
    steps = staged(_steps(rows, named.distinct()), "prefix_trie/steps")
    deepest = steps.agg(F.max("depth")).first()[0] or 0

    nodes = staged(
        _with_paths(steps, 1)
        .groupBy(*KEY, "below")
        .agg(
            F.min("conv_id").alias("conv_id"),
            F.min("depth").alias("depth"),
            F.count(F.lit(1)).alias("n_convs"),
            F.count_if("ends").alias("n_ends"),
            F.min("size").alias("size"),
            *[F.min(f"parent_{c}").alias(f"parent_{c}") for c in KEY],
            F.min("path").alias("path"),
        ),
        "prefix_trie/nodes",
    )
    own = nodes.filter("NOT below").select(
        *KEY,
        (F.col("n_ends") == F.col("n_convs")).cast("bigint").alias("n_leaves"),
        ((F.col("n_convs") - 1) * F.col("size")).alias("saved_tokens"),
    )
    totals = _completed(steps, nodes.select(*KEY, "below", "path"), own, ["n_leaves", "saved_tokens"], 1, deepest)
    children = nodes.filter("NOT below AND depth > 0").groupBy(*[F.col(f"parent_{c}").alias(c) for c in KEY]).agg(F.count(F.lit(1)).alias("n_children"))
    described = staged(
        nodes.filter("NOT below").join(totals, KEY).join(children, KEY, "left").join(_ends(steps), KEY, "left"), "prefix_trie/described"
    )
    parents = described.select(*[F.col(c).alias(f"parent_{c}") for c in KEY], F.col("conv_id").alias("parent_conv_id"))
    return described.join(parents, [f"parent_{c}" for c in KEY], "left").select(
        "conv_id",
        "depth",
        F.when(F.col("depth") > 0, F.col("parent_conv_id")).alias("parent_conv_id"),
        "n_convs",
        F.coalesce("n_children", F.lit(0)).alias("n_children"),
        "n_leaves",
        "saved_tokens",
        F.coalesce("ends_sha256", F.lit(hashlib.sha256(b"").hexdigest())).alias("ends_sha256"),
    )
