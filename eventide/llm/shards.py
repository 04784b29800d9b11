"""Shards of even size that keep linked documents together.

Copies of one text start in one shard.  Documents with a line in common are linked
too, once for each such line, and labels spread over these links: in each round a
group of copies may move to the shard that most of its links lead to.  The
quotas bind the moves: between any two shards as many rows go one way as the
other, besides what fills free room.

Where the groups of a shard are then more than it holds, they are dealt into
blocks by hash, and those beyond its quota are put into shards that have room, the
largest first.  Documents without copies fill what room is left, so the shards'
row counts differ by one at most.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from eventide.llm.tables import numbered, staged

#: Blocks that groups are dealt into, how often, and rows per numbering block.
BLOCKS, TURNS, ROWS = 4096, 4, 2000
#: Rounds in which labels spread.
ROUNDS = 10


def _pick(values: list[int], index: Column) -> Column:
    """``values[index]`` for a list with one number per shard."""
    return F.array(*[F.lit(v).cast("bigint") for v in values])[index]


def _pack(sizes: dict[int, int], room: list[int], quota: int) -> list[tuple[int, int]]:
    """A shard for every block that fits into one; takes up its ``room``."""
    packed = []
    for block, n in sorted(sizes.items(), key=lambda x: (-x[1], x[0])):
        fitting = [s for s, free in enumerate(room) if free >= n]
        if fitting:
            # Large blocks go where they fit tightest, small ones spread.
            shard = min(fitting, key=lambda s: room[s] if 8 * n > quota else -room[s])
            room[shard] -= n
            packed.append((block, shard))
    return packed


def line_links(text: Column) -> Column:
    """Hashes of a text's distinct lines with content: documents that share one
    are linked."""
    lines = F.filter(F.split(text, "\n"), lambda x: F.trim(x) != "")
    return F.array_distinct(F.transform(lines, lambda x: F.xxhash64(x)))


def _accepted(flows: dict[tuple[int, int], int], room: list[int]) -> list[float]:
    """The share of the rows wishing to go from one shard to another that may,
    for every two shards: what comes the other way, and a part of the free room."""
    shards = len(room)
    wished = [sum(flows.get((a, b), 0) for a in range(shards)) for b in range(shards)]
    return [
        min(1.0, (min(n, flows.get((b, a), 0)) + room[b] * n / wished[b]) / n) if (n := flows.get((a, b), 0)) else 0.0
        for a in range(shards)
        for b in range(shards)
    ]


def spread_labels(units: DataFrame, shards: int, quotas: list[int], rounds: int = ROUNDS) -> DataFrame:
    """Move linked units towards their neighbours' shards.

    ``units`` has ``unit``, ``weight`` (its rows), ``shard`` and ``links``, an
    array of keys; units with a key in common are neighbours.  Returns ``unit``
    and ``shard`` of the units that have any.  Neighbours are counted by key and
    shard, never paired, so a key that very many units share costs no more, nor
    does a unit with very many keys.
    """
    keyed = units.select("unit", "weight", F.explode(F.array_distinct("links")).alias("key"))
    common = keyed.groupBy("key").agg(F.count(F.lit(1)).alias("held")).filter("held > 1").select("key")
    links = staged(keyed.join(common, "key"), "shards/links")
    labels = staged(units.select("unit", "weight", "shard").join(links.select("unit").distinct(), "unit", "left_semi"), "shards/labels")
    loads = dict(units.groupBy("shard").agg(F.sum("weight")).collect())
    every = F.sequence(F.lit(0), F.lit(shards - 1))
    for turn in range(rounds):
        seated = links.join(labels.select("unit", "shard"), "unit")
        by_key = seated.groupBy("key").agg(*[F.sum(F.when(F.col("shard") == s, F.col("weight")).otherwise(0)).alias(f"in_{s}") for s in range(shards)])
        near = links.join(by_key, "key").groupBy("unit").agg(F.count(F.lit(1)).alias("keys"), F.array(*[F.sum(f"in_{s}") for s in range(shards)]).alias("held"))

        def neighbours(shard: Column) -> Column:
            """Rows linked with the unit in a shard, itself aside."""
            return F.get("held", shard) - F.when(shard == F.col("shard"), F.col("weight") * F.col("keys")).otherwise(0)

        best = F.array_max(F.transform(every, lambda s: F.struct(neighbours(s).alias("n"), (s == F.col("shard")).alias("stays"), (-s).alias("s"))))
        # Half of the units stay in each round, or neighbours would swap places.
        turns = F.pmod(F.xxhash64("unit", F.lit(turn)), F.lit(2)) == 0
        wishes = staged(labels.join(near, "unit").select("unit", "weight", "shard", F.when(turns, -best["s"]).otherwise(F.col("shard")).alias("to")), "shards/wishes")
        flows = {(r.shard, r.to): r.n for r in wishes.filter("shard != to").groupBy("shard", "to").agg(F.sum("weight").alias("n")).collect()}
        if not flows:
            continue
        room = [max(quotas[s] - loads.get(s, 0), 0) for s in range(shards)]
        share = F.array(*[F.lit(x) for x in _accepted(flows, room)])[F.col("shard") * shards + F.col("to")]
        drawn = F.pmod(F.xxhash64("unit", F.lit(-1 - turn)), F.lit(1 << 30)) / F.lit(float(1 << 30))
        moved = F.when((F.col("shard") != F.col("to")) & (drawn < share), F.col("to")).otherwise(F.col("shard"))
        placed = staged(wishes.withColumn("new", moved), "shards/labels")
        for r in placed.filter("shard != new").groupBy("shard", "new").agg(F.sum("weight").alias("n")).collect():
            loads[r.shard] -= r.n
            loads[r.new] = loads.get(r.new, 0) + r.n
        labels = placed.select("unit", "weight", F.col("new").alias("shard"))
    return labels.select("unit", "shard")


def balanced_shards(docs: DataFrame, shards: int = 24, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Put every document into one of ``shards`` shards.

    Shard row counts differ by one at most, and rows with equal texts share a
    shard unless they are more than a whole one or no shard has room left for
    all of them.  Documents with lines in common share one where the quotas
    allow.  Returns ``doc_id``, ``size`` (UTF-8 bytes of the text,
    null: none, plus 8), ``text_crc32``, ``shard`` and ``slot``, the row's place
    in its shard from 0 without gaps.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    base = staged(
        docs.select(
            F.col(id_col).alias("doc_id"),
            (F.octet_length(text) + 8).cast("bigint").alias("size"),
            F.crc32(text.cast("binary")).alias("text_crc32"),
            F.xxhash64(text).alias("text_hash"),
            line_links(text).alias("links"),
        ),
        "shards/documents",
    )
    rows = base.count()
    quotas = [rows // shards + (s < rows % shards) for s in range(shards)]
    most = max(rows // shards, 1)

    # A unit is a group of copies, a part of one that is too large for a shard to
    # take at once, or a single document.
    link = ["text_hash", "size", "text_crc32"]
    groups = base.groupBy(link).agg(F.count(F.lit(1)).alias("copies")).filter("copies > 1")
    spread = F.pmod(F.xxhash64("doc_id", "text_hash"), F.ceil(F.col("copies") / F.lit(most)))
    copied = F.col("copies") > 1
    placed = staged(
        base.join(groups, link, "left").select(
            "doc_id",
            "size",
            "text_crc32",
            "links",
            F.when(copied, F.xxhash64(*link, spread)).otherwise(F.xxhash64("doc_id", *link)).alias("unit"),
            F.coalesce(copied, F.lit(False)).alias("copied"),
            (F.col("copies") * BLOCKS > rows).alias("large"),
        ),
        "shards/placed",
    )
    home = F.pmod("unit", F.lit(shards)).cast("int")
    units = placed.groupBy("unit").agg(F.count(F.lit(1)).alias("weight"), F.min("links").alias("links")).withColumn("shard", home)
    labels = spread_labels(units, shards, quotas)
    settled = placed.drop("links").join(labels, "unit", "left").withColumn("shard", F.coalesce("shard", home))
    settled = staged(settled.withColumn("home", F.col("shard")), "shards/settled")

    # Groups stay where their labels are as far as they fit; the others wait.
    def dealt(turn: int) -> Column:
        return F.when(F.col("large"), F.col("unit")).otherwise(F.pmod(F.xxhash64("unit", F.lit(turn)), F.lit(BLOCKS)))

    room, stays = list(quotas), []
    own = settled.filter("copied").groupBy("shard", dealt(-1).alias("block")).count().collect()
    for shard, block, n in sorted(own, key=lambda r: (-r[2], r[0], r[1])):
        if room[shard] >= n:
            room[shard] -= n
            stays.append((shard, block))
    if len(stays) < len(own):
        staying = docs.sparkSession.createDataFrame(stays, "_shard int, _block long")
        held = (F.col("shard") == F.col("_shard")) & (F.col("block") == F.col("_block"))
        settled = settled.withColumn("block", dealt(-1)).join(F.broadcast(staying), held, "left")
        settled = settled.withColumn("shard", F.when(~F.col("copied") | F.col("_block").isNotNull(), F.col("shard"))).drop("block", "_block", "_shard")
        for turn in range(TURNS):
            waiting = settled.withColumn("block", F.when(F.col("shard").isNull(), dealt(turn)))
            sizes = dict(waiting.filter("block IS NOT NULL").groupBy("block").count().collect())
            packed = _pack(sizes, room, quotas[0])
            if packed:
                chosen = docs.sparkSession.createDataFrame(packed, "block long, chosen int")
                settled = waiting.join(F.broadcast(chosen), "block", "left").withColumn("shard", F.coalesce("shard", "chosen")).drop("block", "chosen")
            if len(packed) == len(sizes):
                break

    # Groups that fit take the first slots of their shard, then those that fit
    # nowhere, then single documents.  Rows beyond the quota go where room is.
    blocks = max(rows // shards // ROWS, 1)
    block = F.pmod(F.xxhash64("doc_id", "text_crc32"), F.lit(blocks)) + F.when(~F.col("copied"), 2 * blocks).when(F.col("shard").isNull(), blocks).otherwise(0)
    settled = settled.withColumn("_order", block).withColumn("shard", F.coalesce("shard", "home"))
    slots = staged(numbered(settled, "shard", F.col("_order"), ["doc_id", "text_crc32"], "slot"), "shards/slots")
    held = dict(slots.groupBy("shard").count().collect())
    over, room, over_before, room_end = [], [], [], []
    for s in range(shards):
        over_before.append(sum(over))
        over.append(max(held.get(s, 0) - quotas[s], 0))
        room.append(max(quotas[s] - held.get(s, 0), 0))
        room_end.append(sum(room))
    stays = F.col("slot") < _pick(quotas, F.col("shard"))
    order = _pick(over_before, F.col("shard")) + F.col("slot") - _pick(quotas, F.col("shard"))
    ends = F.array(*[F.lit(v).cast("bigint") for v in room_end])
    other = F.size(F.filter(ends, lambda end: end <= F.col("order")))
    first_free = [held.get(s, 0) - (room_end[s] - room[s]) for s in range(shards)]
    return (
        slots.withColumn("order", F.when(~stays, order))
        .withColumn("to", F.when(~stays, other).cast("int"))
        .select(
            "doc_id",
            "size",
            "text_crc32",
            F.coalesce("to", "shard").alias("shard"),
            F.when(stays, F.col("slot")).otherwise(F.col("order") + _pick(first_free, F.col("to"))).alias("slot"),
        )
    )
