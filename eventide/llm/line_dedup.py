"""Repeated passages, cut out wherever they stand.

Lines are broken into pieces of a few words.  Where a piece ends depends only
on the characters there, so equal passages have equal pieces, whatever stands
before them and however their lines are broken.  From every piece on, as many
pieces as make up a passage form a window; three consecutive lines with
content, however short, form one too.  Of equal windows anywhere in the corpus
the first one stays; the pieces covered by the others are cut.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from eventide.llm.tables import staged
from eventide.session import remove_dir, run_dir

LINES = 3
#: Characters, spaces around pieces aside, that a window within lines has at
#: least, and the pieces looked at for them step by step: as many as there can be.
PASSAGE, STEPS = 90, (6, 12, 72)
#: A piece's size is 256 times its characters plus 1, so a sum of sizes counts
#: both characters and pieces.
ENOUGH = PASSAGE << 8
#: Most common windows that are treated apart, and those tracked to find them.
COMMON, TRACKED = 1000, 100_000
#: A piece ends behind a sentence, or a word that ends in one of a few letters,
#: which holds for one word in five or so and needs no punctuation.  Lines that
#: have marks of sentences without spaces are also cut behind those; the pattern
#: for them takes four times as long.
PIECE_END = "(?<=[.!?dgkmpu]\\x20)(?=\\S)"
MARKS = "\u3002\uff01\uff1f\uff0c"
MARKED_END = f"{PIECE_END}|(?<=[{MARKS}])(?=\\S)"
WORDED = "[^\\x20\\x09-\\x0D]"


def _text_hash(text: Column) -> Column:
    """Tells apart the few rows that may share an id, in four bytes, since it
    goes with every window."""
    return F.hash(F.coalesce(text, F.lit("")))


def _line_pieces(line: Column) -> Column:
    marked = reduce(Column.__or__, [line.contains(mark) for mark in MARKS])
    return F.split(line, F.when(marked, MARKED_END).otherwise(PIECE_END))


def _pieces(text: Column) -> Column:
    """All pieces of a text with the numbers of their lines."""
    return F.flatten(
        F.transform(
            F.split(text, "\n"),
            lambda line, i: F.transform(_line_pieces(line), lambda piece: F.struct(i.alias("line"), piece.alias("piece"))),
        )
    )


def _windows(hashes: Column, sizes: Column, lines: Column) -> Column:
    """Windows over the pieces with content, given the hashes, sizes and line
    numbers of those: the first piece (``at``), the last one, and the 64-bit hash
    that names the window."""

    def named(first: Column, count: Column) -> Column:
        held = F.slice(hashes, first + 1, count)
        return F.struct(first.alias("at"), (first + count - 1).alias("last"), F.xxhash64(held).alias("name"))

    def passage(_: Column, i: Column) -> Column:
        def further(state: Column, done: int, steps: tuple[int, ...]) -> Column:
            """The state after as many pieces as are needed, taken in steps, since
            an aggregate can't stop early and most passages are a few pieces."""
            more = F.aggregate(F.slice(sizes, i + 1 + done, steps[0]), state, lambda held, size: F.when(held >= ENOUGH, held).otherwise(held + size))
            if len(steps) == 1:
                return more
            short = lambda held: F.when((held >= ENOUGH) | (i + done + steps[0] >= F.size(sizes)), held)
            return F.transform(F.array(more), lambda held: short(held).otherwise(further(held, done + steps[0], steps[1:])))[0]

        return further(F.lit(0).cast("bigint"), 0, STEPS)

    whole = F.transform(F.transform(sizes, passage), lambda state, i: F.when(state >= ENOUGH, named(i, state.bitwiseAND(F.lit(0xFF)).cast("int"))))
    every = F.sequence(F.lit(0), F.size(lines) - 1)
    starts = F.concat(F.filter(every, lambda i: (i == 0) | (lines[i] != lines[F.greatest(i - 1, F.lit(0))])), F.array(F.size(lines)))

    def three(starts: Column) -> Column:
        # A sequence would count down where there are too few lines.
        return F.when(
            F.size(starts) > LINES,
            F.transform(F.sequence(F.lit(0), F.size(starts) - 1 - LINES), lambda i: named(starts[i], starts[i + LINES] - starts[i])),
        ).otherwise(F.array())

    found = F.concat(F.filter(whole, lambda w: w.isNotNull()), F.flatten(F.transform(F.array(starts), three)))
    return F.when(F.size(lines) > 0, found)


def repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Places of the repeated passages of each document.

    Returns (doc_id, key, spans): ``key`` tells apart rows that share an id,
    and spans are the first and last pieces of passages, counting the text's
    pieces with content from 0.  Documents without repeated passages have no
    row.  "First" means the smallest (doc_id, key, position), a null id before
    all others.  Rows equal in id and text count as one document.
    """
    worded = F.transform(
        F.filter(_pieces(F.coalesce(F.col(text_col), F.lit(""))), lambda x: x["piece"].rlike(WORDED)),
        lambda x: F.struct(x["line"].alias("line"), F.trim(x["piece"]).alias("piece")),
    )
    pieces = docs.select(F.col(id_col).alias("doc_id"), _text_hash(F.col(text_col)).alias("key"), worded.alias("pieces"))
    measured = pieces.select(
        "doc_id",
        "key",
        F.transform("pieces", lambda x: F.xxhash64(x["piece"])).alias("hashes"),
        F.transform("pieces", lambda x: F.length(x["piece"]).cast("bigint") * 256 + 1).alias("sizes"),
        F.col("pieces.line").alias("lines"),
    )
    windows = measured.select("doc_id", "key", F.explode(_windows(F.col("hashes"), F.col("sizes"), F.col("lines"))).alias("w"))
    # Text hash and first piece share a number, since every window is shuffled.
    place = F.shiftleft(F.col("key").cast("bigint"), 32).bitwiseOR(F.col("w.at").cast("bigint"))
    windows = windows.select("doc_id", place.alias("place"), "w.last", "w.name")
    path = run_dir(docs.sparkSession, "line_dedup/windows")
    windows.write.parquet(path)
    windows = docs.sparkSession.read.schema(windows.schema).parquet(path)

    # The places of the most common windows never meet in one task: the first of
    # each is found by partial sums, and that table has COMMON rows at most.
    common = windows.agg(F.expr(f"approx_top_k(name, {COMMON}, {TRACKED})").alias("top")).select(F.explode("top.item").alias("name"))
    own = F.struct("doc_id", "place")
    firsts = staged(windows.join(F.broadcast(common), "name").groupBy("name").agg(F.min(own).alias("first")), "line_dedup/common")
    later = windows.join(F.broadcast(firsts), "name").filter(~own.eqNullSafe(F.col("first")))
    order = W.partitionBy("name").orderBy("doc_id", "place")
    others = windows.join(F.broadcast(firsts), "name", "left_anti").withColumn("rank", F.rank().over(order)).filter("rank > 1")
    columns = ["doc_id", "place", "last"]
    repeated = staged(later.select(columns).unionByName(others.select(columns)), "line_dedup/repeated")
    # Nothing reads the windows again, and they are nearly as large as the texts.
    remove_dir(docs.sparkSession, path)
    at = F.col("place").bitwiseAND(F.lit(0x7FFFFFFF)).cast("int")
    return repeated.groupBy("doc_id", F.shiftright("place", 32).cast("int").alias("key")).agg(
        F.collect_set(F.struct(at.alias("at"), "last")).alias("spans")
    )


def dedup_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with repeated passages cut out of their texts, and the number
    of lines that lost all or some of their text as ``n_removed_lines``.

    A line of which nothing is left goes.  A text without repeated passages
    (null, empty and very short ones among them) comes back unchanged.  All
    rows and columns stay; an input column of the name ``n_removed_lines`` is
    replaced.
    """
    found = repeated_passages(docs, id_col, text_col).select(
        F.struct("doc_id", "key").alias("_repeated_in"), F.col("spans").alias("_repeated_at")
    )
    own = F.struct(F.col(id_col).alias("doc_id"), _text_hash(F.col(text_col)).alias("key"))
    joined = docs.drop("n_removed_lines").join(found, own.eqNullSafe(F.col("_repeated_in")), "left")

    def cut(pieces: Column) -> Column:
        every = F.sequence(F.lit(0), F.size(pieces) - 1)
        spans = F.array_distinct(F.flatten(F.transform("_repeated_at", lambda s: F.sequence(s["at"], s["last"]))))
        gone = F.transform(F.array(F.filter(every, lambda i: pieces[i]["piece"].rlike(WORDED))), lambda own: F.transform(spans, lambda k: own[k]))[0]

        def rest(gone: Column) -> Column:
            def joined_up(left: Column) -> Column:
                def piece(i: Column, k: Column) -> Column:
                    new_line = (k > 0) & (pieces[i]["line"] != pieces[left[F.greatest(k - 1, F.lit(0))]]["line"])
                    return F.concat(F.when(new_line, "\n").otherwise(""), pieces[i]["piece"])

                return F.array_join(F.transform(left, piece), "")

            return F.struct(
                F.transform(F.array(F.array_except(every, gone)), joined_up)[0].alias("text"),
                F.size(F.array_distinct(F.transform(gone, lambda i: pieces[i]["line"]))).alias("lines"),
            )

        return F.transform(F.array(gone), rest)[0]

    # The outer lambdas bind the pieces, so a text is split once.
    result = F.when(F.col("_repeated_at").isNotNull(), F.transform(F.array(_pieces(F.col(text_col))), cut)[0])
    return joined.withColumn("_cut", result).select(
        *[
            F.when(F.col("_repeated_at").isNull(), F.col(c)).otherwise(F.col("_cut.text")).alias(c) if c == text_col else F.col(c)
            for c in docs.columns
            if c != "n_removed_lines"
        ],
        F.coalesce("_cut.lines", F.lit(0)).cast("bigint").alias("n_removed_lines"),
    )
