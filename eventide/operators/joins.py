"""Two-input keyed joins: window joins, interval joins, co-groups and the
one-to-one timeout pairing.

All joins are equi-joins on the key plus a time bucket, so a hot key is split
by time and never forms one giant join partition; Spark picks sort-merge or
(for a small measured side) broadcast at run time, and AQE splits skewed
partitions that remain.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventide.operators.scan import BUCKET, UNBOUNDED
from eventide.operators.windows import tumble


def _prefixed(df: DataFrame, prefix: str, cols: Sequence[str]) -> list[Column]:
    return [F.col(c).alias(f"{prefix}_{c}") for c in cols]


def window_join(
    left: DataFrame,
    right: DataFrame,
    size: str,
    keys: Sequence[str] = ("k",),
    ts: str = "ts",
    left_cols: Sequence[str] = ("seq", "v"),
    right_cols: Sequence[str] = ("seq", "v"),
) -> DataFrame:
    """Inner join of every left and right row with equal keys in the same
    tumbling window: ``window_start``, keys, ``left_*``, ``right_*``."""
    l = tumble(left, size, ts).select("window_start", *keys, *_prefixed(left, "left", left_cols))
    r = tumble(right, size, ts).select("window_start", *keys, *_prefixed(right, "right", right_cols))
    return l.join(r, on=["window_start", *keys], how="inner")


def window_outer_join(
    left: DataFrame,
    right: DataFrame,
    size: str,
    how: str,
    key: str = "k",
    ts: str = "ts",
    cols: Sequence[str] = ("seq", "k", "v"),
    fill: dict[str, object] | None = None,
) -> DataFrame:
    """Left or right outer join per key and tumbling window.

    Output: ``window_start``, ``left_<c>`` and ``right_<c>`` for each of
    ``cols``.  Where one side has no partner its columns are null, or the
    value given in ``fill`` (by column name, without prefix).  The fill is
    driven by a side-present marker, so real nulls of a present row survive.
    """
    if how not in ("left", "right"):
        raise ValueError("how must be 'left' or 'right'")
    l = tumble(left, size, ts).select(
        "window_start", F.col(key).alias("_jk"), F.lit(True).alias("_l"), *_prefixed(left, "left", cols)
    )
    r = tumble(right, size, ts).select(
        "window_start", F.col(key).alias("_jk"), F.lit(True).alias("_r"), *_prefixed(right, "right", cols)
    )
    joined = l.join(r, on=["window_start", "_jk"], how=how)
    padded, marker = ("right", "_r") if how == "left" else ("left", "_l")
    out = [F.col("window_start")]
    for side in ("left", "right"):
        for c in cols:
            name = f"{side}_{c}"
            if side == padded and fill and c in fill:
                out.append(
                    F.when(F.col(marker).isNull(), F.lit(fill[c])).otherwise(F.col(name)).alias(name)
                )
            else:
                out.append(F.col(name))
    return joined.select(*out)


def interval_join(
    left: DataFrame,
    right: DataFrame,
    lower_ms: int,
    upper_ms: int,
    keys: Sequence[str] = ("k",),
    ts: str = "ts",
    left_cols: Sequence[str] = ("seq", "v"),
    right_cols: Sequence[str] = ("seq", "v"),
) -> DataFrame:
    """Join rows with equal keys where
    ``left.ts + lower_ms <= right.ts <= left.ts + upper_ms`` (both inclusive).

    Right rows are bucketed by time into spans as wide as the interval; each
    left row is sent to the one or two buckets its interval touches.  Every
    pair is found in exactly one bucket, and the per-bucket work stays small
    however many rows a key has.  Adds ``result_ts``, the later event time.
    Works on tables and on streams that carry watermarks.
    """
    width = max(upper_ms - lower_ms, 1)
    r_ms = F.unix_millis(F.col(ts))
    r = right.select(
        *keys,
        F.col(ts).alias("_rts"),
        F.floor(r_ms / F.lit(width)).cast("bigint").alias(BUCKET),
        *_prefixed(right, "right", right_cols),
    )
    l_ms = F.unix_millis(F.col(ts))
    lo = F.floor((l_ms + F.lit(lower_ms)) / F.lit(width)).cast("bigint")
    hi = F.floor((l_ms + F.lit(upper_ms)) / F.lit(width)).cast("bigint")
    l = left.select(
        *keys,
        F.col(ts).alias("_lts"),
        F.explode(F.sequence(lo, hi)).alias(BUCKET),
        *_prefixed(left, "left", left_cols),
    )
    # Timestamp-interval bounds (rather than arithmetic on epoch numbers) let
    # a streaming join derive from the watermarks how long to keep state.
    in_range = (F.col("_rts") >= F.col("_lts") + F.expr(f"INTERVAL {lower_ms} MILLISECONDS")) & (
        F.col("_rts") <= F.col("_lts") + F.expr(f"INTERVAL {upper_ms} MILLISECONDS")
    )
    joined = l.join(r, on=[*keys, BUCKET], how="inner").where(in_range)
    return joined.select(
        *keys,
        *[f"left_{c}" for c in left_cols],
        *[f"right_{c}" for c in right_cols],
        F.greatest("_lts", "_rts").alias("result_ts"),
    )


def window_cogroup_summary(
    left: DataFrame,
    right: DataFrame,
    size: str,
    key: str = "k",
    ts: str = "ts",
    value: str = "v",
) -> DataFrame:
    """Per key and window holding rows on either side: row counts and 64-bit
    sums of non-null values per side (0 for an empty side).

    Each side is aggregated before the join, so the full outer join moves one
    row per key and window instead of the records."""

    def side(df: DataFrame, name: str) -> DataFrame:
        return (
            tumble(df, size, ts)
            .groupBy(key, "window_start")
            .agg(
                F.count(F.lit(1)).alias(f"{name}_n"),
                F.sum(F.col(value).cast("bigint")).alias(f"{name}_v_sum"),
            )
        )

    joined = side(left, "left").join(side(right, "right"), on=[key, "window_start"], how="full")
    return joined.select(
        key,
        "window_start",
        *[
            F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
            for c in ("left_n", "right_n", "left_v_sum", "right_v_sum")
        ],
    )


def timeout_pairs(
    left: DataFrame,
    right: DataFrame,
    timeout_seconds: float,
    key: str = "k",
    ts: str = "ts",
    seq: str = "seq",
    value: str = "v",
    bucket_seconds: float = 600.0,
    how: str = "full",
) -> DataFrame:
    """Pair left and right rows one to one per key within a timeout.

    ``how`` picks the rows that come out: all (``full``), those with a left
    or a right side (``left``, ``right``), or matches alone (``inner``).

    Per key, both sides' rows are taken in ``(ts, left before right, seq)``
    order.  A pending row matches the next row if that row is from the other
    side and at most ``timeout_seconds`` later.  Otherwise the pending row is
    ``superseded`` when the next row is from its own side within the timeout,
    and ``expired`` when not (or when nothing follows); the next row becomes
    pending.  Every input row appears once: ``k, left_seq, left_v,
    right_seq, right_v, status``.

    Within a run of rows that each match their predecessor, the pairs are the
    1st and 2nd, 3rd and 4th, ... rows, so the whole computation is a parity
    count from the start of the run.  Runs may cross bucket borders; each
    bucket gets, from a small per-key summary, the row count, last row and
    last run start of all earlier buckets, and the first row of the next
    bucket.
    """
    timeout_us = int(timeout_seconds * 1_000_000)
    def side_rows(df: DataFrame, side: int) -> DataFrame:
        return df.select(
            F.col(key).alias("k"),
            F.unix_micros(F.col(ts)).alias("_t"),
            F.lit(side).alias("_side"),
            F.col(seq).alias("_seq"),
            F.col(value).alias("_v"),
        )

    rows = side_rows(left, 0).unionByName(side_rows(right, 1))
    rows = rows.withColumn(BUCKET, F.floor(F.col("_t") / F.lit(int(bucket_seconds * 1_000_000))).cast("bigint"))
    # Stated once here so that the record side and the summary side plan the
    # same shuffle, which Spark then runs once and reuses.
    rows = rows.where(F.col(BUCKET).isNotNull())

    w = Window.partitionBy("k", BUCKET).orderBy("_t", "_side", "_seq")

    def links(side_a, t_a, side_b, t_b):
        # Row b may match row a (a earlier): other side, within the timeout.
        return side_a.isNotNull() & (side_a != side_b) & (t_b - t_a <= F.lit(timeout_us))

    rows = rows.select(
        "*",
        F.row_number().over(w).alias("_rn"),
        F.lag("_side").over(w).alias("_p_side"),
        F.lag("_t").over(w).alias("_p_t"),
        F.lead("_side").over(w).alias("_n_side"),
        F.lead("_t").over(w).alias("_n_t"),
        F.lead("_seq").over(w).alias("_n_seq"),
        F.lead("_v").over(w).alias("_n_v"),
    )
    rows = rows.withColumn(
        "_brk", F.when((F.col("_rn") > 1) & ~links(F.col("_p_side"), F.col("_p_t"), F.col("_side"), F.col("_t")), F.col("_rn"))
    ).withColumn("_brk_run", F.max("_brk").over(w.rowsBetween(UNBOUNDED, Window.currentRow)))

    # A bucket's last row knows all about it, so that no task has to hold a hash
    # table of buckets.
    summary = rows.select(
        "*", *[F.first(c).over(w.rowsBetween(UNBOUNDED, Window.currentRow)).alias(f"_f{c}") for c in ("_side", "_t", "_seq", "_v")]
    ).where(F.col("_n_t").isNull())
    summary = summary.select(
        "k",
        BUCKET,
        F.col("_rn").alias("_n"),
        "_f_side",
        "_f_t",
        "_f_seq",
        "_f_v",
        F.col("_side").alias("_l_side"),
        F.col("_t").alias("_l_t"),
        F.col("_brk_run").alias("_brk_max"),
    )
    per_key = Window.partitionBy("k").orderBy(BUCKET)
    before = per_key.rowsBetween(UNBOUNDED, -1)
    carry = summary.select(
        "k",
        BUCKET,
        "_n",
        "_f_side",
        "_f_t",
        "_brk_max",
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_c_n"),
        F.lag("_l_side").over(per_key).alias("_pl_side"),
        F.lag("_l_t").over(per_key).alias("_pl_t"),
        F.lead("_f_side").over(per_key).alias("_nf_side"),
        F.lead("_f_t").over(per_key).alias("_nf_t"),
        F.lead("_f_seq").over(per_key).alias("_nf_seq"),
        F.lead("_f_v").over(per_key).alias("_nf_v"),
    )
    carry = carry.withColumn(
        "_f_link", links(F.col("_pl_side"), F.col("_pl_t"), F.col("_f_side"), F.col("_f_t"))
    ).withColumn(
        "_b_brk",
        F.col("_c_n") + F.coalesce(F.col("_brk_max"), F.when(~F.col("_f_link"), F.lit(1))),
    ).withColumn("_c_brk", F.max("_b_brk").over(before))
    carry = carry.select("k", BUCKET, "_n", "_c_n", "_f_link", "_c_brk", "_nf_side", "_nf_t", "_nf_seq", "_nf_v")

    j = rows.join(carry, on=["k", BUCKET], how="inner")
    is_last = F.col("_rn") == F.col("_n")
    lead_side = F.when(is_last, F.col("_nf_side")).otherwise(F.col("_n_side"))
    lead_t = F.when(is_last, F.col("_nf_t")).otherwise(F.col("_n_t"))
    lead_seq = F.when(is_last, F.col("_nf_seq")).otherwise(F.col("_n_seq"))
    lead_v = F.when(is_last, F.col("_nf_v")).otherwise(F.col("_n_v"))
    start = F.greatest(
        F.col("_c_brk"),
        F.when(~F.col("_f_link"), F.col("_c_n") + 1),
        F.col("_c_n") + F.col("_brk_run"),
    )
    pos = F.col("_c_n") + F.col("_rn") - start
    j = j.select(
        "k",
        "_side",
        "_seq",
        "_v",
        (pos % 2).alias("_odd"),
        lead_side.alias("_ls"),
        lead_t.alias("_lt"),
        lead_seq.alias("_lseq"),
        lead_v.alias("_lv"),
        F.col("_t"),
    ).where(F.col("_odd") == 0)
    matched = links(F.col("_side"), F.col("_t"), F.col("_ls"), F.col("_lt"))
    same_soon = (
        F.col("_ls").isNotNull() & (F.col("_ls") == F.col("_side")) & (F.col("_lt") - F.col("_t") <= F.lit(timeout_us))
    )
    status = F.when(matched, F.lit("matched")).when(same_soon, F.lit("superseded")).otherwise(F.lit("expired"))
    mine_left = F.col("_side") == 0
    wanted = {"full": F.lit(True), "left": mine_left | matched, "right": ~mine_left | matched, "inner": matched}[how]
    return j.where(F.coalesce(wanted, F.lit(False))).select(
        "k",
        F.when(mine_left, F.col("_seq")).when(matched, F.col("_lseq")).alias("left_seq"),
        F.when(mine_left, F.col("_v")).when(matched, F.col("_lv")).alias("left_v"),
        F.when(~mine_left, F.col("_seq")).when(matched, F.col("_lseq")).alias("right_seq"),
        F.when(~mine_left, F.col("_v")).when(matched, F.col("_lv")).alias("right_v"),
        status.alias("status"),
    )
