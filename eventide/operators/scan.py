"""Ordered scans per key that stay parallel when one key is hot.

A running total, a previous value or a rank "so far" needs a key's rows in
order.  ``Window.partitionBy(key)`` would put all rows of a key in one task,
so a key holding a third of the data would run on one core.  These scans split
each key's rows into order buckets (for example one minute of arrival time):

1. rows are shuffled once on ``(key, bucket)`` and a window computes each
   row's value within its bucket;
2. a per-bucket summary (one row per key and bucket, built with partial
   aggregation) gets the carry from all earlier buckets of its key with a
   window over the summary, which is small: its rows per key are bounded by
   the number of buckets, not by the number of records;
3. the carry is joined back on ``(key, bucket)``; the rows side keeps its
   partitioning and only the summary moves.

The bucket column must rise with the scan order, so that all rows of an
earlier bucket come first.  Keys must not be null: callers drop null keys,
which the jobs skip anyway.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUCKET = "_bucket"

UNBOUNDED = Window.unboundedPreceding


def time_bucket(c: Column | str, seconds: float) -> Column:
    """Order bucket of a timestamp: whole ``seconds``-long spans since the
    epoch."""
    col = F.col(c) if isinstance(c, str) else c
    width = int(seconds * 1_000_000)
    return F.floor(F.unix_micros(col) / F.lit(width)).cast("bigint")


def number_bucket(c: Column | str, width: int) -> Column:
    """Order bucket of a number: whole spans of ``width`` values."""
    col = F.col(c) if isinstance(c, str) else c
    return F.floor(col / F.lit(width)).cast("bigint")


def _order_cols(order: Sequence[Column | str]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in order]


def _join_back(rows: DataFrame, carry: DataFrame, keys: Sequence[str]) -> DataFrame:
    # Rows stay on the left: their (key, bucket) partitioning from the window
    # is reused and only the small carry table is shuffled to match it.
    return rows.join(carry, on=[*keys, BUCKET], how="inner")


_COMBINE = {"sum": F.sum, "min": F.min, "max": F.max}


def running_agg(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    bucket: Column,
    value: Column,
    out: str,
    how: str = "sum",
) -> DataFrame:
    """Add ``out``: the running ``how`` (``sum``, ``min`` or ``max``) of
    ``value`` over the key's rows up to and including this one in ``order``.

    Any associative fold with an identity can be split this way: the fold
    within the row's bucket, combined with the fold of all earlier buckets."""
    agg = _COMBINE[how]
    rows = df.withColumn(BUCKET, bucket)
    in_bucket = Window.partitionBy(*keys, BUCKET).orderBy(*_order_cols(order))
    rows = rows.withColumn(
        "_local", agg(value).over(in_bucket.rowsBetween(UNBOUNDED, Window.currentRow))
    )
    summary = df.withColumn(BUCKET, bucket).groupBy(*keys, BUCKET).agg(
        agg(value).alias("_bucket_total")
    )
    per_key = Window.partitionBy(*keys).orderBy(BUCKET).rowsBetween(UNBOUNDED, -1)
    carry = summary.select(*keys, BUCKET, agg("_bucket_total").over(per_key).alias("_carry"))
    joined = _join_back(rows, carry, keys)
    if how == "sum":
        combined = F.coalesce(F.col("_carry"), F.lit(0)) + F.col("_local")
    elif how == "min":
        combined = F.least("_carry", "_local")
    else:
        combined = F.greatest("_carry", "_local")
    return joined.withColumn(out, combined).drop("_local", "_carry", BUCKET)


def running_sum(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    bucket: Column,
    value: Column,
    out: str,
) -> DataFrame:
    """Add ``out``: the sum of ``value`` over the key's rows up to and
    including this one in ``order``."""
    return running_agg(df, keys, order, bucket, value, out, "sum")


def reset_count(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], bucket: Column, clears: Column, out: str) -> DataFrame:
    """Add ``out``: how many rows before this one in ``order`` cleared the
    key's state, that is, fulfil ``clears``.

    The clearing row still sees the state it clears.  With ``out`` among the
    keys, any aggregate or scan of this module gives state that starts anew after
    each clearing, and a hot key stays split."""
    marked = df.withColumn("_clears", F.coalesce(clears.cast("bigint"), F.lit(0).cast("bigint")))
    counted = running_sum(marked, keys, order, bucket, F.col("_clears"), out)
    return counted.withColumn(out, F.col(out) - F.col("_clears")).drop("_clears")


def running_fold(
    df: DataFrame, key: str, order: Sequence[str], value: str, reducer: Callable[[int, int], int], out: str
) -> DataFrame:
    """Add ``out`` (bigint): ``reducer`` folded over the key's values in
    ``order``, the first value being the seed.

    The reducer may be any function of the fold so far and the next value, so
    a key's rows are taken one after another in one task, streamed in sorted
    batches.  Sums, minima and maxima of hot keys are faster with
    :func:`running_agg`."""

    def fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        started, current, total = False, None, 0
        for batch in batches:
            folded = []
            for k, v in zip(batch.column(key).to_pylist(), batch.column(value).to_pylist(), strict=True):
                total = reducer(total, v) if started and k == current else v
                started, current = True, k
                folded.append(total)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(folded, pa.int64())], names=[*batch.schema.names, out])

    schema = ", ".join(f"`{c}` {t}" for c, t in df.dtypes) + f", `{out}` bigint"
    return df.repartition(key).sortWithinPartitions(key, *order).mapInArrow(fold, schema)


def previous_value(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    bucket: Column,
    value: str,
    out: str,
) -> DataFrame:
    """Add ``out``: ``value`` of the key's previous row in ``order`` (null for
    the first row, or when that row's value is null)."""
    rows = df.withColumn(BUCKET, bucket)
    in_bucket = Window.partitionBy(*keys, BUCKET).orderBy(*_order_cols(order))
    rows = rows.withColumn("_rn", F.row_number().over(in_bucket)).withColumn(
        "_lag", F.lag(value).over(in_bucket)
    )
    order_struct = F.struct(*_order_cols(order))
    summary = df.withColumn(BUCKET, bucket).groupBy(*keys, BUCKET).agg(
        F.max_by(F.col(value), order_struct).alias("_last")
    )
    per_key = Window.partitionBy(*keys).orderBy(BUCKET)
    carry = summary.select(
        *keys, BUCKET, F.lag("_last").over(per_key).alias("_prev_bucket_last")
    )
    joined = _join_back(rows, carry, keys)
    return joined.withColumn(
        out,
        F.when(F.col("_rn") == 1, F.col("_prev_bucket_last")).otherwise(F.col("_lag")),
    ).drop("_rn", "_lag", "_prev_bucket_last", BUCKET)


def running_distinct_count(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    bucket: Column,
    out: str,
) -> DataFrame:
    """One row per distinct (keys, value) with ``out``: how many distinct
    values of the key are at most this one.  ``bucket`` must rise with
    ``value``.

    Duplicates are removed first with a map-side aggregate, so repeated
    values of a hot key never reach the ordered window."""
    distinct = df.select(*keys, value).withColumn(BUCKET, bucket).dropDuplicates([*keys, BUCKET, value])
    in_bucket = Window.partitionBy(*keys, BUCKET).orderBy(F.col(value))
    rows = distinct.withColumn("_rank", F.row_number().over(in_bucket))
    summary = distinct.groupBy(*keys, BUCKET).agg(F.count(F.lit(1)).alias("_n"))
    per_key = Window.partitionBy(*keys).orderBy(BUCKET).rowsBetween(UNBOUNDED, -1)
    carry = summary.select(
        *keys, BUCKET, F.coalesce(F.sum("_n").over(per_key), F.lit(0)).alias("_carry")
    )
    joined = _join_back(rows, carry, keys)
    return joined.select(
        *keys, value, (F.col("_carry") + F.col("_rank")).cast("bigint").alias(out)
    )


def prior_max(
    df: DataFrame,
    order: Sequence[str],
    bucket: Column,
    value: str,
    out: str,
) -> DataFrame:
    """Add ``out``: the largest ``value`` over rows strictly before this one in
    ``order`` (rows tied on every order column do not see each other), over
    all rows together; null for the first row.

    Only the per-bucket maxima are gathered into one ordered window, so the
    single-partition step handles one row per bucket."""
    rows = df.withColumn(BUCKET, bucket)
    in_bucket = Window.partitionBy(BUCKET).orderBy(*_order_cols(order))
    rows = rows.withColumn(
        "_before", F.max(value).over(in_bucket.rowsBetween(UNBOUNDED, -1))
    )
    # Tied rows share the smallest "before" of their tie group, which is the
    # maximum over strictly earlier rows; a null (nothing earlier) is
    # smallest of all.
    tie = Window.partitionBy(BUCKET, *order)
    ranked = F.struct(F.col("_before").isNotNull().alias("p"), F.col("_before").alias("m"))
    rows = rows.withColumn("_before", F.min(ranked).over(tie)["m"])
    summary = df.withColumn(BUCKET, bucket).groupBy(BUCKET).agg(
        F.max(value).alias("_bucket_max")
    )
    carry = summary.select(
        BUCKET,
        F.max("_bucket_max")
        .over(Window.orderBy(BUCKET).rowsBetween(UNBOUNDED, -1))
        .alias("_carry"),
    )
    joined = _join_back(rows, carry, [])
    return joined.withColumn(out, F.greatest("_carry", "_before")).drop(
        "_before", "_carry", BUCKET
    )
