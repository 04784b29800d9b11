"""Tumbling event-time windows, keyed or over all keys.

Every window aggregate here is a single ``groupBy(window, *keys)`` with
built-in aggregate functions, so Spark computes partial aggregates before the
shuffle and a hot key or a busy window never reaches one task whole.  "First"
and "last" record are chosen by an explicit order (``min_by`` / ``max_by``),
never by ``first()`` after a shuffle, which would depend on task timing.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.sources.tables import ARRIVAL
from eventide.functions.timefmt import epoch_ms


def order_key(cols: Sequence[str] = ARRIVAL) -> Column:
    """A struct whose natural ordering is the given column order."""
    return F.struct(*[F.col(c) for c in cols])


def first_by(value: Column | str, order: Sequence[str] = ARRIVAL) -> Column:
    """Value of the first row in ``order`` (nulls kept)."""
    return F.min_by(value, order_key(order))


def last_by(value: Column | str, order: Sequence[str] = ARRIVAL) -> Column:
    """Value of the last row in ``order`` (nulls kept)."""
    return F.max_by(value, order_key(order))


def max_record_by(
    record: Column, value: str, order: Sequence[str] = ARRIVAL
) -> Column:
    """``record`` of the row with the largest ``value``; on ties, the first
    row in ``order``."""
    neg = -F.col(value).cast("bigint")
    return F.min_by(record, F.struct(neg, *[F.col(c) for c in order]))


def min_record_by(
    record: Column, value: str, order: Sequence[str] = ARRIVAL
) -> Column:
    """``record`` of the row with the smallest ``value``; on ties, the first
    row in ``order``."""
    return F.min_by(record, F.struct(F.col(value), *[F.col(c) for c in order]))


# Microseconds per unit of a window length such as "5 milliseconds".
_UNIT_MICROS = {
    "microsecond": 1,
    "millisecond": 1_000,
    "second": 1_000_000,
    "minute": 60_000_000,
    "hour": 3_600_000_000,
    "day": 86_400_000_000,
}


def size_micros(size: str) -> int:
    """Length of a window given as ``"<n> <unit>"`` in microseconds."""
    count, unit = size.split()
    unit = unit.lower().removesuffix("s")
    if unit not in _UNIT_MICROS:
        raise ValueError(f"unknown window unit in {size!r}")
    return int(count) * _UNIT_MICROS[unit]


def window_start(ts: Column | str, size: str) -> Column:
    """Start of the epoch-aligned window of length ``size`` holding ``ts``.

    Plain integer arithmetic on epoch microseconds gives a single timestamp
    key, which Spark hashes and aggregates faster than the struct of
    ``window()``; streams keep ``window()``, which the watermark needs."""
    col = F.col(ts) if isinstance(ts, str) else ts
    us = F.unix_micros(col)
    return F.timestamp_micros(us - F.pmod(us, F.lit(size_micros(size))))


def window_end(start: Column | str, size: str) -> Column:
    """End (exclusive) of the window starting at ``start``."""
    col = F.col(start) if isinstance(start, str) else start
    return F.timestamp_micros(F.unix_micros(col) + F.lit(size_micros(size)))


def tumble(df: DataFrame, size: str, ts: str = "ts") -> DataFrame:
    """Add ``window_start`` and ``window_end`` of the epoch-aligned, half-open
    window of length ``size`` that holds ``ts``; rows without ``ts`` are
    dropped."""
    return (
        df.where(F.col(ts).isNotNull())
        .withColumn("window_start", window_start(ts, size))
        .withColumn("window_end", window_end("window_start", size))
    )


def window_agg(
    df: DataFrame,
    size: str,
    aggs: Sequence[Column],
    keys: Sequence[str] = (),
    ts: str = "ts",
) -> DataFrame:
    """Aggregate each (window, *keys) group; output ``window_start``,
    ``window_end``, the keys, then the aggregates.  Rows without ``ts`` are
    dropped."""
    rows = df.where(F.col(ts).isNotNull()).withColumn("window_start", window_start(ts, size))
    grouped = rows.groupBy("window_start", *keys).agg(*aggs)
    rest = [c for c in grouped.columns if c not in ("window_start", *keys)]
    return grouped.select(
        "window_start",
        window_end("window_start", size).alias("window_end"),
        *keys,
        *rest,
    )


def bounds_label(prefix: Column | str) -> Column:
    """``[start~end] <prefix>`` with the window bounds in epoch milliseconds."""
    p = F.col(prefix) if isinstance(prefix, str) else prefix
    return F.concat(
        F.lit("["),
        epoch_ms("window_start").cast("string"),
        F.lit("~"),
        epoch_ms("window_end").cast("string"),
        F.lit("] "),
        p,
    )


def values_in_order(value: str, order: Sequence[str] = ARRIVAL) -> Column:
    """All of a group's ``value`` in ``order`` as one array (copies kept).

    This holds a whole group in one row, so use it only when the array is the
    result itself."""
    entries = F.array_sort(F.collect_list(F.struct(*[F.col(c) for c in order], F.col(value).alias("_v"))))
    return F.transform(entries, lambda e: e["_v"])


def ordered_fold(
    value: str,
    zero: Column,
    merge: Callable[[Column, Column], Column],
    order: Sequence[str] = ARRIVAL,
    finish: Callable[[Column], Column] | None = None,
) -> Column:
    """Aggregate expression folding a group's ``value`` in ``order``:
    ``merge(acc, v)`` from ``zero``, then ``finish(acc)``.  For folds that are
    not associative (so no partial aggregate exists), evaluated in generated
    code over the group's sorted values; a group is one window of one key."""
    entries = F.array_sort(F.collect_list(F.struct(*[F.col(c) for c in order], F.col(value).alias("_v"))))
    if finish is None:
        return F.aggregate(entries, zero, lambda acc, e: merge(acc, e["_v"]))
    return F.aggregate(entries, zero, lambda acc, e: merge(acc, e["_v"]), finish)


def window_apply_pandas(
    df: DataFrame,
    size: str,
    fn: Callable[[pd.DataFrame], pd.DataFrame],
    schema: str,
    keys: Sequence[str] = (),
    ts: str = "ts",
) -> DataFrame:
    """Hand each (keys, window) group's rows to a pandas function that may
    return any number of rows; the frame it gets has ``window_start`` and
    ``window_end`` columns.

    For logic that built-in aggregates cannot express.  Each group is one
    task's pandas frame, bounded by the window length, so keep windows short
    for hot keys; prefer :func:`window_agg` whenever it fits."""
    return tumble(df, size, ts).groupBy("window_start", "window_end", *keys).applyInPandas(fn, schema)
