"""Time expressions: epoch milliseconds and UTC text renderings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_ms(c: Column | str) -> Column:
    """Milliseconds since the Unix epoch."""
    return F.unix_millis(_col(c))


def _utc_text(c: Column | str) -> Column:
    # Wall time without a zone, so no session zone's summer time can skip or
    # repeat an hour: the epoch plus the elapsed microseconds.
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    seconds = (F.unix_micros(_col(c)).cast("decimal(24,0)") / F.lit(1_000_000)).cast("decimal(18,6)")
    return (epoch + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), seconds)).cast("string")


def plain_time(c: Column | str) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` in UTC, the fraction dropped."""
    return F.substring_index(_utc_text(c), ".", 1)


def iso_local_time(c: Column | str) -> Column:
    """ISO local date-time in UTC: ``yyyy-MM-ddTHH:mm:ss`` plus a fraction
    only when it is nonzero, trailing zeros dropped."""
    return F.replace(_utc_text(c), F.lit(" "), F.lit("T"))
