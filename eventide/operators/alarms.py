"""Timers that later records cancel: an alarm for every key that falls silent.

A record with an event time past all earlier ones of its key cancels the key's
alarm and sets a new one.  Whether an alarm goes off is decided by the next record
that would cancel it: if the clock, the largest event time so far over all keys,
is past the alarm by then, it has gone off.  So alarms are a scan over each key's
cancelling records, in parallel for hot keys, and no timer is kept.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.operators.scan import previous_value, prior_max, running_agg, time_bucket
from eventide.sources.tables import ARRIVAL

#: Spans of arrival time scanned by one task: of one key, and of all keys.
KEY_SECONDS, ALL_SECONDS = 10, 1


def silence_alarms(
    rows: DataFrame, quiet: dt.timedelta, before: DataFrame | None = None, clock: Column | None = None
) -> tuple[DataFrame, DataFrame, Column]:
    """Alarms of ``rows`` (``k, ts, seq, arrival_ts``, none null), taken in
    arrival order.

    ``before`` holds the last record that set an alarm for each key (``k,
    last_ts, last_seq``) and ``clock`` the largest event time, both from earlier
    rows.  Returns the alarms that rows of these keys found gone off, the last
    records of the keys that have a new one, and a condition on such records: that
    their alarm has gone off at a time ``now``, a column of the caller's.
    """
    clock = F.lit(None).cast("timestamp") if clock is None else clock
    past = F.col("last_ts") + F.lit(quiet) < F.col("now")
    seen = prior_max(rows, ARRIVAL, time_bucket("arrival_ts", ALL_SECONDS), "ts", "_seen")
    seen = seen.withColumn("now", F.greatest("ts", "_seen", clock))
    topped = running_agg(seen, ["k"], ARRIVAL, time_bucket("arrival_ts", KEY_SECONDS), F.col("ts"), "_top", "max").where("ts = _top")
    # Of equal event times the first to arrive sets the alarm.
    setters = topped.groupBy("k", "ts").agg(F.min(F.struct(*ARRIVAL, "now")).alias("_first"))
    setters = setters.select("k", F.struct("ts", "_first.seq").alias("_own"), "ts", "_first.now")
    if before is not None:
        earlier = before.select("k", F.struct(F.col("last_ts").alias("ts"), F.col("last_seq").alias("seq")).alias("_before"))
        setters = setters.join(earlier, "k", "left").where("_before IS NULL OR ts > _before.ts")
    else:
        setters = setters.withColumn("_before", F.lit(None).cast("struct<ts: timestamp, seq: bigint>"))
    chained = previous_value(setters, ["k"], ["ts"], time_bucket("ts", KEY_SECONDS), "_own", "_previous")
    # An alarm from earlier rows that the clock had already passed is done.
    waiting = F.col("_before.ts") + F.lit(quiet) >= clock
    last = F.coalesce("_previous", F.when(waiting, F.col("_before")))
    fired = chained.select("k", last["ts"].alias("last_ts"), last["seq"].alias("last_seq"), "now").where(past)
    latest = setters.groupBy("k").agg(F.max("_own").alias("_own")).select("k", F.col("_own.ts").alias("last_ts"), F.col("_own.seq").alias("last_seq"))
    return fired.drop("now"), latest, past
