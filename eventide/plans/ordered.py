"""Per-record jobs that depend on order: running aggregates, keyed value
state, event-time timers and watermarks over the main keyed stream.

Order is arrival order ``(arrival_ts, seq)``, or event time for timers.  All
use the bucketed scans of :mod:`eventide.operators.scan`, so a hot key is
processed in parallel across time buckets rather than in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.timefmt import epoch_ms
from eventide.operators.accumulate import Accumulator, running_accumulate
from eventide.operators.scan import (
    number_bucket,
    previous_value,
    prior_max,
    running_distinct_count,
    running_sum as keyed_running_sum,
    time_bucket,
)
from eventide.operators.transforms import most_frequent, with_route, write_routes
from eventide.plans.keyed import HOT_KEY_SQL, keyed
from eventide.session import run_dir
from eventide.sources.tables import ARRIVAL

# Order buckets: ten seconds of arrival time per key for keyed scans, one
# second for the scan over all keys, one minute of fire time for timers.  A
# key holding a third of a week of 100 TB gets about 3.3 GB per minute of
# arrival, so ten-second buckets keep each sorted window partition near
# 550 MB and the per-key carry table at 60k rows a week.  Over all keys, one
# second of a week of 100 TB is about 165 MB.
KEYED_BUCKET_SECONDS = 10
ALL_KEYS_BUCKET_SECONDS = 1
# A stretch that Python folds is streamed, not held, so it may be longer.
BALANCE_BUCKET_SECONDS = 3600
TIMER_BUCKET_MS = 60_000
TIMER_DELAY_MS = 10


def running_sum(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cumulative 64-bit sum of values per key in arrival order, one row per
    record."""
    df = keyed(spark, base_dir).where(F.col("k").isNotNull() & F.col("v").isNotNull())
    df = df.select("seq", "k", "v", "arrival_ts")
    out = keyed_running_sum(
        df,
        ["k"],
        list(ARRIVAL),
        time_bucket("arrival_ts", KEYED_BUCKET_SECONDS),
        F.col("v").cast("bigint"),
        "total",
    )
    return out.select("seq", "k", "v", "total")


RUNNING_SUM_SQL = """
SELECT seq, k, v, CAST(SUM(v) OVER (PARTITION BY k ORDER BY arrival_ts, seq
       ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS total
FROM keyed_records WHERE k IS NOT NULL AND v IS NOT NULL
"""


def running_reduce(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cumulative fold per key in arrival order: the first record seeds it
    and each later one adds its value.  Addition is associative, so the fold
    is the bucketed running sum."""
    return running_sum(spark, base_dir).select("seq", "k", "total")


RUNNING_REDUCE_SQL = """
SELECT seq, k, CAST(SUM(v) OVER (PARTITION BY k ORDER BY arrival_ts, seq
       ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS total
FROM keyed_records WHERE k IS NOT NULL AND v IS NOT NULL
"""


def _balance_after(state: tuple, v: int) -> tuple:
    own, shift, floor = state
    return v if own is None else max(own + v, 0), shift + v, max(floor + v, 0)


def _balance_of_both(earlier: tuple, later: tuple) -> tuple:
    (own, shift, floor), (_, more, least) = earlier, later
    return max(own + more, least), shift + more, max(floor + more, least)


#: A balance that never falls below zero after its first record.  The state of a
#: stretch is the balance if the stretch comes first, and what it makes of a
#: balance x before it: max(x + shift, floor).
BALANCE = Accumulator(lambda: (None, 0, -(1 << 63)), _balance_after, _balance_of_both, lambda state: (state[0],))


def running_balance(spark: SparkSession, base_dir: str) -> DataFrame:
    """A balance per key that never falls below zero after its first record:
    a running fold with a reducer of its own."""
    df = keyed(spark, base_dir).where(F.col("k").isNotNull() & F.col("v").isNotNull())
    bucket = time_bucket("arrival_ts", BALANCE_BUCKET_SECONDS)
    return running_accumulate(df, ["k"], ARRIVAL, bucket, ["v"], BALANCE, "balance bigint").select("seq", "k", "v", "balance")


# The balance is the running sum less its lowest negative value from the
# second record on.
RUNNING_BALANCE_SQL = """
WITH s AS (SELECT seq, k, v, row_number() OVER w AS n, sum(v::BIGINT) OVER w AS total FROM keyed_records
           WHERE k IS NOT NULL AND v IS NOT NULL
           WINDOW w AS (PARTITION BY k ORDER BY arrival_ts, seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
SELECT seq, k, v, (total - least(0, coalesce(min(CASE WHEN n > 1 THEN total END)
       OVER (PARTITION BY k ORDER BY n ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 0)))::BIGINT AS balance FROM s
"""


def keyed_value_state(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each record with the value its key held before it (the previous
    record's value in arrival order)."""
    df = keyed(spark, base_dir).where(F.col("k").isNotNull()).select("seq", "k", "v", "arrival_ts")
    out = previous_value(
        df, ["k"], list(ARRIVAL), time_bucket("arrival_ts", KEYED_BUCKET_SECONDS), "v", "prev_v"
    )
    return out.select("seq", "k", "v", "prev_v")


KEYED_VALUE_STATE_SQL = """
SELECT seq, k, v, LAG(v) OVER (PARTITION BY k ORDER BY arrival_ts, seq) AS prev_v
FROM keyed_records WHERE k IS NOT NULL
"""


def keyed_process(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per record: key, event time in epoch ms and the event-time timer it
    registers, 10 ms later."""
    df = keyed(spark, base_dir).where(F.col("k").isNotNull() & F.col("ts").isNotNull())
    return df.select(
        "seq",
        "k",
        epoch_ms("ts").alias("event_ms"),
        (epoch_ms("ts") + TIMER_DELAY_MS).alias("timer_ms"),
    )


KEYED_PROCESS_SQL = """
SELECT seq, k, epoch_ms(ts) AS event_ms, epoch_ms(ts) + 10 AS timer_ms
FROM keyed_records WHERE k IS NOT NULL AND ts IS NOT NULL
"""


def timer_firings(timers: DataFrame) -> DataFrame:
    """Given ``(k, fire_ms)`` timer registrations, one row per distinct
    timer with ``count``: the key's firings up to and including it.  All
    timers fire at the end of bounded input, in time order per key."""
    return running_distinct_count(
        timers, ["k"], "fire_ms", number_bucket("fire_ms", TIMER_BUCKET_MS), "count"
    ).select("k", "fire_ms", "count")


def event_time_timer(spark: SparkSession, base_dir: str) -> DataFrame:
    """Timers at event time + 10 ms per record, one per distinct key and
    time, with firings counted per key."""
    df = keyed(spark, base_dir).where(F.col("k").isNotNull() & F.col("ts").isNotNull())
    return timer_firings(df.select("k", (epoch_ms("ts") + TIMER_DELAY_MS).alias("fire_ms")))


EVENT_TIME_TIMER_SQL = """
SELECT k, fire_ms, dense_rank() OVER (PARTITION BY k ORDER BY fire_ms) AS count
FROM (SELECT DISTINCT k, epoch_ms(ts) + 10 AS fire_ms FROM keyed_records
      WHERE k IS NOT NULL AND ts IS NOT NULL)
"""


def keyed_timer_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """The keyed process job.  One pass over the source writes the main
    route (record times) and the side route (the most frequent key's
    ``(k, v)``); the timer firings are then counted from the written routes,
    not from the source.  Returns the main output."""
    df = keyed(spark, base_dir).where(F.col("k").isNotNull() & F.col("ts").isNotNull())
    hot = most_frequent(df, "k")
    routed = with_route(
        df.select("seq", "k", "v", epoch_ms("ts").alias("event_ms")), F.col("k") == F.lit(hot)
    )
    out = run_dir(spark, "keyed_timer_report")
    write_routes(routed, f"{out}/routes")
    routes = spark.read.schema("seq long, k string, v int, event_ms long, route string").parquet(f"{out}/routes")
    timers = timer_firings(
        routes.select("k", (F.col("event_ms") + TIMER_DELAY_MS).alias("fire_ms"))
    )
    timers.write.mode("overwrite").parquet(f"{out}/timers")
    routes.where(F.col("route") == "side").select("k", "v").write.mode("overwrite").parquet(f"{out}/side")
    return routes.where(F.col("route") == "main").select("seq", "k", "event_ms")


KEYED_TIMER_REPORT_SQL = f"""
SELECT seq, k, epoch_ms(ts) AS event_ms FROM keyed_records
WHERE k IS NOT NULL AND ts IS NOT NULL AND k <> {HOT_KEY_SQL}
"""


def event_time_watermark(spark: SparkSession, base_dir: str) -> DataFrame:
    """Event time and the watermark each record sees in arrival order: the
    largest event time of strictly earlier records minus 1 ms; a record at or
    behind it is late."""
    df = keyed(spark, base_dir).where(F.col("ts").isNotNull())
    df = df.select("seq", "arrival_ts", epoch_ms("ts").alias("event_ms"))
    out = prior_max(
        df, list(ARRIVAL), time_bucket("arrival_ts", ALL_KEYS_BUCKET_SECONDS), "event_ms", "_seen"
    )
    wm = F.col("_seen") - 1
    return out.select(
        "seq",
        "event_ms",
        wm.alias("watermark_ms"),
        F.coalesce(F.col("event_ms") <= wm, F.lit(False)).alias("is_late"),
    )


EVENT_TIME_WATERMARK_SQL = """
WITH t AS (SELECT seq, arrival_ts, epoch_ms(ts) AS event_ms FROM keyed_records WHERE ts IS NOT NULL),
p AS (SELECT arrival_ts, seq, MAX(event_ms) AS m FROM t GROUP BY 1, 2),
q AS (SELECT arrival_ts, seq, MAX(m) OVER (ORDER BY arrival_ts, seq
      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen FROM p)
SELECT t.seq, t.event_ms, q.seen - 1 AS watermark_ms, coalesce(t.event_ms <= q.seen - 1, false) AS is_late
FROM t JOIN q USING (arrival_ts, seq)
"""
