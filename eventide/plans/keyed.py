"""Jobs over the main keyed stream: one-minute tumbling windows, keyed and
over all keys, and per-record transforms.

Each job takes ``(spark, base_dir)``, reads ``keyed_records`` from
``base_dir`` with its declared schema and returns a DataFrame.  Jobs that
must write an output table write it under the shared folder of
``spark.checkpoint.dir`` and return the table read back.  Beside each job,
``*_SQL`` is DuckDB SQL stating the same result over the raw tables; the test
suite compares the two.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.timefmt import epoch_ms, iso_local_time, plain_time
from eventide.operators.accumulate import Accumulator, window_accumulate
from eventide.operators.scan import time_bucket
from eventide.operators.transforms import most_frequent, print_line, with_route, write_routes
from eventide.operators.windows import (
    bounds_label,
    first_by,
    last_by,
    max_record_by,
    min_record_by,
    tumble,
    values_in_order,
    window_agg,
)
from eventide.session import run_dir
from eventide.sources.tables import ARRIVAL, read_table

MINUTE = "1 minute"
# Span of arrival time that one task folds of a key's window.
STRETCH_SECONDS = 600

# DuckDB expression of the epoch-aligned one-minute window start of ts.
MINUTE_START_SQL = (
    "(TIMESTAMPTZ '1970-01-01 00:00:00+00' + to_microseconds((epoch_us(ts) // 60000000) * 60000000))"
)


def keyed(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "keyed_records")


def _clean(df: DataFrame, *cols: str) -> DataFrame:
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return df.where(cond)


def _v_sum() -> Column:
    return F.sum(F.col("v").cast("bigint")).alias("v_sum")


def _record() -> Column:
    return F.struct("seq", "k", "v", "ts")


# ---------------------------------------------------------------- windows


def tumbling_window(spark: SparkSession, base_dir: str) -> DataFrame:
    """Assign each record with an event time to its one-minute window."""
    df = tumble(_clean(keyed(spark, base_dir), "ts"), MINUTE)
    return df.select("seq", "window_start", "window_end")


TUMBLING_WINDOW_SQL = f"""
SELECT seq, {MINUTE_START_SQL} AS window_start,
       {MINUTE_START_SQL} + INTERVAL 1 MINUTE AS window_end
FROM keyed_records WHERE ts IS NOT NULL
"""


def _keyed_windows(spark: SparkSession, base_dir: str, *aggs: Column) -> DataFrame:
    df = _clean(keyed(spark, base_dir), "k", "v", "ts")
    return window_agg(df, MINUTE, aggs, keys=["k"])


def window_sum(spark: SparkSession, base_dir: str) -> DataFrame:
    """64-bit sum of values per key and one-minute window."""
    return _keyed_windows(spark, base_dir, _v_sum()).select("window_start", "k", "v_sum")


WINDOW_SUM_SQL = f"""
SELECT {MINUTE_START_SQL} AS window_start, k, CAST(SUM(v) AS BIGINT) AS v_sum
FROM keyed_records WHERE k IS NOT NULL AND v IS NOT NULL AND ts IS NOT NULL
GROUP BY ALL
"""


def window_reduce(spark: SparkSession, base_dir: str) -> DataFrame:
    """A summing fold per key and window; an associative fold is a built-in
    aggregate, computed partially before the shuffle."""
    return window_sum(spark, base_dir)


WINDOW_REDUCE_SQL = WINDOW_SUM_SQL


def window_reduce_finish(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fold per key and window, then emit window bounds in epoch ms with the
    key and folded value."""
    df = _keyed_windows(spark, base_dir, _v_sum())
    return df.select(
        epoch_ms("window_start").alias("window_start_ms"),
        epoch_ms("window_end").alias("window_end_ms"),
        "k",
        "v_sum",
    )


WINDOW_REDUCE_FINISH_SQL = """
SELECT (epoch_ms(ts) // 60000) * 60000 AS window_start_ms,
       (epoch_ms(ts) // 60000) * 60000 + 60000 AS window_end_ms,
       k, CAST(SUM(v) AS BIGINT) AS v_sum
FROM keyed_records WHERE k IS NOT NULL AND v IS NOT NULL AND ts IS NOT NULL
GROUP BY ALL
"""


def window_aggregate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accumulator of (count, sum) per key and window."""
    df = _keyed_windows(spark, base_dir, F.count(F.lit(1)).alias("n"), _v_sum())
    return df.select("window_start", "k", "n", "v_sum")


WINDOW_AGGREGATE_SQL = f"""
SELECT {MINUTE_START_SQL} AS window_start, k, COUNT(*) AS n, CAST(SUM(v) AS BIGINT) AS v_sum
FROM keyed_records WHERE k IS NOT NULL AND v IS NOT NULL AND ts IS NOT NULL
GROUP BY ALL
"""


def window_aggregate_finish(spark: SparkSession, base_dir: str) -> DataFrame:
    """Aggregate per key and window, then label the key with the window
    bounds: ``[start~end] key``."""
    df = _keyed_windows(spark, base_dir, _v_sum())
    return df.select("window_start", "k", bounds_label("k").alias("label"), "v_sum")


WINDOW_AGGREGATE_FINISH_SQL = f"""
SELECT {MINUTE_START_SQL} AS window_start, k,
       '[' || ((epoch_ms(ts) // 60000) * 60000) || '~' || ((epoch_ms(ts) // 60000) * 60000 + 60000) || '] ' || k AS label,
       CAST(SUM(v) AS BIGINT) AS v_sum
FROM keyed_records WHERE k IS NOT NULL AND v IS NOT NULL AND ts IS NOT NULL
GROUP BY ALL
"""


def window_max(spark: SparkSession, base_dir: str) -> DataFrame:
    """Largest value per key and window."""
    df = _keyed_windows(spark, base_dir, F.max("v").alias("v_max"))
    return df.select("window_start", "k", "v_max")


WINDOW_MAX_SQL = f"""
SELECT {MINUTE_START_SQL} AS window_start, k, MAX(v) AS v_max
FROM keyed_records WHERE k IS NOT NULL AND v IS NOT NULL AND ts IS NOT NULL
GROUP BY ALL
"""


def window_min(spark: SparkSession, base_dir: str) -> DataFrame:
    """Smallest value per key and window."""
    df = _keyed_windows(spark, base_dir, F.min("v").alias("v_min"))
    return df.select("window_start", "k", "v_min")


WINDOW_MIN_SQL = f"""
SELECT {MINUTE_START_SQL} AS window_start, k, MIN(v) AS v_min
FROM keyed_records WHERE k IS NOT NULL AND v IS NOT NULL AND ts IS NOT NULL
GROUP BY ALL
"""


def window_max_by(spark: SparkSession, base_dir: str) -> DataFrame:
    """The record with the largest value per key and window; the earliest
    arrival wins ties."""
    df = _keyed_windows(spark, base_dir, max_record_by(_record(), "v").alias("r"))
    return df.select("window_start", "r.seq", "r.k", "r.v", "r.ts")


WINDOW_MAX_BY_SQL = f"""
SELECT window_start, r.seq AS seq, r.k AS k, r.v AS v, r.ts AS ts FROM (
  SELECT {MINUTE_START_SQL} AS window_start, k AS kk,
         arg_min_null({{'seq': seq, 'k': k, 'v': v, 'ts': ts}}, (-CAST(v AS BIGINT), arrival_ts, seq)) AS r
  FROM keyed_records WHERE k IS NOT NULL AND v IS NOT NULL AND ts IS NOT NULL
  GROUP BY 1, 2)
"""


def window_min_by(spark: SparkSession, base_dir: str) -> DataFrame:
    """The record with the smallest value per key and window; the earliest
    arrival wins ties."""
    df = _keyed_windows(spark, base_dir, min_record_by(_record(), "v").alias("r"))
    return df.select("window_start", "r.seq", "r.k", "r.v", "r.ts")


WINDOW_MIN_BY_SQL = f"""
SELECT window_start, r.seq AS seq, r.k AS k, r.v AS v, r.ts AS ts FROM (
  SELECT {MINUTE_START_SQL} AS window_start, k AS kk,
         arg_min_null({{'seq': seq, 'k': k, 'v': v, 'ts': ts}}, (v, arrival_ts, seq)) AS r
  FROM keyed_records WHERE k IS NOT NULL AND v IS NOT NULL AND ts IS NOT NULL
  GROUP BY 1, 2)
"""


def window_apply(spark: SparkSession, base_dir: str) -> DataFrame:
    """All values of a key's window in arrival order, and their sum.  The
    list is the result itself, so it is built with one ``collect_list`` per
    group and sorted once."""
    df = _keyed_windows(spark, base_dir, values_in_order("v").alias("vs"), _v_sum())
    return df.select("window_start", "k", "vs", "v_sum")


WINDOW_APPLY_SQL = f"""
SELECT {MINUTE_START_SQL} AS window_start, k,
       list(v ORDER BY arrival_ts, seq) AS vs, CAST(SUM(v) AS BIGINT) AS v_sum
FROM keyed_records WHERE k IS NOT NULL AND v IS NOT NULL AND ts IS NOT NULL
GROUP BY ALL
"""


def window_process(
    spark: SparkSession, base_dir: str, processed_at: Column | None = None
) -> DataFrame:
    """Per key and window: bounds, sum, and the processing time of the run
    (one value for all rows; ``current_timestamp()`` unless given)."""
    clock = processed_at if processed_at is not None else F.current_timestamp()
    df = _keyed_windows(spark, base_dir, _v_sum())
    return df.select("window_start", "window_end", "k", "v_sum", clock.alias("processed_at"))


def keyed_window_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Count, sum, extremes and winning records per key and window from one
    read of the stream, written to an output table and returned from it."""
    df = _keyed_windows(
        spark,
        base_dir,
        F.count(F.lit(1)).alias("n"),
        _v_sum(),
        F.min("v").alias("v_min"),
        F.max("v").alias("v_max"),
        max_record_by(F.col("seq"), "v").alias("max_by_seq"),
        min_record_by(F.col("seq"), "v").alias("min_by_seq"),
    ).select("window_start", "k", "n", "v_sum", "v_min", "v_max", "max_by_seq", "min_by_seq")
    out = run_dir(spark, "keyed_window_report")
    df.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


KEYED_WINDOW_REPORT_SQL = f"""
SELECT {MINUTE_START_SQL} AS window_start, k, COUNT(*) AS n, CAST(SUM(v) AS BIGINT) AS v_sum,
       MIN(v) AS v_min, MAX(v) AS v_max,
       arg_min(seq, (-CAST(v AS BIGINT), arrival_ts, seq)) AS max_by_seq,
       arg_min(seq, (v, arrival_ts, seq)) AS min_by_seq
FROM keyed_records WHERE k IS NOT NULL AND v IS NOT NULL AND ts IS NOT NULL
GROUP BY ALL
"""


def _next_value(state: tuple, v: int) -> tuple:
    n, highest, lowest, fall = state
    return (n + 1, max(highest, v), min(lowest, v), max(fall, highest - v)) if n else (1, v, v, 0)


def _both_stretches(earlier: tuple, later: tuple) -> tuple:
    fall = max(earlier[3], later[3], earlier[1] - later[2])
    return earlier[0] + later[0], max(earlier[1], later[1]), min(earlier[2], later[2]), fall


#: Largest fall from a value to a later one: count, highest, lowest, fall.
LARGEST_FALL = Accumulator(lambda: (0, 0, 0, 0), _next_value, _both_stretches, lambda state: (state[0], state[3]))


def window_largest_fall(spark: SparkSession, base_dir: str) -> DataFrame:
    """Record count and largest fall of the value, in arrival order, per key
    and day."""
    rows = _clean(keyed(spark, base_dir), "k", "v", "ts")
    bucket = time_bucket("arrival_ts", STRETCH_SECONDS)
    return window_accumulate(rows, "1 day", ["k"], ARRIVAL, bucket, ["v"], LARGEST_FALL, "n bigint, largest_fall bigint")


WINDOW_LARGEST_FALL_SQL = """
WITH t AS (SELECT k, v::BIGINT AS v, epoch_us(ts) // 86400000000 AS day, arrival_ts, seq FROM keyed_records
           WHERE k IS NOT NULL AND v IS NOT NULL AND ts IS NOT NULL),
f AS (SELECT day, k, max(v) OVER (PARTITION BY day, k ORDER BY arrival_ts, seq
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) - v AS fall FROM t)
SELECT TIMESTAMPTZ '1970-01-01 00:00:00+00' + to_microseconds(day * 86400000000) AS window_start, k,
       count(*) AS n, max(fall) AS largest_fall
FROM f GROUP BY day, k
"""


# ---------------------------------------------------------- all-key windows


def _all_windows(spark: SparkSession, base_dir: str, *aggs: Column) -> DataFrame:
    df = _clean(keyed(spark, base_dir), "v", "ts")
    return window_agg(df, MINUTE, aggs)


def all_window_sum(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sum per window across keys, with the key of the window's first
    record in arrival order."""
    df = _all_windows(spark, base_dir, first_by("k").alias("k"), _v_sum())
    return df.select("window_start", "k", "v_sum")


ALL_WINDOW_SUM_SQL = f"""
SELECT {MINUTE_START_SQL} AS window_start, arg_min_null(k, (arrival_ts, seq)) AS k,
       CAST(SUM(v) AS BIGINT) AS v_sum
FROM keyed_records WHERE v IS NOT NULL AND ts IS NOT NULL
GROUP BY 1
"""


def all_window_reduce(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fold across keys: the first record seeds the fold, so its key is kept
    and values are summed."""
    return all_window_sum(spark, base_dir)


ALL_WINDOW_REDUCE_SQL = ALL_WINDOW_SUM_SQL


def all_window_aggregate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accumulator across keys: each added record replaces the key, so the
    last record's key is kept."""
    df = _all_windows(spark, base_dir, last_by("k").alias("k"), _v_sum())
    return df.select("window_start", "k", "v_sum")


ALL_WINDOW_AGGREGATE_SQL = f"""
SELECT {MINUTE_START_SQL} AS window_start, arg_max_null(k, (arrival_ts, seq)) AS k,
       CAST(SUM(v) AS BIGINT) AS v_sum
FROM keyed_records WHERE v IS NOT NULL AND ts IS NOT NULL
GROUP BY 1
"""


def all_window_max(spark: SparkSession, base_dir: str) -> DataFrame:
    """Largest value per window; the key is the first record's."""
    df = _all_windows(spark, base_dir, first_by("k").alias("k"), F.max("v").alias("v_max"))
    return df.select("window_start", "k", "v_max")


ALL_WINDOW_MAX_SQL = f"""
SELECT {MINUTE_START_SQL} AS window_start, arg_min_null(k, (arrival_ts, seq)) AS k, MAX(v) AS v_max
FROM keyed_records WHERE v IS NOT NULL AND ts IS NOT NULL
GROUP BY 1
"""


def all_window_min(spark: SparkSession, base_dir: str) -> DataFrame:
    """Smallest value per window; the key is the first record's."""
    df = _all_windows(spark, base_dir, first_by("k").alias("k"), F.min("v").alias("v_min"))
    return df.select("window_start", "k", "v_min")


ALL_WINDOW_MIN_SQL = f"""
SELECT {MINUTE_START_SQL} AS window_start, arg_min_null(k, (arrival_ts, seq)) AS k, MIN(v) AS v_min
FROM keyed_records WHERE v IS NOT NULL AND ts IS NOT NULL
GROUP BY 1
"""


def all_window_max_by(spark: SparkSession, base_dir: str) -> DataFrame:
    """The record with the largest value per window across keys."""
    df = _all_windows(spark, base_dir, max_record_by(_record(), "v").alias("r"))
    return df.select("window_start", "r.seq", "r.k", "r.v", "r.ts")


ALL_WINDOW_MAX_BY_SQL = f"""
SELECT window_start, r.seq AS seq, r.k AS k, r.v AS v, r.ts AS ts FROM (
  SELECT {MINUTE_START_SQL} AS window_start,
         arg_min_null({{'seq': seq, 'k': k, 'v': v, 'ts': ts}}, (-CAST(v AS BIGINT), arrival_ts, seq)) AS r
  FROM keyed_records WHERE v IS NOT NULL AND ts IS NOT NULL
  GROUP BY 1)
"""


def all_window_min_by(spark: SparkSession, base_dir: str) -> DataFrame:
    """The record with the smallest value per window across keys."""
    df = _all_windows(spark, base_dir, min_record_by(_record(), "v").alias("r"))
    return df.select("window_start", "r.seq", "r.k", "r.v", "r.ts")


ALL_WINDOW_MIN_BY_SQL = f"""
SELECT window_start, r.seq AS seq, r.k AS k, r.v AS v, r.ts AS ts FROM (
  SELECT {MINUTE_START_SQL} AS window_start,
         arg_min_null({{'seq': seq, 'k': k, 'v': v, 'ts': ts}}, (v, arrival_ts, seq)) AS r
  FROM keyed_records WHERE v IS NOT NULL AND ts IS NOT NULL
  GROUP BY 1)
"""


def all_window_apply(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whole-window function across keys: bounds in epoch ms, first key and
    value sum, all from built-in aggregates."""
    df = _all_windows(spark, base_dir, first_by("k").alias("k"), _v_sum())
    return df.select(
        epoch_ms("window_start").alias("window_start_ms"),
        epoch_ms("window_end").alias("window_end_ms"),
        "k",
        "v_sum",
    )


ALL_WINDOW_APPLY_SQL = """
SELECT (epoch_ms(ts) // 60000) * 60000 AS window_start_ms,
       (epoch_ms(ts) // 60000) * 60000 + 60000 AS window_end_ms,
       arg_min_null(k, (arrival_ts, seq)) AS k, CAST(SUM(v) AS BIGINT) AS v_sum
FROM keyed_records WHERE v IS NOT NULL AND ts IS NOT NULL
GROUP BY 1, 2
"""


def all_window_process(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whole-window function across keys with the window bounds from its
    context: bounds, first key, row count and value sum."""
    df = _all_windows(
        spark, base_dir, first_by("k").alias("k"), F.count(F.lit(1)).alias("n"), _v_sum()
    )
    return df.select("window_start", "window_end", "k", "n", "v_sum")


ALL_WINDOW_PROCESS_SQL = f"""
SELECT {MINUTE_START_SQL} AS window_start, {MINUTE_START_SQL} + INTERVAL 1 MINUTE AS window_end,
       arg_min_null(k, (arrival_ts, seq)) AS k, COUNT(*) AS n, CAST(SUM(v) AS BIGINT) AS v_sum
FROM keyed_records WHERE v IS NOT NULL AND ts IS NOT NULL
GROUP BY 1, 2
"""


# ------------------------------------------------------------ row transforms


def map_project(spark: SparkSession, base_dir: str) -> DataFrame:
    """Scale each value by ten in 64-bit arithmetic."""
    df = keyed(spark, base_dir)
    return df.select("seq", "k", (F.col("v").cast("bigint") * 10).alias("v10"))


MAP_PROJECT_SQL = "SELECT seq, k, CAST(v AS BIGINT) * 10 AS v10 FROM keyed_records"


def filter_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Keep the records of the most frequent key (exact match); the key is
    found first and the filter is pushed into the scan."""
    df = keyed(spark, base_dir)
    hot = most_frequent(df, "k")
    return df.where(F.col("k") == F.lit(hot))


# DuckDB: the most frequent non-null key, ties to the smallest.
HOT_KEY_SQL = """
(SELECT k FROM keyed_records WHERE k IS NOT NULL GROUP BY k ORDER BY COUNT(*) DESC, k LIMIT 1)
"""

FILTER_ROWS_SQL = f"SELECT * FROM keyed_records WHERE k = {HOT_KEY_SQL}"


def row_process(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-record pass-through stage: every record forwarded unchanged."""
    return keyed(spark, base_dir).select("seq", "k", "v", "ts", "arrival_ts")


ROW_PROCESS_SQL = "SELECT seq, k, v, ts, arrival_ts FROM keyed_records"


def side_output(spark: SparkSession, base_dir: str) -> DataFrame:
    """Route the most frequent key's records to ``side`` and the rest to
    ``main`` in one pass, each route written to its own folder."""
    df = keyed(spark, base_dir)
    hot = most_frequent(df, "k")
    routed = with_route(
        df.where(F.col("k").isNotNull()).select("seq", "k", "v"), F.col("k") == F.lit(hot)
    )
    out = run_dir(spark, "side_output")
    write_routes(routed, out)
    schema = "seq long, k string, v int, route string"
    return spark.read.schema(schema).parquet(out).select("seq", "k", "v", "route")


SIDE_OUTPUT_SQL = f"""
SELECT seq, k, v, CASE WHEN k = {HOT_KEY_SQL} THEN 'side' ELSE 'main' END AS route
FROM keyed_records WHERE k IS NOT NULL
"""


def sink_print(spark: SparkSession, base_dir: str) -> DataFrame:
    """Render each record as ``keyed> (k,v)`` and write the lines as text."""
    df = keyed(spark, base_dir).select("seq", print_line("keyed", [F.col("k"), F.col("v")]).alias("line"))
    out = run_dir(spark, "sink_print")
    df.write.mode("overwrite").parquet(out)
    spark.read.parquet(out).select("line").write.mode("overwrite").text(out + "_text")
    return spark.read.parquet(out)


SINK_PRINT_SQL = """
SELECT seq, 'keyed> (' || coalesce(k, 'null') || ',' || coalesce(CAST(v AS VARCHAR), 'null') || ')' AS line
FROM keyed_records
"""


def time_format(spark: SparkSession, base_dir: str) -> DataFrame:
    """Event times as ``yyyy-MM-dd HH:mm:ss`` and as ISO local date-time
    text, in UTC."""
    df = keyed(spark, base_dir)
    return df.select("seq", plain_time("ts").alias("ts_text"), iso_local_time("ts").alias("iso_text"))


TIME_FORMAT_SQL = """
SELECT seq, strftime(ts AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S') AS ts_text,
       CASE WHEN ts IS NULL THEN NULL
            WHEN epoch_us(ts) % 1000000 = 0 THEN strftime(ts AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S')
            ELSE strftime(ts AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S') || '.' ||
                 rtrim(lpad(CAST(epoch_us(ts) % 1000000 AS VARCHAR), 6, '0'), '0') END AS iso_text
FROM keyed_records
"""
