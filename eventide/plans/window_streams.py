"""Windows and window joins on live streams.

Spark keeps the open windows in its state store and writes each one when the
watermark has passed it.  Results go to Parquet files with a checkpoint, so a
restart neither loses nor repeats a window.

The ``*_job`` functions take explicit paths.  Where they take ``end``, it marks
the end of a bounded input, which brings out every open window; a job that has
ended takes no more input from its ``work`` folder.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators import joins
from eventide.operators.accumulate import fold_groups
from eventide.operators.windows import max_record_by, min_record_by, size_micros, window_start
from eventide.session import make_dirs, path_exists, run_dir
from eventide.sources.tables import ARRIVAL, KEYED_SCHEMA, read_stream, stream_path
from eventide.streaming.batches import next_batch, read_batches, read_last, write_batch
from eventide.streaming.runner import BoundedStream, each_batch, file_sink, run_available, run_bounded

WINDOW_DELAY = "1 millisecond"
JOIN_DELAY = "10 seconds"
JOIN_WINDOW = "5 milliseconds"
#: How far a right row may lie from its left one.
INTERVAL_MS = (-1, 2)
INTERVAL_ROWS = "k string, ts timestamp, side int, seq long, v int"
INTERVAL_PAIRS = "k string, left_seq long, left_v int, right_seq long, right_v int, result_ts timestamp"


def _windowed_job(
    spark: SparkSession, source: str, work: str, max_files_per_trigger: int | None, end: bool, aggs: list[Column]
) -> DataFrame:
    """Aggregate each key's one-minute windows from one read of the stream."""
    bounded = BoundedStream(spark, source, KEYED_SCHEMA, f"{work}/control", max_files_per_trigger)
    rows = bounded.stream().where("k IS NOT NULL AND v IS NOT NULL AND ts IS NOT NULL").withWatermark("ts", WINDOW_DELAY)
    found = BoundedStream.data_only(rows).groupBy(F.window("ts", "1 minute").alias("w"), "k").agg(*aggs)
    found = found.select(F.col("w.start").alias("window_start"), *[c for c in found.columns if c != "w"])
    run_bounded(file_sink(found, f"{work}/out", f"{work}/checkpoint"), [bounded], end, seq=-1, k="", v=0)
    return spark.read.schema(found.schema).parquet(f"{work}/out")


def window_sum_stream_job(
    spark: SparkSession, source: str, work: str, max_files_per_trigger: int | None = None, end: bool = False
) -> DataFrame:
    """Keyed one-minute window counts and sums with a 1 ms watermark delay."""
    aggs = [F.count(F.lit(1)).alias("n"), F.sum(F.col("v").cast("bigint")).alias("v_sum")]
    return _windowed_job(spark, source, work, max_files_per_trigger, end, aggs)


def window_sum_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Keyed window sums over the keyed stream, read as a stream."""
    return window_sum_stream_job(spark, stream_path(base_dir, "keyed_records"), run_dir(spark, "window_sum_stream"), end=True)


def keyed_window_report_stream_job(
    spark: SparkSession, source: str, work: str, max_files_per_trigger: int | None = None, end: bool = False
) -> DataFrame:
    """Count, sum, extremes and the records that hold them, per key and
    minute, with a 1 ms watermark delay.  Of equal values the first record in
    arrival order wins."""
    aggs = [
        F.count(F.lit(1)).alias("n"),
        F.sum(F.col("v").cast("bigint")).alias("v_sum"),
        F.min("v").alias("v_min"),
        F.max("v").alias("v_max"),
        max_record_by(F.col("seq"), "v").alias("max_by_seq"),
        min_record_by(F.col("seq"), "v").alias("min_by_seq"),
    ]
    return _windowed_job(spark, source, work, max_files_per_trigger, end, aggs)


def keyed_window_report_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """The keyed window report over the keyed stream, read as a stream."""
    work = run_dir(spark, "keyed_window_report_stream")
    return keyed_window_report_stream_job(spark, stream_path(base_dir, "keyed_records"), work, end=True)


OPEN_ROWS = "window_us long, k string, seq long, v int, ts_us long, arrival_ts timestamp"


def _with_record(held: list[tuple], *record: object) -> list[tuple]:
    held.append(record)
    return held


def closed_windows_job(
    spark: SparkSession,
    source: str,
    work: str,
    size: str,
    function: Callable[[list[tuple]], tuple],
    schema: str,
    max_files_per_trigger: int | None = None,
    end: bool = False,
) -> DataFrame:
    """Hand all records of each key's window to a function once the window has
    closed: when a record has come whose event time is at or past its end.

    ``function`` gets the records in arrival order, as tuples of ``seq``, ``v`` and
    the event time in epoch microseconds, and returns values for ``schema``.
    Records of open windows wait in a table that each batch writes anew, so choose
    windows that are not much longer than the time between batches.  Records behind
    a closed window are dropped.  With ``end`` all windows close when the input
    ends, and the job cannot go on from ``work``.
    """
    if path_exists(spark, f"{work}/ended"):
        raise RuntimeError(f"the windows in {work} have closed for the end of input; start from a new work folder")
    rows = read_stream(spark, source, KEYED_SCHEMA, max_files_per_trigger).where("k IS NOT NULL AND v IS NOT NULL AND ts IS NOT NULL")
    rows = rows.select(F.unix_micros(window_start("ts", size)).alias("window_us"), "k", "seq", "v", F.unix_micros("ts").alias("ts_us"), "arrival_ts")
    length = size_micros(size)

    def close(closing: DataFrame, batch_id: int) -> None:
        found = fold_groups(
            closing, ["window_us", "k"], ARRIVAL, ["seq", "v", "ts_us"], list, _with_record, function, schema
        )
        write_batch(found, f"{work}/out", batch_id)

    def step(batch: DataFrame, batch_id: int) -> None:
        last = read_last(spark, f"{work}/clock", "us long", batch_id).first()
        seen = batch.agg(F.max("ts_us")).first()[0]
        ends = F.col("window_us") + length
        waiting = read_last(spark, f"{work}/open", OPEN_ROWS, batch_id)
        present = waiting.unionByName(batch.where(ends > last.us) if last else batch)
        now = max((t for t in (last and last.us, seen) if t is not None), default=0)
        close(present.where(ends <= now), batch_id)
        write_batch(present.where(ends > now), f"{work}/open", batch_id)
        write_batch(spark.createDataFrame([(now,)], "us long"), f"{work}/clock", batch_id)

    each_batch(rows, step, work)
    if end:
        following = next_batch(spark, f"{work}/clock")
        close(read_last(spark, f"{work}/open", OPEN_ROWS, following), following)
        make_dirs(spark, f"{work}/ended")
    found = read_batches(spark, f"{work}/out", f"window_us long, k string, {schema}")
    return found.select(F.timestamp_micros("window_us").alias("window_start"), *found.columns[1:])


def pause_profile(records: list[tuple]) -> tuple:
    """Sequence numbers, the middle value (the smaller of two) and the longest
    pause in whole milliseconds."""
    times = sorted(t for _, _, t in records)
    pauses = (b - a for a, b in zip(times, times[1:], strict=False))
    return [seq for seq, _, _ in records], sorted(v for _, v, _ in records)[(len(records) - 1) // 2], max(pauses, default=0) // 1000


PROFILE = "seqs array<bigint>, v_median int, longest_pause_ms bigint"


def hourly_profile_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Median and longest pause of each key's hour, over the keyed stream."""
    work = run_dir(spark, "hourly_profile_stream")
    return closed_windows_job(spark, stream_path(base_dir, "keyed_records"), work, "1 hour", pause_profile, PROFILE, end=True)


# ---------------------------------------------------------------- two streams


def _inputs(
    spark: SparkSession, left: str, right: str, work: str, max_files_per_trigger: int | None
) -> tuple[list[BoundedStream], list[DataFrame]]:
    """Both inputs with a watermark each; Spark waits for the slower one."""
    bounded = [
        BoundedStream(spark, path, KEYED_SCHEMA, f"{work}/control_{name}", max_files_per_trigger)
        for name, path in (("left", left), ("right", right))
    ]
    rows = [b.stream().where("k IS NOT NULL AND ts IS NOT NULL").withWatermark("ts", JOIN_DELAY) for b in bounded]
    return bounded, [BoundedStream.data_only(r) for r in rows]


def _plain_inputs(
    spark: SparkSession, left: str, right: str, max_files_per_trigger: int | None, delay: str = JOIN_DELAY
) -> list[DataFrame]:
    streams = [read_stream(spark, path, KEYED_SCHEMA, max_files_per_trigger) for path in (left, right)]
    return [s.where("k IS NOT NULL AND ts IS NOT NULL").withWatermark("ts", delay) for s in streams]


def _both(spark: SparkSession, base_dir: str, job: str) -> tuple[str, str, str]:
    """The two keyed streams' paths and a work folder."""
    return stream_path(base_dir, "keyed_records"), stream_path(base_dir, "paired_records"), run_dir(spark, job)


def window_join_stream_job(
    spark: SparkSession,
    left: str,
    right: str,
    work: str,
    max_files_per_trigger: int | None = None,
    delay: str = JOIN_DELAY,
) -> DataFrame:
    """5 ms window join of two live streams.

    Join state is evicted once the watermark, ``delay`` behind the slower
    input, passes a window.  A row behind it is left out of all pairs; any
    other row meets all of its window's rows, since both sides' state is
    evicted at once.
    """
    l, r = _plain_inputs(spark, left, right, max_files_per_trigger, delay)
    lw = l.select(F.window("ts", JOIN_WINDOW).alias("w"), "k", F.col("seq").alias("left_seq"), F.col("v").alias("left_v"))
    rw = r.select(F.window("ts", JOIN_WINDOW).alias("w"), "k", F.col("seq").alias("right_seq"), F.col("v").alias("right_v"))
    joined = lw.join(rw, ["w", "k"]).select(F.col("w.start").alias("window_start"), "k", "left_seq", "left_v", "right_seq", "right_v")
    run_available(file_sink(joined, f"{work}/out", f"{work}/checkpoint"))
    return spark.read.schema(joined.schema).parquet(f"{work}/out")


def window_join_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 5 ms window join between the two keyed streams, read as streams."""
    return window_join_stream_job(spark, *_both(spark, base_dir, "window_join_stream"))


def window_join_stream_late(spark: SparkSession, base_dir: str) -> DataFrame:
    """The same join with a 1 ms delay: windows close early, and late records
    count wholly or not at all."""
    return window_join_stream_job(spark, *_both(spark, base_dir, "window_join_stream_late"), delay=WINDOW_DELAY)


def interval_join_stream_job(
    spark: SparkSession, left: str, right: str, work: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Interval join (-1 ms to +2 ms) of two live streams.

    Each batch's rows are joined with each other and with those still waiting
    from earlier batches.  A row waits until the watermark, 10 s behind the
    slower input, has passed all partners that it could have.  The key is joined
    together with a short time bucket, so a hot key is spread over partitions.
    """

    def side(path: str, number: int) -> DataFrame:
        df = read_stream(spark, path, KEYED_SCHEMA, max_files_per_trigger).where("k IS NOT NULL AND ts IS NOT NULL")
        return df.select("k", "ts", F.lit(number).alias("side"), "seq", "v")

    def step(batch: DataFrame, batch_id: int) -> None:
        seen = dict(batch.groupBy("side").agg(F.max(F.unix_micros("ts"))).collect())
        last = read_last(spark, f"{work}/clocks", "tops array<long>", batch_id).first()
        tops = [max((t for t in (top, seen.get(n)) if t is not None), default=None) for n, top in enumerate(last.tops if last else [None, None])]
        write_batch(spark.createDataFrame([(tops,)], "tops array<long>"), f"{work}/clocks", batch_id)

        waiting = read_last(spark, f"{work}/waiting", INTERVAL_ROWS, batch_id)
        rows = batch.withColumn("new", F.lit(True)).unionByName(waiting.withColumn("new", F.lit(False)))
        cols = ("seq", "v", "new")
        pairs = joins.interval_join(rows.where("side = 0"), rows.where("side = 1"), *INTERVAL_MS, left_cols=cols, right_cols=cols)
        # Rows that both waited have met before.
        write_batch(pairs.where("left_new OR right_new").drop("left_new", "right_new"), f"{work}/out", batch_id)
        if None not in tops:
            watermark = F.timestamp_micros(F.lit(min(tops))) - F.expr(f"INTERVAL {JOIN_DELAY}")
            rows = rows.where(F.col("ts") + F.expr(f"INTERVAL {max(map(abs, INTERVAL_MS))} MILLISECONDS") >= watermark)
        write_batch(rows.drop("new"), f"{work}/waiting", batch_id)

    each_batch(side(left, 0).unionByName(side(right, 1)), step, work)
    return read_batches(spark, f"{work}/out", INTERVAL_PAIRS)


def interval_join_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """The interval join between the two keyed streams, read as streams."""
    return interval_join_stream_job(spark, *_both(spark, base_dir, "interval_join_stream"))


def window_cogroup_stream_job(
    spark: SparkSession, left: str, right: str, work: str, max_files_per_trigger: int | None = None, end: bool = False
) -> DataFrame:
    """Per key and 5 ms window with rows on either side: each side's row count
    and value sum, once both streams have passed the window.

    The sides are one stream of marked rows, so the group is a plain aggregate
    with partial sums and no joined rows are kept.
    """
    bounded, (l, r) = _inputs(spark, left, right, work, max_files_per_trigger)
    marked = l.withColumn("side", F.lit("left")).unionByName(r.withColumn("side", F.lit("right")))
    value = F.col("v").cast("bigint")
    found = (
        marked.groupBy(F.window("ts", JOIN_WINDOW).alias("w"), "k")
        .agg(
            *[F.count_if(F.col("side") == s).alias(f"{s}_n") for s in ("left", "right")],
            *[F.coalesce(F.sum(F.when(F.col("side") == s, value)), F.lit(0)).alias(f"{s}_v_sum") for s in ("left", "right")],
        )
        .select("k", F.col("w.start").alias("window_start"), "left_n", "right_n", "left_v_sum", "right_v_sum")
    )
    run_bounded(file_sink(found, f"{work}/out", f"{work}/checkpoint"), bounded, end, seq=-1, k="")
    return spark.read.schema(found.schema).parquet(f"{work}/out")


def window_cogroup_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """The co-group of the two keyed streams, read as streams."""
    return window_cogroup_stream_job(spark, *_both(spark, base_dir, "window_cogroup_stream"), end=True)


def window_right_join_stream_job(
    spark: SparkSession, left: str, right: str, work: str, max_files_per_trigger: int | None = None, end: bool = False
) -> DataFrame:
    """Right outer join of two live streams per key and 5 ms window.  A right
    row without a partner comes out when its window closes, padded with an
    empty key and a zero value."""
    bounded, (l, r) = _inputs(spark, left, right, work, max_files_per_trigger)
    window = F.window("ts", JOIN_WINDOW).alias("w")
    lw = l.select(window, "k", F.lit(True).alias("found"), F.col("seq").alias("left_seq"), F.col("v").alias("left_v"))
    rw = r.select(window, "k", F.col("seq").alias("right_seq"), F.col("v").alias("right_v"))
    joined = lw.join(rw, ["w", "k"], "right").select(
        F.col("w.start").alias("window_start"),
        "left_seq",
        F.when(F.col("found"), F.col("k")).otherwise("").alias("left_k"),
        F.when(F.col("found"), F.col("left_v")).otherwise(0).alias("left_v"),
        "right_seq",
        F.col("k").alias("right_k"),
        "right_v",
    )
    run_bounded(file_sink(joined, f"{work}/out", f"{work}/checkpoint"), bounded, end, seq=-1, k="")
    return spark.read.schema(joined.schema).parquet(f"{work}/out")


def window_right_join_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """The right outer join of the two keyed streams, read as streams."""
    return window_right_join_stream_job(spark, *_both(spark, base_dir, "window_right_join_stream"), end=True)
