"""Streaming jobs: the same computations on live input, with checkpoints.

Each job reads its table's files as a stream with a declared schema, writes
its output to a file sink, per-batch tables or a topic with a checkpoint under
the shared folder, runs until the available input is consumed, and returns the
output read back as a table.  A restart from the checkpoint neither loses nor
repeats output: the file sink commits each micro-batch through its log, and
per-batch tables are replaced when their batch is replayed (see
:mod:`eventide.streaming.batches`).

Jobs that wait for event time take ``end``: it closes every window and fires
every timer, as when a bounded stream ends.  It is off by default, since a job
that has ended cannot take more input; such a run raises an error.

The ``*_job`` functions take explicit source, output and checkpoint paths and
a ``max_files_per_trigger`` so they can be run, stopped and restarted on any
input; the ``(spark, base_dir)`` functions run them on a table folder.
"""

from __future__ import annotations

import datetime as dt
import json
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.text import strip_cr, utf8_decode, utf8_encode
from eventide.functions.timefmt import epoch_ms
from eventide.operators.alarms import silence_alarms
from eventide.operators.joins import timeout_pairs
from eventide.operators.scan import number_bucket, running_distinct_count, time_bucket
from eventide.operators.transforms import print_line
from eventide.operators.words import tokenize
from eventide.plans.ordered import KEYED_BUCKET_SECONDS, TIMER_BUCKET_MS
from eventide.plans.text import LINE_BUCKET, LOG_TOPIC, RELAY_TOPIC, log_messages
from eventide.plans.topics import APP_LOG_TOPIC, KEYED_OUT_TOPIC, LOG_BUCKET_SECONDS, keyed_messages, log_tokens
from eventide.session import make_dirs, path_exists, run_dir
from eventide.sources.tables import KEYED_SCHEMA, LINE_SCHEMA, TOPIC_SCHEMA, read_stream, stream_path
from eventide.sources.topic import RECORD_ID, read_topic_records, stream_topic_records, write_topic
from eventide.streaming.batches import (
    commit_batch,
    committed,
    new_records,
    next_batch,
    read_batches,
    read_keyed_table,
    read_last,
    running_totals,
    upsert_by_key,
    write_batch,
)
from eventide.streaming.runner import each_batch, file_sink, run_available

PAIR_TIMEOUT_MS = 10_000
PAIR_DELAY_MS = 10_000
#: How long a key may be silent.
QUIET = dt.timedelta(minutes=10)
RELAY_TARGET = "svc_app_log_relay"
#: When the registered tail of the application log starts to follow it.
TAIL_START = dt.datetime(2026, 3, 5, 12, tzinfo=dt.timezone.utc)


# ------------------------------------------------------------- running state


def running_sum_stream_job(
    spark: SparkSession, source: str, work: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Per-record running sums per key, the keys' totals kept per batch."""
    rows = read_stream(spark, source, KEYED_SCHEMA, max_files_per_trigger)
    rows = rows.where(F.col("k").isNotNull() & F.col("v").isNotNull()).select("seq", "k", "v", "arrival_ts")

    def add(batch: DataFrame, batch_id: int) -> None:
        order, bucket = ["arrival_ts", "seq"], time_bucket("arrival_ts", KEYED_BUCKET_SECONDS)
        running_totals(batch, batch_id, work, "k", order, bucket, F.col("v"), "total", ["seq", "k", "v", "total"])

    each_batch(rows, add, work)
    return read_batches(spark, f"{work}/out", "seq long, k string, v int, total long")


def running_sum_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Running sums over the keyed stream, read as a stream."""
    return running_sum_stream_job(spark, stream_path(base_dir, "keyed_records"), run_dir(spark, "running_sum_stream"))


def word_count_stream_job(
    spark: SparkSession, source: str, work: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Running word counts over a line stream, the words' counts kept per
    batch."""
    lines = read_stream(spark, source, LINE_SCHEMA, max_files_per_trigger)

    def count(batch: DataFrame, batch_id: int) -> None:
        tokens = tokenize(batch, "value", ["line_id"])
        order, bucket = ["line_id", "pos"], number_bucket("line_id", LINE_BUCKET)
        running_totals(tokens, batch_id, work, "word", order, bucket, F.lit(1), "count", ["line_id", "pos", "word", "count"])

    each_batch(lines, count, work)
    return read_batches(spark, f"{work}/out", "line_id long, pos int, word string, count long")


def word_count_line_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Running word counts over text lines arriving as a stream."""
    return word_count_stream_job(spark, stream_path(base_dir, "text_lines"), run_dir(spark, "word_count_line_stream"))


def _word_table(rows: DataFrame, tokens: Callable[[DataFrame], DataFrame], work: str) -> DataFrame:
    """Keep a table of word totals up to date with a stream."""
    spark, table = rows.sparkSession, f"{work}/table"

    def merge(batch: DataFrame, batch_id: int) -> None:
        counts = tokens(batch).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
        before = read_keyed_table(spark, table, below=batch_id)
        if before is not None:
            before = before.withColumnRenamed("n", "_before")
            counts = counts.join(before, "word", "left").select("word", (F.col("n") + F.coalesce("_before", F.lit(0))).alias("n"))
        upsert_by_key(spark, counts, table, "word", batch_id)

    each_batch(rows, merge, work)
    result = read_keyed_table(spark, table)
    return spark.createDataFrame([], "word string, n long") if result is None else result


def word_totals_stream_job(
    spark: SparkSession, source: str, work: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Word totals from a line stream, merged into a keyed output table after
    every micro-batch; a batch writes only the words that it changed."""
    lines = read_stream(spark, source, LINE_SCHEMA, max_files_per_trigger)
    return _word_table(lines, lambda batch: tokenize(batch, "value", []), work)


def word_totals_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Word totals maintained from text lines arriving as a stream."""
    return word_totals_stream_job(spark, stream_path(base_dir, "text_lines"), run_dir(spark, "word_totals_stream"))


def source_line_stream_job(
    spark: SparkSession, source: str, work: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Ingest a line stream into an append-only table, the CR of CRLF
    endings removed."""
    lines = read_stream(spark, source, LINE_SCHEMA, max_files_per_trigger)
    landed = lines.select("line_id", "path", "ts", strip_cr("value").alias("value"))
    run_available(file_sink(landed, f"{work}/out", f"{work}/checkpoint"))
    return spark.read.parquet(f"{work}/out")


def source_line_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Text lines ingested from a stream into an append-only table."""
    return source_line_stream_job(spark, stream_path(base_dir, "text_lines"), run_dir(spark, "source_line_stream"))


# ------------------------------------------------------------------ timers


TIMERS = "k string, fire_ms long"


def event_time_timer_stream_job(
    spark: SparkSession, source: str, work: str, max_files_per_trigger: int | None = None, end: bool = False
) -> DataFrame:
    """Event-time timers 10 ms after each record, fired once the watermark, 1
    ms behind the largest event time, reaches them, and counted per key.

    A timer set behind the watermark fires with its batch; one that has fired
    never fires again.  With ``end`` all remaining timers fire when the input
    ends, and the job cannot go on from ``work``.
    """
    if path_exists(spark, f"{work}/ended"):
        raise RuntimeError(f"the timers in {work} have fired for the end of input; start from a new work folder")
    rows = read_stream(spark, source, KEYED_SCHEMA, max_files_per_trigger)
    rows = rows.where(F.col("k").isNotNull() & F.col("ts").isNotNull()).select("k", epoch_ms("ts").alias("ts_ms"))

    def fire(timers: DataFrame, batch_id: int, watermark: int | None) -> None:
        """Fire timers up to the watermark (all without one)."""
        waiting = read_last(spark, f"{work}/pending", TIMERS, batch_id)
        # Only timers behind the last watermark can have fired before.
        last = read_last(spark, f"{work}/watermark", "ms long", batch_id).first()
        late = F.col("fire_ms") <= F.lit(last.ms) if last is not None else F.lit(False)
        again = timers.where(late)
        oldest = again.agg(F.min("fire_ms")).first()[0]
        if oldest is not None:
            fired = read_batches(spark, f"{work}/out", f"{TIMERS}, count long", batch_id).where(late & (F.col("fire_ms") >= oldest))
            again = again.join(fired, ["k", "fire_ms"], "left_anti")
        timers = timers.where(~late).unionByName(again).unionByName(waiting).distinct()
        due = timers.where(F.col("fire_ms") <= watermark) if watermark is not None else timers
        counted = running_distinct_count(due, ["k"], "fire_ms", number_bucket("fire_ms", TIMER_BUCKET_MS), "count")
        before = read_keyed_table(spark, f"{work}/counts", below=batch_id)
        if before is not None:
            counted = counted.join(before, "k", "left").withColumn("count", F.col("count") + F.coalesce("_fired", F.lit(0)))
        write_batch(counted.select("k", "fire_ms", "count"), f"{work}/out", batch_id)
        own = read_last(spark, f"{work}/out", f"{TIMERS}, count long", batch_id + 1)
        upsert_by_key(spark, own.groupBy("k").agg(F.max("count").alias("_fired")), f"{work}/counts", "k", batch_id)
        if watermark is not None:
            write_batch(timers.where(F.col("fire_ms") > watermark), f"{work}/pending", batch_id)
            write_batch(spark.range(1).select(F.lit(watermark).cast("long").alias("ms")), f"{work}/watermark", batch_id)

    def step(batch: DataFrame, batch_id: int) -> None:
        seen = batch.agg(F.max("ts_ms")).first()[0]
        last = read_last(spark, f"{work}/watermark", "ms long", batch_id).first()
        reached = max([t for t in (None if seen is None else seen - 1, last and last.ms) if t is not None], default=0)
        fire(batch.select("k", (F.col("ts_ms") + 10).alias("fire_ms")), batch_id, reached)

    each_batch(rows, step, work)
    if end:
        fire(spark.createDataFrame([], TIMERS), next_batch(spark, f"{work}/watermark"), None)
        make_dirs(spark, f"{work}/ended")
    return read_batches(spark, f"{work}/out", f"{TIMERS}, count long")


def event_time_timer_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Timer firings over the keyed stream, read as a stream."""
    return event_time_timer_stream_job(
        spark, stream_path(base_dir, "keyed_records"), run_dir(spark, "event_time_timer_stream"), end=True
    )


ALARMS = "k string, last_ts timestamp, last_seq long"


def silence_alarm_job(
    spark: SparkSession,
    source: str,
    work: str,
    max_files_per_trigger: int | None = None,
    end: bool = False,
    quiet: dt.timedelta = QUIET,
) -> DataFrame:
    """Report each key that brings no newer record for ``quiet`` of event time.

    Kept between batches are the clock and the last record of each key.  A batch
    sets off the alarms of silent keys too.  With ``end`` all waiting alarms go off
    when the input ends, and the job cannot go on from ``work``.
    """
    if path_exists(spark, f"{work}/ended"):
        raise RuntimeError(f"the alarms in {work} have gone off for the end of input; start from a new work folder")
    rows = read_stream(spark, source, KEYED_SCHEMA, max_files_per_trigger)
    rows = rows.where(F.col("k").isNotNull() & F.col("ts").isNotNull()).select("k", "ts", "seq", "arrival_ts")

    def step(batch: DataFrame, batch_id: int) -> None:
        last = read_last(spark, f"{work}/clock", "us long", batch_id).first()
        before = read_keyed_table(spark, f"{work}/latest", below=batch_id)
        seen = batch.agg(F.max(F.unix_micros("ts"))).first()[0]
        us = max((t for t in (last and last.us, seen) if t is not None), default=0)
        write_batch(spark.createDataFrame([(us,)], "us long"), f"{work}/clock", batch_id)
        clock, now = F.timestamp_micros(F.lit(last.us if last else 0)), F.timestamp_micros(F.lit(us))
        found, latest, past = silence_alarms(batch, quiet, before, clock)
        upsert_by_key(spark, latest, f"{work}/latest", "k", batch_id)
        due = latest = spark.read.schema(ALARMS).parquet(f"{work}/latest/v={batch_id}")
        if before is not None:
            # Keys without a newer record whose alarm was still waiting.
            others = before.join(latest, "k", "left_anti").withColumn("now", clock).where(~past)
            due = due.unionByName(others.drop("now"))
        due = due.withColumn("now", now).where(past).drop("now")
        write_batch(found.unionByName(due), f"{work}/out", batch_id)

    each_batch(rows, step, work)
    if end:
        last_id = next_batch(spark, f"{work}/clock")
        latest = read_keyed_table(spark, f"{work}/latest")
        if latest is not None:
            now = F.timestamp_micros(F.lit(read_last(spark, f"{work}/clock", "us long", last_id).first().us))
            write_batch(latest.where(F.col("last_ts") + F.lit(quiet) >= now), f"{work}/out", last_id)
        make_dirs(spark, f"{work}/ended")
    return read_batches(spark, f"{work}/out", ALARMS)


def silence_alarm(spark: SparkSession, base_dir: str) -> DataFrame:
    """Keys of the keyed stream that fall silent for ten minutes."""
    return silence_alarm_job(spark, stream_path(base_dir, "keyed_records"), run_dir(spark, "silence_alarm"), end=True)


# ------------------------------------------------------------------- joins


PAIR_ROWS = "k string, ts timestamp, side int, seq long, v int"
CLOCKS = "tops array<long>, met array<long>, watermark long"
PAIRS = "k string, left_seq long, left_v int, right_seq long, right_v int, status string"


def timeout_pair_join_stream_job(
    spark: SparkSession,
    left: str,
    right: str,
    work: str,
    max_files_per_trigger: int | None = None,
    end: bool = False,
    how: str = "full",
    idle_ms: int | None = None,
) -> DataFrame:
    """One-to-one 10 s timeout pairing of two live streams.

    Each input has its own watermark, 10 s behind its largest event time.  Rows
    wait until both watermarks have passed them and are then paired in
    event-time order; a key's last row stays open until its timeout is over.
    An input that brings nothing while the other moves on by ``idle_ms`` of
    event time no longer holds back the watermark, until it speaks again.
    A later row is paired with its batch.  With ``end`` all waiting rows come
    out, and the job cannot go on from ``work``.  ``how`` is as in
    :func:`eventide.operators.joins.timeout_pairs`.
    """
    if path_exists(spark, f"{work}/ended"):
        raise RuntimeError(f"the pairing in {work} has seen the end of input; start from a new work folder")

    def side(path: str, number: int) -> DataFrame:
        df = read_stream(spark, path, KEYED_SCHEMA, max_files_per_trigger)
        df = df.where(F.col("k").isNotNull() & F.col("ts").isNotNull())
        return df.select("k", "ts", F.lit(number).alias("side"), "seq", "v")

    def pair(rows: DataFrame, batch_id: int, watermark: int | None) -> None:
        rows = rows.unionByName(read_last(spark, f"{work}/waiting", PAIR_ROWS, batch_id)).persist()
        t = F.unix_millis("ts")
        ready = rows if watermark is None else rows.where(t <= watermark)
        pairs = timeout_pairs(ready.where("side = 0"), ready.where("side = 1"), PAIR_TIMEOUT_MS / 1000)
        if watermark is not None:
            # A key's last row may still match while its timeout runs.
            last = ready.groupBy("k").agg(F.max(F.struct("ts", "side", "seq", "v")).alias("r")).select("k", "r.*")
            last = last.where(t + PAIR_TIMEOUT_MS > watermark)
            number = F.when(F.col("left_seq").isNotNull(), 0).otherwise(1)
            open_end = pairs.where("status = 'expired'").select("k", number.alias("side"), F.coalesce("left_seq", "right_seq").alias("seq"))
            still = last.join(open_end, ["k", "side", "seq"], "left_semi").select("k", "ts", "side", "seq", "v")
            write_batch(rows.where(t > watermark).unionByName(still), f"{work}/waiting", batch_id)
            held = still.select("k", F.col("side").alias("_side"), F.col("seq").alias("_seq"), F.lit("expired").alias("status"))
            named = pairs.withColumn("_side", number).withColumn("_seq", F.coalesce("left_seq", "right_seq"))
            pairs = named.join(held, ["k", "_side", "_seq", "status"], "left_anti").select(*pairs.columns)
        write_batch(pairs, f"{work}/out", batch_id)
        rows.unpersist()

    def step(batch: DataFrame, batch_id: int) -> None:
        seen = dict(batch.groupBy("side").agg(F.max(F.unix_millis("ts"))).collect())
        clocks = read_last(spark, f"{work}/clocks", CLOCKS, batch_id).first()
        tops, met = (list(clocks.tops), list(clocks.met)) if clocks else ([None, None], [None, None])
        for number, top in seen.items():
            tops[number] = max(top, tops[number] or top)
        newest = max((t for t in tops if t is not None), default=0)
        # Where the newest record stood when each input last brought one.
        met = [newest if n in seen or m is None else m for n, m in enumerate(met)]
        active = [t for t, m in zip(tops, met, strict=True) if idle_ms is None or newest - m < idle_ms]
        reached = 0 if None in active else min(active) - PAIR_DELAY_MS
        reached = max(reached, clocks.watermark if clocks else 0)
        write_batch(spark.createDataFrame([(tops, met, reached)], CLOCKS), f"{work}/clocks", batch_id)
        pair(batch, batch_id, reached)

    each_batch(side(left, 0).unionByName(side(right, 1)), step, work)
    if end:
        pair(spark.createDataFrame([], PAIR_ROWS), next_batch(spark, f"{work}/clocks"), None)
        make_dirs(spark, f"{work}/ended")
    found = read_batches(spark, f"{work}/out", PAIRS)
    wanted = {"full": "true", "left": "left_seq IS NOT NULL", "right": "right_seq IS NOT NULL", "inner": "status = 'matched'"}
    return found.where(wanted[how])


def timeout_pair_join_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """The timeout pairing on the two keyed streams, read as streams."""
    return timeout_pair_join_stream_job(
        spark,
        stream_path(base_dir, "keyed_records"),
        stream_path(base_dir, "paired_records"),
        run_dir(spark, "timeout_pair_join_stream"),
        end=True,
    )


# ------------------------------------------------------------------ topics


def _app_log_records(
    spark: SparkSession, source: str, max_files_per_trigger: int | None, kafka_options: dict[str, str] | None
) -> DataFrame:
    df = stream_topic_records(spark, source, [APP_LOG_TOPIC], kafka_options, max_files_per_trigger)
    return df.where(F.col("value").isNotNull())


def _once(batch: DataFrame, batch_id: int, work: str, kafka_options: dict[str, str] | None) -> DataFrame:
    """Landed records may hold replays; a Kafka source gives every offset
    once."""
    return batch if kafka_options else new_records(batch, batch_id, f"{work}/seen", RECORD_ID)


def log_word_count_job(
    spark: SparkSession,
    source: str,
    work: str,
    max_files_per_trigger: int | None = None,
    kafka_options: dict[str, str] | None = None,
) -> DataFrame:
    """Running word counts over the application log topic read as a stream,
    the words' counts kept per batch.  Replayed records do not count again."""
    columns = ["partition", "offset", "pos", "word", "count"]

    def count(batch: DataFrame, batch_id: int) -> None:
        records = _once(batch, batch_id, work, kafka_options)
        tokens = log_tokens(records, ["timestamp", "partition", "offset"])
        order, bucket = ["timestamp", "partition", "offset", "pos"], time_bucket("timestamp", LOG_BUCKET_SECONDS)
        running_totals(tokens, batch_id, work, "word", order, bucket, F.lit(1), "count", columns)

    each_batch(_app_log_records(spark, source, max_files_per_trigger, kafka_options), count, work)
    return read_batches(spark, f"{work}/out", "partition int, offset long, pos int, word string, count long")


def log_word_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Running word counts over the application log topic."""
    return log_word_count_job(spark, stream_path(base_dir, "topic_records"), run_dir(spark, "log_word_count"))


def topic_relay_job(
    spark: SparkSession,
    source: str,
    work: str,
    max_files_per_trigger: int | None = None,
    kafka_options: dict[str, str] | None = None,
) -> DataFrame:
    """Copy the application log topic to the relay topic, each message keyed
    by its own text, and print every message as a text line.  Both outputs
    come from one read of each micro-batch; the relay log of source ids is
    written per batch id, so a replayed batch overwrites itself."""
    text = utf8_decode("value")
    schema = "src_partition int, src_offset long, topic string, key binary, value binary"

    def deliver(batch: DataFrame, batch_id: int) -> None:
        relayed = (
            _once(batch, batch_id, work, kafka_options)
            .select(
                F.col("partition").alias("src_partition"),
                F.col("offset").alias("src_offset"),
                F.lit(RELAY_TARGET).alias("topic"),
                utf8_encode(text).alias("key"),
                utf8_encode(text).alias("value"),
            )
            .persist()
        )
        write_topic(relayed, path=None if kafka_options else f"{work}/topics", kafka_options=kafka_options)
        relayed.select(print_line("relay", [utf8_decode("value")]).alias("line")).write.mode("overwrite").text(
            f"{work}/printed/batch={batch_id}"
        )
        write_batch(relayed, f"{work}/relayed", batch_id)
        relayed.unpersist()

    each_batch(_app_log_records(spark, source, max_files_per_trigger, kafka_options), deliver, work)
    return read_batches(spark, f"{work}/relayed", schema)


def topic_relay(spark: SparkSession, base_dir: str) -> DataFrame:
    """Relay the application log topic, read as a stream."""
    return topic_relay_job(spark, stream_path(base_dir, "topic_records"), run_dir(spark, "topic_relay"))


def topic_current_values_job(
    spark: SparkSession,
    source: str,
    work: str,
    max_files_per_trigger: int | None = None,
    kafka_options: dict[str, str] | None = None,
    topics: Sequence[str] | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Keep the newest message of every key, and apart from them the messages
    without a key.

    A message is newer by its offset within the topic partition, however late it
    comes.  One without a value deletes its key; the deletion stays in the table,
    so an older message doesn't bring the key back.  A batch becomes visible in
    both tables at once.  Returns the current values and the messages without key.
    """
    rows = stream_topic_records(spark, source, topics, kafka_options, max_files_per_trigger)
    columns, place = ["offset", "value", "timestamp"], ["topic", "partition", "key"]

    def keep(batch: DataFrame, batch_id: int) -> None:
        nameless = batch.where("key IS NULL")
        if not kafka_options:
            nameless = new_records(nameless, batch_id, f"{work}/seen", RECORD_ID)
        write_batch(nameless, f"{work}/without_key", batch_id)
        newest = batch.where("key IS NOT NULL").select(F.struct(*place).alias("id"), *columns)
        before = read_keyed_table(spark, f"{work}/current", below=batch_id)
        if before is not None:
            newest = newest.unionByName(before.join(newest.select("id").distinct(), "id", "left_semi"))
        newest = newest.groupBy("id").agg(F.max_by(F.struct(*columns), "offset").alias("row")).select("id", "row.*")
        upsert_by_key(spark, newest, f"{work}/current", "id", batch_id)
        commit_batch(spark, work, batch_id)

    each_batch(rows, keep, work)
    return read_current_values(spark, work)


def read_current_values(spark: SparkSession, work: str) -> tuple[DataFrame, DataFrame]:
    """Both tables of :func:`topic_current_values_job` as of the last batch
    that is complete in both."""
    upto = committed(spark, work)
    schema = "topic string, partition int, key binary, offset long, value binary, timestamp timestamp"
    table = read_keyed_table(spark, f"{work}/current", below=upto)
    current = spark.createDataFrame([], schema) if table is None else table.where("value IS NOT NULL").select("id.*", "offset", "value", "timestamp")
    whole = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in TOPIC_SCHEMA.fields)
    return current, read_batches(spark, f"{work}/without_key", whole, below=upto)


def topic_current_values(spark: SparkSession, base_dir: str) -> DataFrame:
    """The newest message of every key in all topics, read as a stream."""
    work = run_dir(spark, "topic_current_values")
    return topic_current_values_job(spark, stream_path(base_dir, "topic_records"), work)[0]


def publish_relay_count_job(
    spark: SparkSession, source: str, work: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """The log chain over landed topics: publish lines as log messages, relay
    them to a second topic keyed by their own text, and keep word totals of
    what arrives there.

    Each stage is a stream with its own checkpoint that reads only what the
    stage before it has committed, so every line counts once across restarts.
    """
    lines = read_stream(spark, source, LINE_SCHEMA, max_files_per_trigger)
    published = log_messages(lines, LOG_TOPIC).select("topic", "key", "value")
    run_available(file_sink(published, f"{work}/published", f"{work}/publish_checkpoint"))

    arrived = read_stream(spark, f"{work}/published", published.schema, max_files_per_trigger)
    relayed = arrived.select(F.lit(f"{LOG_TOPIC}_relay").alias("topic"), F.col("value").alias("key"), "value")
    run_available(file_sink(relayed, f"{work}/relayed", f"{work}/relay_checkpoint"))

    messages = read_stream(spark, f"{work}/relayed", relayed.schema, max_files_per_trigger)
    return _word_table(messages, lambda batch: log_tokens(batch, []), f"{work}/count")


def publish_relay_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Word totals of the text lines after the whole log chain."""
    return publish_relay_count_job(spark, stream_path(base_dir, "text_lines"), run_dir(spark, "publish_relay_count"))


def topic_tail_job(
    spark: SparkSession,
    source: str,
    work: str,
    start: str | dict[int, int] = "latest",
    at: dt.datetime | None = None,
    max_files_per_trigger: int | None = None,
    kafka_options: dict[str, str] | None = None,
) -> DataFrame:
    """Follow the application log from a chosen position: ``earliest``,
    ``latest`` or the first offset wanted of each partition.

    ``latest`` is just after the highest offset of each partition; for landed
    records ``at`` may name an earlier moment, whose latest position counts.
    Partitions without a position are read from their beginning.  Positions are
    fixed by the first run; a later one goes on from the checkpoint.
    """
    if kafka_options:
        given = json.dumps({APP_LOG_TOPIC: {str(p): o for p, o in start.items()}}) if isinstance(start, dict) else start
        kafka_options = {"startingOffsets": given} | kafka_options
    elif not path_exists(spark, f"{work}/start/_SUCCESS"):
        if start == "latest":
            backlog = read_topic_records(spark, source, [APP_LOG_TOPIC])
            backlog = backlog if at is None else backlog.where(F.col("timestamp") < F.lit(at))
            positions = backlog.groupBy("partition").agg((F.max("offset") + 1).alias("first"))
        else:
            positions = spark.createDataFrame([] if start == "earliest" else list(start.items()), "partition int, first long")
        positions.write.mode("overwrite").parquet(f"{work}/start")

    def follow(batch: DataFrame, batch_id: int) -> None:
        if not kafka_options:
            positions = spark.read.schema("partition int, first long").parquet(f"{work}/start")
            batch = batch.join(positions, "partition", "left").where("first IS NULL OR offset >= first").select(batch.columns)
        fresh = _once(batch, batch_id, work, kafka_options)
        write_batch(fresh.select("partition", "offset", utf8_decode("value").alias("value")), f"{work}/out", batch_id)

    each_batch(_app_log_records(spark, source, max_files_per_trigger, kafka_options), follow, work)
    return read_batches(spark, f"{work}/out", "partition int, offset long, value string")


def topic_tail(spark: SparkSession, base_dir: str) -> DataFrame:
    """The application log from its latest position at ``TAIL_START`` on."""
    return topic_tail_job(spark, stream_path(base_dir, "topic_records"), run_dir(spark, "topic_tail"), at=TAIL_START)


def sink_topic_job(
    spark: SparkSession,
    source: str,
    work: str,
    max_files_per_trigger: int | None = None,
    kafka_options: dict[str, str] | None = None,
) -> DataFrame:
    """Write text lines to a fixed topic, each line as both message key and
    value, with a checkpoint (at least once across restarts)."""
    lines = read_stream(spark, source, LINE_SCHEMA, max_files_per_trigger)
    messages = lines.select(
        "line_id", F.lit(RELAY_TOPIC).alias("topic"), utf8_encode("value").alias("key"), utf8_encode("value").alias("value")
    )
    if kafka_options:
        writer = messages.select("topic", "key", "value").writeStream.format("kafka").options(**kafka_options)
        run_available(writer.option("checkpointLocation", f"{work}/checkpoint"))
        return lines.sparkSession.read.schema(LINE_SCHEMA).parquet(source).select(
            "line_id", F.lit(RELAY_TOPIC).alias("topic"), utf8_encode("value").alias("key"), utf8_encode("value").alias("value")
        )
    run_available(file_sink(messages, f"{work}/topic", f"{work}/checkpoint"))
    return spark.read.parquet(f"{work}/topic")


def sink_topic(spark: SparkSession, base_dir: str) -> DataFrame:
    """Text lines written to a fixed topic from a stream."""
    return sink_topic_job(spark, stream_path(base_dir, "text_lines"), run_dir(spark, "sink_topic"))


def sink_topic_keyed_job(
    spark: SparkSession,
    source: str,
    work: str,
    max_files_per_trigger: int | None = None,
    kafka_options: dict[str, str] | None = None,
) -> DataFrame:
    """Write keyed records to a topic, keyed by arrival time in ISO local
    form, with a checkpoint."""
    rows = read_stream(spark, source, KEYED_SCHEMA, max_files_per_trigger)
    messages = keyed_messages(rows, KEYED_OUT_TOPIC)
    if kafka_options:
        writer = messages.select("topic", "key", "value").writeStream.format("kafka").options(**kafka_options)
        run_available(writer.option("checkpointLocation", f"{work}/checkpoint"))
        return keyed_messages(spark.read.schema(KEYED_SCHEMA).parquet(source), KEYED_OUT_TOPIC)
    run_available(file_sink(messages, f"{work}/topic", f"{work}/checkpoint"))
    return spark.read.parquet(f"{work}/topic")


def sink_topic_keyed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Keyed records written to a topic from a stream."""
    return sink_topic_keyed_job(spark, stream_path(base_dir, "keyed_records"), run_dir(spark, "sink_topic_keyed"))
