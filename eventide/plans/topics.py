"""Jobs over message-topic records: decoding, log word counts, offset
reports and publishing keyed records.

Records are identified by ``(topic, partition, offset)``; a replayed scan can
hold a record twice, so batch jobs keep one copy per id.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.text import WHITESPACE, java_split, java_trim, strip_prefix, utf8_decode, utf8_encode
from eventide.functions.timefmt import iso_local_time
from eventide.operators.scan import time_bucket
from eventide.operators.transforms import with_route, write_routes
from eventide.operators.words import running_word_count, tokenize, word_totals
from eventide.session import list_dirs, run_dir
from eventide.sources.tables import read_table, table_path
from eventide.sources.topic import (
    RECORD_ID,
    decode_records,
    distinct_records,
    offsets_read,
    read_topic_records,
    write_topic,
)

APP_LOG_TOPIC = "svc_app_log"
KEYED_OUT_TOPIC = "keyed_out"
LOG_ORDER = ("timestamp", "partition", "offset")
# Order buckets of message time for running log word counts: a word in every
# message of a busy topic still gets a bounded window partition per second.
LOG_BUCKET_SECONDS = 1


def records(spark: SparkSession, base_dir: str) -> DataFrame:
    return distinct_records(read_table(spark, base_dir, "topic_records"))


def log_body(value) -> F.Column:
    """Message text without the time prefix: decoded, trimmed of characters
    up to U+0020, then the first 22 code points removed (no second trim)."""
    return strip_prefix(java_trim(utf8_decode(value)))


def log_tokens(df: DataFrame, keep: list[str]) -> DataFrame:
    """Word tokens of log message bodies; empty bodies are dropped and bodies
    are split at single whitespace characters, trailing empty tokens
    dropped."""
    body = df.select(*keep, log_body("value").alias("body")).where(F.col("body") != "")
    return tokenize(body, "body", keep, tokens=java_split("body", WHITESPACE))


def source_topic_values(spark: SparkSession, base_dir: str) -> DataFrame:
    """One topic's message values decoded as text, one per record."""
    df = records(spark, base_dir).where((F.col("topic") == APP_LOG_TOPIC) & F.col("value").isNotNull())
    return df.select("partition", "offset", utf8_decode("value").alias("value"))


def ingest_topic_records(spark: SparkSession, source: str, out_dir: str) -> DataFrame:
    """Scan all topic partitions from the earliest offset not yet ingested
    into ``out_dir`` and return every ingested record.

    Each run appends its decoded records under ``records/run=<id>`` and then
    writes the highest offset it read per partition under
    ``offsets/run=<id>``; that second write commits the run.  The next run
    resumes after the committed offsets, and only committed runs are read
    back, so a run that stopped between the two writes is neither counted
    nor skipped."""
    committed = sorted(d for d in list_dirs(spark, f"{out_dir}/offsets") if d.startswith("run="))
    scanned = read_topic_records(spark, source)
    if committed:
        # One row per topic partition: the join keeps records after the
        # highest committed offset.
        done = (
            spark.read.parquet(*[f"{out_dir}/offsets/{r}" for r in committed])
            .groupBy("topic", "partition")
            .agg(F.max("max_offset").alias("_done"))
        )
        scanned = scanned.join(done, on=["topic", "partition"], how="left").where(
            F.col("_done").isNull() | (F.col("offset") > F.col("_done"))
        ).drop("_done")
    run = f"run={len(committed):09d}-{uuid.uuid4().hex[:8]}"
    decode_records(distinct_records(scanned)).write.mode("overwrite").parquet(f"{out_dir}/records/{run}")
    fresh = spark.read.parquet(f"{out_dir}/records/{run}")
    offsets_read(fresh).write.mode("overwrite").parquet(f"{out_dir}/offsets/{run}")
    runs = [*committed, run]
    return spark.read.parquet(*[f"{out_dir}/records/{r}" for r in runs])


def source_topic_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """All topics scanned in parallel into a decoded record table, with the
    highest offset per partition kept for resuming."""
    out = run_dir(spark, "source_topic_records")
    return ingest_topic_records(spark, table_path(base_dir, "topic_records"), out).select(
        "topic", "partition", "offset", "key", "value", "timestamp", "timestampType"
    )


def text_strip_prefix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Log message bodies with the fixed-width time prefix removed."""
    df = records(spark, base_dir).where(F.col("value").isNotNull())
    return df.select("topic", "partition", "offset", log_body("value").alias("body"))


#: A log message: a bracketed time, a space and text.
LOG_FORMAT = r"^\[[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\] "
LOG_COLUMNS = "topic string, partition int, offset long, log_ts timestamp, text string, key binary, value binary, route string"


def parse_log(df: DataFrame, out_dir: str) -> DataFrame:
    """Write records that follow the log format as times and texts under
    ``out_dir/route=parsed`` and all others, their bytes unchanged, under
    ``out_dir/route=quarantine``, in one pass; return the first.

    The time is read as UTC and must exist; the decoded message is trimmed
    before it is parsed.
    """
    message = F.col("message")
    parts = [F.substring(message, at, n).cast("int") for at, n in ((2, 4), (7, 2), (10, 2), (13, 2), (16, 2), (19, 2))]
    time = F.when(message.rlike(LOG_FORMAT), F.try_make_timestamp(*parts, F.lit("UTC")))
    parsed = F.col("log_ts").isNotNull()
    routed = with_route(
        df.withColumn("message", java_trim(utf8_decode("value"))).withColumn("log_ts", time), ~parsed, "quarantine", "parsed"
    )
    write_routes(
        routed.select(
            *RECORD_ID,
            "log_ts",
            F.when(parsed, strip_prefix(message)).alias("text"),
            *[F.when(~parsed, F.col(c)).alias(c) for c in ("key", "value")],
            "route",
        ),
        out_dir,
    )
    found = df.sparkSession.read.schema(LOG_COLUMNS).parquet(out_dir).where("route = 'parsed'")
    return found.select(*RECORD_ID, "log_ts", "text")


def log_parse(spark: SparkSession, base_dir: str) -> DataFrame:
    """Times and texts of the log messages of all topics."""
    return parse_log(records(spark, base_dir), run_dir(spark, "log_parse"))


def log_word_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Total word occurrences over the application log topic."""
    df = records(spark, base_dir).where((F.col("topic") == APP_LOG_TOPIC) & F.col("value").isNotNull())
    return word_totals(log_tokens(df, []))


def log_word_count_batch(spark: SparkSession, base_dir: str) -> DataFrame:
    """Running word counts over the application log topic in
    ``(timestamp, partition, offset)`` order, computed as one batch job."""
    df = records(spark, base_dir).where((F.col("topic") == APP_LOG_TOPIC) & F.col("value").isNotNull())
    tokens = log_tokens(df, list(LOG_ORDER))
    counted = running_word_count(
        tokens, [*LOG_ORDER, "pos"], time_bucket("timestamp", LOG_BUCKET_SECONDS)
    )
    return counted.select("partition", "offset", "pos", "word", "count")


def topic_offset_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Highest offset and distinct record count per topic partition."""
    return offsets_read(read_table(spark, base_dir, "topic_records"))


TOPIC_OFFSET_AUDIT_SQL = """
SELECT topic, partition, MAX("offset") AS max_offset, COUNT(DISTINCT "offset") AS n_records
FROM topic_records GROUP BY 1, 2
"""


def keyed_messages(df: DataFrame, topic: str) -> DataFrame:
    """Keyed records as messages: key is the arrival time in ISO local form,
    value is the record key."""
    return df.where(F.col("k").isNotNull()).select(
        "seq",
        F.lit(topic).alias("topic"),
        utf8_encode(iso_local_time("arrival_ts")).alias("key"),
        utf8_encode("k").alias("value"),
    )


SINK_TOPIC_KEYED_SQL = """
SELECT seq, 'keyed_out' AS topic,
       encode(strftime(arrival_ts AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S') ||
              CASE WHEN epoch_us(arrival_ts) % 1000000 = 0 THEN ''
                   ELSE '.' || rtrim(lpad(CAST(epoch_us(arrival_ts) % 1000000 AS VARCHAR), 6, '0'), '0') END) AS key,
       encode(k) AS value
FROM keyed_records WHERE k IS NOT NULL
"""


def publish_keyed(
    spark: SparkSession, base_dir: str, kafka_options: dict[str, str] | None = None
) -> DataFrame:
    """Batch form of the keyed publisher: write every message once."""
    messages = keyed_messages(read_table(spark, base_dir, "keyed_records"), KEYED_OUT_TOPIC)
    out = run_dir(spark, "publish_keyed")
    write_topic(messages, path=None if kafka_options else f"{out}/topics", kafka_options=kafka_options)
    return messages
