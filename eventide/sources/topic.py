"""Message-topic records: reading, decoding and publishing.

Records use the column layout of Spark's Kafka source (``key``, ``value``,
``topic``, ``partition``, ``offset``, ``timestamp``, ``timestampType``).  A
topic is reached either through Spark's Kafka connector (pass
``kafka_options`` such as ``{"kafka.bootstrap.servers": ...}``; the connector
jar must be on the classpath) or as a folder of Parquet files in that layout,
which is what a landed topic scan looks like and what the tests use.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.text import utf8_decode
from eventide.sources.tables import TOPIC_SCHEMA

RECORD_ID = ("topic", "partition", "offset")

# Records per micro-batch when streaming from Kafka, so a backlog is read in
# bounded batches (file sources default to 1000 files per batch).
DEFAULT_OFFSETS_PER_TRIGGER = 5_000_000


def stream_options(
    topics: Sequence[str] | None, kafka_options: dict[str, str], max_per_trigger: int | None = None
) -> dict[str, str]:
    """Options of a topic stream; the caller's own take precedence."""
    return {
        "startingOffsets": "earliest",
        "subscribe": ",".join(topics or []),
        "maxOffsetsPerTrigger": str(max_per_trigger or DEFAULT_OFFSETS_PER_TRIGGER),
    } | kafka_options


def read_topic_records(
    spark: SparkSession,
    path: str | None = None,
    topics: Sequence[str] | None = None,
    kafka_options: dict[str, str] | None = None,
) -> DataFrame:
    """Batch scan of all partitions of ``topics``, from the earliest offset
    unless ``kafka_options`` say otherwise."""
    if kafka_options:
        start = {"startingOffsets": "earliest", "endingOffsets": "latest"}
        reader = spark.read.format("kafka").options(**(start | kafka_options))
        df = reader.option("subscribe", ",".join(topics or [])).load()
        return df.select(*TOPIC_SCHEMA.fieldNames())
    if path is None:
        raise ValueError("give a path of landed topic records or kafka_options")
    df = spark.read.schema(TOPIC_SCHEMA).parquet(path)
    if topics:
        df = df.where(F.col("topic").isin(list(topics)))
    return df


def stream_topic_records(
    spark: SparkSession,
    path: str | None = None,
    topics: Sequence[str] | None = None,
    kafka_options: dict[str, str] | None = None,
    max_per_trigger: int | None = None,
) -> DataFrame:
    """Stream topic records, from the start unless ``kafka_options`` set
    ``startingOffsets``; offsets are kept in the query's
    checkpoint, so a restart resumes after the last committed batch."""
    if kafka_options:
        reader = spark.readStream.format("kafka").options(**stream_options(topics, kafka_options, max_per_trigger))
        return reader.load().select(*TOPIC_SCHEMA.fieldNames())
    if path is None:
        raise ValueError("give a path of landed topic records or kafka_options")
    reader = spark.readStream.schema(TOPIC_SCHEMA)
    if max_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_per_trigger))
    df = reader.parquet(path)
    if topics:
        df = df.where(F.col("topic").isin(list(topics)))
    return df


def distinct_records(df: DataFrame) -> DataFrame:
    """One row per record id ``(topic, partition, offset)``; replayed copies
    are identical, so any one is kept."""
    return df.dropDuplicates(list(RECORD_ID))


def decode_records(df: DataFrame) -> DataFrame:
    """Key and value decoded as UTF-8 text (invalid bytes become U+FFFD);
    other columns unchanged."""
    return df.select(
        "topic",
        "partition",
        "offset",
        utf8_decode("key").alias("key"),
        utf8_decode("value").alias("value"),
        "timestamp",
        "timestampType",
    )


def write_topic(
    df: DataFrame,
    path: str | None = None,
    kafka_options: dict[str, str] | None = None,
) -> None:
    """Publish rows of ``topic``, ``key`` and ``value`` (binary).

    Through Kafka every write waits for all in-sync replicas
    (``kafka.acks=all``).  Without Kafka the messages are appended to
    ``path`` as Parquet partitioned by topic."""
    messages = df.select("topic", "key", "value")
    if kafka_options:
        (
            messages.write.format("kafka")
            .options(**kafka_options)
            .option("kafka.acks", "all")
            .save()
        )
        return
    if path is None:
        raise ValueError("give a path for landed topic records or kafka_options")
    messages.write.mode("append").partitionBy("topic").parquet(path)


def offsets_read(df: DataFrame) -> DataFrame:
    """Highest offset and number of distinct records per topic partition."""
    return df.groupBy("topic", "partition").agg(
        F.max("offset").alias("max_offset"),
        F.count_distinct("offset").alias("n_records"),
    )
