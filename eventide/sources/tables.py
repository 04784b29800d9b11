"""Declared schemas of the input tables, and readers that use them.

Nothing is inferred from data: batch reads and stream reads take the same
declared schema, so a stream can be started on an empty folder and a batch read
fails fast when a file does not match.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# A keyed record: producer sequence number, key, measure, event time and the
# time the record was received.  Arrival order is (arrival_ts, seq).
KEYED_SCHEMA = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("k", T.StringType()),
        T.StructField("v", T.IntegerType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("arrival_ts", T.TimestampType()),
    ]
)

# A text line with its file and position.
LINE_SCHEMA = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("path", T.StringType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("value", T.StringType()),
    ]
)

# A message-topic record, in the column layout of Spark's Kafka source.
TOPIC_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)

# Argument rows for the SQL functions.
FN_INPUT_SCHEMA = T.StructType(
    [
        T.StructField("row_id", T.LongType()),
        T.StructField("s", T.StringType()),
        T.StructField("b", T.BinaryType()),
        T.StructField("tags", T.ArrayType(T.StringType())),
        T.StructField("probe", T.StringType()),
    ]
)

SCHEMAS = {
    "keyed_records": KEYED_SCHEMA,
    "paired_records": KEYED_SCHEMA,
    "text_lines": LINE_SCHEMA,
    "topic_records": TOPIC_SCHEMA,
    "fn_inputs": FN_INPUT_SCHEMA,
}

ARRIVAL = ("arrival_ts", "seq")


def table_path(base_dir: str, name: str) -> str:
    """Path of table ``name`` stored as ``<base_dir>/<name>.parquet``."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def stream_path(base_dir: str, name: str) -> str:
    """A glob for streaming ``name``: it matches a single file as well as a
    folder of files, which a file stream source needs."""
    return table_path(base_dir, name) + "*"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Batch read of a table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base_dir, name))


def read_stream(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream the parquet files under ``path`` (a folder or glob) with a
    declared schema, oldest file first."""
    reader = spark.readStream.schema(schema).option("latestFirst", "false")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)
