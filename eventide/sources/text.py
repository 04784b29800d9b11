"""Sources of text and literal values: landed text files, and small
bounded inputs given in code."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventide.functions.text import strip_cr


def read_text_files(spark: SparkSession, path: str) -> DataFrame:
    """Lines of the text files under ``path``: ``path`` of the file, ``ts``
    its modification time, and ``value``, the line with the CR of a CRLF
    ending removed.  Lines are split at LF, so CRLF files read the same as LF
    files; each file is read in parallel splits."""
    df = spark.read.option("lineSep", "\n").text(path)
    return df.select(
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_modification_time").alias("ts"),
        strip_cr("value").alias("value"),
    )


def stream_text_files(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Lines of text files as they land under ``path``, as a stream."""
    reader = spark.readStream.option("lineSep", "\n")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    df = reader.text(path)
    return df.select(F.col("_metadata.file_path").alias("path"), strip_cr("value").alias("value"))


def from_values(
    spark: SparkSession, values: Iterable[Sequence[object]], schema: T.StructType | str
) -> DataFrame:
    """A bounded input from literal rows, with ``pos``, each row's 0-based
    position, so the given order survives shuffles."""
    rows = [(i, *row) for i, row in enumerate(values)]
    st = schema if isinstance(schema, T.StructType) else T._parse_datatype_string(schema)
    full = T.StructType([T.StructField("pos", T.LongType(), False), *st.fields])
    return spark.createDataFrame(rows, full)


def sequence(spark: SparkSession, first: int, last: int) -> DataFrame:
    """The integers ``first`` to ``last``, both included, as ``id``,
    generated in parallel."""
    return spark.range(first, last + 1)
