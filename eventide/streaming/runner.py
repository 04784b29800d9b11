"""Running streaming queries to the end of bounded input, and marking that end.

A stream over landed files is unbounded to Spark: ``availableNow`` processes
what is there and stops, but event-time operators only emit a window or fire
a timer once the watermark passes it, and the watermark only moves with data.
``BoundedStream`` adds a small control folder of the library's own to the
source.  When the data has been consumed, ``end_input`` writes one row whose
event time lies far in the future; the next run of the same query (same
checkpoint) moves the watermark past every open window and timer.  That row
never leaves the query itself: its own window never closes and its own timer
never fires.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from eventide.session import make_dirs, path_exists
from eventide.sources.tables import read_stream

# Event time of the end-of-input row: far beyond any data, and inside the
# range of pandas nanosecond timestamps.
END_OF_INPUT_TIME = dt.datetime(2200, 1, 1, tzinfo=dt.timezone.utc)


def run_available(writer: DataStreamWriter) -> StreamingQuery:
    """Start ``writer`` on everything available now, wait for it and raise
    the query's error if it failed."""
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    err = query.exception()
    if err is not None:
        raise err
    return query


def file_sink(df: DataFrame, out: str, checkpoint: str) -> DataStreamWriter:
    """Append a stream's rows to Parquet files, each micro-batch once."""
    return df.writeStream.format("parquet").option("path", out).option("checkpointLocation", checkpoint)


def each_batch(df: DataFrame, step: Callable[[DataFrame, int], None], work: str) -> None:
    """Run ``step`` on every available micro-batch."""
    run_available(df.writeStream.foreachBatch(step).option("checkpointLocation", f"{work}/checkpoint"))


@dataclass
class BoundedStream:
    """A file stream source plus a control folder that can mark its end."""

    spark: SparkSession
    source: str
    schema: T.StructType
    control: str
    max_files_per_trigger: int | None = None

    def __post_init__(self) -> None:
        if path_exists(self.spark, self._ended):
            raise RuntimeError(f"the input read with {self.control} has been marked as ended; start from a new work folder")
        make_dirs(self.spark, self.control)

    @property
    def _ended(self) -> str:
        return f"{self.control.rstrip('/')}_ended"

    def finished(self) -> None:
        """Record that the run after :meth:`end_input` is complete.  The
        checkpoint's watermark now lies past all real data, so a further run
        would drop new rows; it fails instead."""
        make_dirs(self.spark, self._ended)

    def stream(self) -> DataFrame:
        data = read_stream(self.spark, self.source, self.schema, self.max_files_per_trigger)
        control = self.spark.readStream.schema(self.schema).parquet(self.control)
        return data.unionByName(control)

    @staticmethod
    def data_only(df: DataFrame, ts: str = "ts") -> DataFrame:
        """Drop the end-of-input row after the watermark has seen it.  Apply
        after ``withWatermark``: a filter on the event-time column itself is
        not pushed below the watermark, so the row still moves it."""
        return df.where(F.col(ts) < F.lit(END_OF_INPUT_TIME))

    def end_input(self, **values: object) -> None:
        """Append the end-of-input row; ``values`` fill the schema's columns
        (a timestamp column left out gets the far-future time)."""
        row = {}
        for field in self.schema.fields:
            if field.name in values:
                row[field.name] = values[field.name]
            elif isinstance(field.dataType, T.TimestampType):
                row[field.name] = END_OF_INPUT_TIME
            else:
                row[field.name] = None
        self.spark.createDataFrame([row], self.schema).write.mode("append").parquet(self.control)


def run_bounded(writer: DataStreamWriter, inputs: list[BoundedStream], end: bool, **values: object) -> None:
    """Run ``writer`` on everything available; with ``end``, mark the end of
    all ``inputs`` then, so that every open window comes out.  ``values`` fill
    columns of the end-of-input row that a query's filters need."""
    run_available(writer)
    if end:
        for bounded in inputs:
            bounded.end_input(**values)
        run_available(writer)
        for bounded in inputs:
            bounded.finished()
