"""Row transforms, routing, unions and the two-input (connected) maps.

All of these are narrow: they run inside the scan's tasks with no shuffle,
except ``most_frequent``, which is one partial-aggregate pass over the key
column.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from functools import reduce

import pandas as pd

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def union_all(*frames: DataFrame) -> DataFrame:
    """Multiset union matched by column name; duplicates kept."""
    return reduce(lambda a, b: a.unionByName(b), frames)


def most_frequent(df: DataFrame, key: str = "k") -> object:
    """The most frequent non-null value of ``key``; ties go to the smallest
    (code-point order, which is Spark's binary string order).

    Returns one scalar, used as a job parameter so that later filters on it
    are pushed into the scan."""
    top = (
        df.where(F.col(key).isNotNull())
        .groupBy(key)
        .count()
        .orderBy(F.col("count").desc(), F.col(key).asc())
        .limit(1)
        .collect()
    )
    return top[0][key] if top else None


def with_route(df: DataFrame, is_side: Column, side: str = "side", main: str = "main") -> DataFrame:
    """Add ``route``: ``side`` where ``is_side`` holds, else ``main``.  Each
    row gets exactly one route."""
    return df.withColumn(
        "route", F.when(F.coalesce(is_side, F.lit(False)), F.lit(side)).otherwise(F.lit(main))
    )


def write_routes(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Write every route to its own folder ``path/route=<name>`` in one pass
    over the input."""
    df.write.mode("overwrite").partitionBy("route").format(fmt).save(path)


def labelled(prefix: str, *parts: Column) -> Column:
    """``prefix`` followed by the parts; a null part is written as ``null``."""
    return F.concat(F.lit(prefix), *[F.coalesce(p.cast("string"), F.lit("null")) for p in parts])


def print_line(label: str, fields: Sequence[Column]) -> Column:
    """``label> (f1,f2,...)``, the text form of a printed tuple; nulls are
    written as ``null``."""
    inner = F.concat_ws(",", *[F.coalesce(f.cast("string"), F.lit("null")) for f in fields])
    return F.concat(F.lit(f"{label}> ("), inner, F.lit(")"))


def code_points(c: Column | str) -> Column:
    """The characters of a string as an array of one-code-point strings
    (a character beyond the Basic Multilingual Plane is one element); null and
    empty strings give no characters."""
    col = F.col(c) if isinstance(c, str) else c
    return F.regexp_extract_all(col, F.lit("(?s)."), 0)


def map_rows_pandas(
    df: DataFrame,
    fn: Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]],
    schema: str,
) -> DataFrame:
    """Per-record stage written in pandas, for logic that Column expressions
    cannot state: ``fn`` gets each partition as Arrow batches and may emit any
    number of rows per record.  Runs inside the scan's tasks, no shuffle."""
    return df.mapInPandas(fn, schema)
