"""Queries against all rows of a vector table, in blocks.

Rows and queries are dealt into blocks by hash, and a task compares one block of
each, so memory is bounded and neither side passes through the driver.  Vectors
are compared as integers, exactly.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.llm.arrays import runs
from eventide.llm.tables import staged

#: Rows and queries compared at once, and the least number of tasks for them.
ROWS, QUERIES, TASKS = 32768, 4096, 64

#: Integers in double precision are exact up to here.
EXACT = 2.0**53


def usable_vectors(vectors: DataFrame, id_col: str, vector_col: str, *others: Column) -> DataFrame:
    """The rows with an id and a vector of finite components, each with a
    number of its own (``row``), written as a table."""
    finite = F.forall(vector_col, lambda x: x.isNotNull() & (F.abs(x) < F.lit(float("inf"))))
    return staged(
        vectors.filter(F.coalesce(finite, F.lit(False)) & F.col(id_col).isNotNull()).select(
            F.monotonically_increasing_id().alias("row"),
            F.col(id_col).cast("bigint").alias("vec_id"),
            F.col(vector_col).alias("embedding"),
            *others,
        ),
        "vector_blocks/rows",
    )


@dataclass
class Side:
    """The queries or the candidates of one comparison: the table's columns and
    the vectors' components times the scale, rounded down."""

    table: pa.Table
    values: np.ndarray

    def column(self, name: str) -> np.ndarray:
        return self.table.column(name).to_numpy()


def _side(table: pa.Table, size: int, scale: float) -> Side:
    lists = table.column("embedding").combine_chunks()
    lists = lists.combine_chunks() if isinstance(lists, pa.ChunkedArray) else lists
    flat = lists.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    top = np.finfo(np.float64).max / scale
    return Side(table, np.floor(np.clip(flat, -top, top) * scale).reshape(len(table), size))


def compare(
    rows: DataFrame, queries: DataFrame, scale: float, found: Callable[[Side, Side], list[np.ndarray]], schema: str
) -> DataFrame:
    """Call ``found(queries, candidates)`` for every block of ``queries`` with
    every block of ``rows``; it returns the columns of ``schema``.

    Vectors meet only those of their own length."""
    blocks = max(-(-rows.count() // ROWS), 1)
    asked = queries.count()
    parts = min(max(-(-asked // QUERIES), -(-TASKS // blocks)), max(asked, 1))
    deal = F.xxhash64("row")
    every_part = F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))
    every_block = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    candidates = rows.withColumn("part", every_part).withColumn("block", F.pmod(deal, F.lit(blocks))).withColumn("asks", F.lit(False))
    asking = queries.withColumn("part", F.pmod(deal, F.lit(parts))).withColumn("block", every_block).withColumn("asks", F.lit(True))
    met = candidates.unionByName(asking, allowMissingColumns=True)
    met = met.withColumn("meeting", F.col("part").cast("bigint") * blocks + F.col("block")).drop("part", "block")
    names = [column.split()[0] for column in schema.split(",")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in runs(batches, "meeting"):
            lengths = pc.list_value_length(table.column("embedding"))
            for size in pc.unique(lengths.filter(table.column("asks"))).to_pylist():
                same = table.filter(pc.equal(lengths, size))
                asks = same.column("asks")
                if not size or pc.all(asks).as_py():
                    continue
                columns = found(_side(same.filter(asks), size, scale), _side(same.filter(pc.invert(asks)), size, scale))
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=names)

    tasks = min(blocks * parts, 20_000)
    return met.repartition(tasks, "meeting").sortWithinPartitions("meeting").mapInArrow(run, schema)


def large_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Inner products of integers too large for double precision, cut to the
    range of 64 bits."""
    whole = np.frompyfunc(int, 1, 1)
    return np.clip(whole(a) @ whole(b).T, -(1 << 63), (1 << 63) - 1).astype(np.int64)


def best(scores: np.ndarray, ids: np.ndarray, count: int) -> np.ndarray:
    """Places of the ``count`` highest scores, equal ones by smaller id."""
    places = np.arange(len(scores))
    if len(scores) > count:
        places = np.flatnonzero(scores >= np.partition(scores, len(scores) - count)[len(scores) - count])
    return places[np.lexsort((ids[places], -scores[places]))[:count]]
