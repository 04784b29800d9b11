"""Aggregates and running values with an accumulator of the caller's own.

An :class:`Accumulator` says how to start a state, add the next record, merge
two states and turn one into a result.  Merging joins neighbouring stretches of
records, the earlier one first, and need not be commutative.

A group's records are cut into stretches by an order bucket.  Each stretch is
folded by itself, in order, and only the states, one per stretch, are brought
together; so a group that holds a third of all records is folded by many tasks.
Built-in aggregates are faster where they fit (:mod:`eventide.operators.windows`).
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from typing import Any

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from eventide.operators.scan import BUCKET
from eventide.operators.windows import window_start


@dataclass(frozen=True)
class Accumulator:
    """``create()`` gives an empty state, ``add(state, *values)`` the state with
    one more record, ``merge(earlier, later)`` that of both stretches, and
    ``result(state)`` a tuple of output values.  States must be picklable."""

    create: Callable[[], Any]
    add: Callable[..., Any]
    merge: Callable[[Any, Any], Any]
    result: Callable[[Any], tuple]


def fold_groups(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[str],
    values: Sequence[str],
    create: Callable[[], Any],
    add: Callable[..., Any],
    finish: Callable[[Any], tuple],
    schema: str,
) -> DataFrame:
    """One row per value of the ``group`` columns: ``add`` folded over its
    ``values`` in ``order``, then ``finish``, whose tuple fills ``schema``.

    A group is streamed through one task; only its state is held."""
    rows = df.select(*dict.fromkeys([*group, *order, *values])).repartition(*group).sortWithinPartitions(*group, *order)
    types = {f.name: f.dataType.simpleString() for f in rows.schema.fields}
    whole = ", ".join([*[f"`{c}` {types[c]}" for c in group], schema])
    arrow = to_arrow_schema(StructType.fromDDL(whole))

    def table(done: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*done, strict=True), arrow.types, strict=True)], schema=arrow)

    def fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, state = None, None
        for batch in batches:
            done = []
            keys, records = (zip(*[batch.column(c).to_pylist() for c in cols], strict=True) for cols in (group, values))
            for key, record in zip(keys, records, strict=True):
                if key != current:
                    if current is not None:
                        done.append((*current, *finish(state)))
                    current, state = key, create()
                state = add(state, *record)
            if done:
                yield table(done)
        if current is not None:
            yield table([(*current, *finish(state))])

    return rows.mapInArrow(fold, whole)


def _stretches(df: DataFrame, keys: Sequence[str], order: Sequence[str], values: Sequence[str], acc: Accumulator) -> DataFrame:
    """The state of every stretch of a key's records."""
    return fold_groups(df, [*keys, BUCKET], order, values, acc.create, acc.add, lambda s: (pickle.dumps(s),), "state binary")


def accumulate(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], bucket: Column, values: Sequence[str], acc: Accumulator, schema: str
) -> DataFrame:
    """Aggregate the ``values`` of each key's records, taken in ``order``:
    the keys, then the accumulator's result as ``schema``.  ``bucket`` must
    rise with ``order``."""
    parts = _stretches(df.withColumn(BUCKET, bucket), keys, order, values, acc)

    def join(held: list, state: bytes) -> list:
        later = pickle.loads(state)
        return [acc.merge(held[0], later)] if held else [later]

    return fold_groups(parts, keys, [BUCKET], ["state"], list, join, lambda held: acc.result(held[0]), schema)


def window_accumulate(
    df: DataFrame,
    size: str,
    keys: Sequence[str],
    order: Sequence[str],
    bucket: Column,
    values: Sequence[str],
    acc: Accumulator,
    schema: str,
    ts: str = "ts",
) -> DataFrame:
    """As :func:`accumulate`, per key and tumbling window of length ``size``;
    rows without ``ts`` are dropped."""
    rows = df.where(F.col(ts).isNotNull()).withColumn("_window", F.unix_micros(window_start(ts, size)))
    found = accumulate(rows, ["_window", *keys], order, bucket, values, acc, schema)
    return found.select(F.timestamp_micros("_window").alias("window_start"), *[c for c in found.columns if c != "_window"])


def running_accumulate(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], bucket: Column, values: Sequence[str], acc: Accumulator, schema: str
) -> DataFrame:
    """Add to every row the accumulator's result over the key's rows up to and
    including this one in ``order``.

    The states of the stretches before it are merged into a start for each
    stretch, which is then walked by itself."""
    rows = df.withColumn(BUCKET, bucket)
    parts = _stretches(rows, keys, order, values, acc)
    before = parts.repartition(*keys).sortWithinPartitions(*keys, BUCKET)
    kinds = dict(parts.dtypes)

    def carry(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, held = None, None
        for batch in batches:
            starts = []
            for key, state in zip(zip(*[batch.column(c).to_pylist() for c in keys], strict=True), batch.column("state").to_pylist(), strict=True):
                held = held if key == current else None
                current = key
                starts.append(held)
                held = state if held is None else pickle.dumps(acc.merge(pickle.loads(held), pickle.loads(state)))
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(starts, pa.binary())], names=[*batch.schema.names[:-1], "_start"])

    starts = before.mapInArrow(carry, ", ".join(f"`{c}` {kinds[c]}" for c in [*keys, BUCKET]) + ", `_start` binary")
    # Each stretch's start travels with its rows and comes before them.
    given = rows.withColumn("_given", F.lit(0)).unionByName(starts.withColumn("_given", F.lit(-1)), allowMissingColumns=True)
    ready = given.repartition(*keys, BUCKET).sortWithinPartitions(*keys, BUCKET, "_given", *order)
    whole = ", ".join([*[f"`{c}` {t}" for c, t in df.dtypes], schema])
    added, own = to_arrow_schema(StructType.fromDDL(schema)), df.columns

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        state = None
        for batch in batches:
            is_row = pc.equal(batch.column("_given"), 0)
            starts, results = batch.column("_start"), []
            for i, (row, record) in enumerate(zip(is_row.to_pylist(), zip(*[batch.column(c).to_pylist() for c in values], strict=True), strict=True)):
                if row:
                    state = acc.add(state, *record)
                    results.append(acc.result(state))
                else:
                    start = starts[i].as_py()
                    state = acc.create() if start is None else pickle.loads(start)
            if results:
                kept = batch.select(own).filter(is_row)
                found = [pa.array(c, t) for c, t in zip(zip(*results, strict=True), added.types, strict=True)]
                yield pa.RecordBatch.from_arrays([*kept.columns, *found], names=[*own, *added.names])

    return ready.mapInArrow(walk, whole)
