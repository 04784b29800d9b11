"""State and output of streams that are computed batch by batch.

A job's ``foreachBatch`` function computes a micro-batch with ordinary
DataFrame operators, so hot keys stay split over tasks, and keeps what later
batches need in tables under its work folder.  Everything is written under the
batch's id and read only from earlier ids: a batch that is replayed after a
failure finds the same state and replaces its own output.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators.scan import running_agg
from eventide.session import list_dirs, make_dirs, path_exists, remove_dir

# Every so many versions a keyed table's changes are merged into one base.
COMPACT_EVERY = 16
#: Offsets whose bits make one block, as Spark's bitmap functions have it.
OFFSETS = 32768

_written: set[str] = set()


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write a batch's rows as ``<path>/batch=<id>``."""
    df.write.mode("overwrite").parquet(f"{path}/batch={batch_id}")


def next_batch(spark: SparkSession, path: str) -> int:
    """The id after the last batch written under ``path``."""
    return max((int(d[6:]) for d in list_dirs(spark, path) if d.startswith("batch=")), default=-1) + 1


def read_batches(spark: SparkSession, path: str, schema: str, below: int | None = None) -> DataFrame:
    """All batches' rows, or those of ids under ``below``; empty before the
    first.  A column ``batch`` in the schema gets the batch's id."""
    ids = [int(d[6:]) for d in list_dirs(spark, path) if d.startswith("batch=")]
    names = [column.split()[0] for column in schema.split(",")]
    paths = [f"{path}/batch={i}" for i in sorted(ids) if below is None or i < below]
    return spark.read.schema(schema).option("basePath", path).parquet(*paths).select(*names) if paths else spark.createDataFrame([], schema)


def read_last(spark: SparkSession, path: str, schema: str, below: int) -> DataFrame:
    """The rows that the last batch under id ``below`` left for later ones;
    empty before the first."""
    last = max((int(d[6:]) for d in list_dirs(spark, path) if d.startswith("batch=") and int(d[6:]) < below), default=None)
    return spark.createDataFrame([], schema) if last is None else spark.read.schema(schema).parquet(f"{path}/batch={last}")


def commit_batch(spark: SparkSession, work: str, batch_id: int) -> None:
    """Make all outputs of a batch visible at once, after the last of them has
    been written.  Creating one folder is a single step on any file system."""
    make_dirs(spark, f"{work}/committed/batch={batch_id}")


def committed(spark: SparkSession, work: str) -> int:
    """The id after the last committed batch.  Readers of several outputs pass
    it as ``below`` to each, and so see a batch in all of them or in none."""
    return next_batch(spark, f"{work}/committed")


def _done(spark: SparkSession, table: str, kind: str, below: int | None) -> list[int]:
    found = [int(d.split("=")[1]) for d in list_dirs(spark, table) if d.startswith(f"{kind}=")]
    return sorted(v for v in found if (below is None or v < below) and path_exists(spark, f"{table}/{kind}={v}/_SUCCESS"))


def read_keyed_table(spark: SparkSession, table: str, below: int | None = None) -> DataFrame | None:
    """A table written by :func:`upsert_by_key`: the latest row of each key,
    or None before the first version.  ``below`` shows it as of the versions
    under that number."""
    bases = _done(spark, table, "base", below)
    newer = [v for v in _done(spark, table, "v", below) if not bases or v > bases[-1]]
    paths = [f"{table}/base={bases[-1]}"] if bases else []
    frames = [spark.read.parquet(p).withColumn("_version", F.lit(-1)) for p in paths]
    frames += [spark.read.parquet(f"{table}/v={v}").withColumn("_version", F.lit(v)) for v in newer]
    if not frames:
        return None
    rows = frames[0]
    for frame in frames[1:]:
        rows = rows.unionByName(frame)
    key, *others = [c for c in rows.columns if c != "_version"]
    latest = rows.groupBy(key).agg(F.max_by(F.struct(*others), "_version").alias("_row"))
    return latest.select(key, *[F.col(f"_row.{c}").alias(c) for c in others])


def upsert_by_key(spark: SparkSession, updates: DataFrame, table: str, key: str, version: int) -> None:
    """Replace the rows of ``updates``' keys in ``table`` and add new keys.

    Only the changed rows are written, as version ``v=<version>``; now and
    then all versions are merged into a base.  Versions that this process
    wrote and no replay can need any more are deleted.
    """
    path = f"{table}/v={version}"
    updates.select(key, *[c for c in updates.columns if c != key]).write.mode("overwrite").parquet(path)
    _written.add(path)
    if version % COMPACT_EVERY != COMPACT_EVERY - 1:
        return
    merged = read_keyed_table(spark, table, below=version + 1)
    earlier = _done(spark, table, "base", version)
    merged.write.mode("overwrite").parquet(f"{table}/base={version}")
    _written.add(f"{table}/base={version}")
    for kind, last in (("v", earlier[-1] if earlier else -1), ("base", earlier[-1] - 1 if earlier else -1)):
        for v in _done(spark, table, kind, last + 1):
            if f"{table}/{kind}={v}" in _written:
                remove_dir(spark, f"{table}/{kind}={v}")
                _written.discard(f"{table}/{kind}={v}")


def running_totals(
    batch: DataFrame,
    batch_id: int,
    work: str,
    key: str,
    order: Sequence[str],
    bucket: Column,
    value: Column,
    out: str,
    columns: Sequence[str],
) -> None:
    """Write the batch's rows with ``out``, the total of ``value`` for their
    key so far in this and all earlier batches, and keep the keys' totals."""
    spark = batch.sparkSession
    rows = running_agg(batch, [key], order, bucket, value.cast("bigint"), out)
    before = read_keyed_table(spark, f"{work}/totals", below=batch_id)
    if before is not None:
        rows = rows.join(before, key, "left").withColumn(out, F.col(out) + F.coalesce("_total", F.lit(0)))
    write_batch(rows.select(*columns), f"{work}/out", batch_id)
    own = batch.groupBy(key).agg(F.sum(value.cast("bigint")).alias("_total"))
    if before is not None:
        own = own.join(before.withColumnRenamed("_total", "_before"), key, "left").select(
            key, (F.col("_total") + F.coalesce("_before", F.lit(0))).alias("_total")
        )
    upsert_by_key(spark, own, f"{work}/totals", key, batch_id)


def new_records(batch: DataFrame, batch_id: int, seen: str, ids: Sequence[str]) -> DataFrame:
    """The batch's records that no earlier batch had, one per record id.

    ``ids`` end with the offset; the others name a partition.  The offsets seen
    are kept as one bit each, in blocks that are full or nearly so and therefore
    compress to little, so a late record still counts and a replayed one never
    does, however late it comes.  A batch touches only its own offsets' blocks.
    """
    spark = batch.sparkSession
    *partition, offset = ids
    block = F.struct(*partition, F.floor(F.col(offset) / OFFSETS).alias("block"))
    bit = F.pmod(F.col(offset), F.lit(OFFSETS))
    rows = batch.dropDuplicates(list(ids)).withColumn("_block", block)
    known = read_keyed_table(spark, seen, below=batch_id)
    if known is not None:
        known = known.join(rows.select("_block").distinct(), "_block", "left_semi")
        byte = F.conv(F.hex(F.substring("_bits", F.floor(bit / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
        has = F.call_function("getbit", byte.cast("bigint"), (bit % 8).cast("int")) == 1
        rows = rows.join(known, "_block", "left").where(~F.coalesce(has, F.lit(False))).drop("_bits")
    fresh = rows.persist()
    bits = fresh.groupBy("_block").agg(F.bitmap_construct_agg(bit).alias("_bits"))
    if known is not None:
        bits = bits.unionByName(known).groupBy("_block").agg(F.bitmap_or_agg("_bits").alias("_bits"))
    upsert_by_key(spark, bits, seen, "_block", batch_id)
    return fresh.select(*batch.columns)
