"""Intermediate tables, block numbering and connected components shared by
the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from eventide.session import run_dir


def staged(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` under the shared folder and read it back.

    This cuts the lineage at files every executor can reach, so a lost
    executor costs no recomputation, and gives Spark the table's true size,
    on which it decides whether a join may broadcast it.
    """
    spark = df.sparkSession
    path = run_dir(spark, job)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def text_key(text: Column) -> Column:
    """A 64-bit hash that tells apart rows sharing an id (null: as empty)."""
    return F.xxhash64(F.coalesce(text, F.lit("")))


def numbered(df: DataFrame, within: str, block: Column, order: list[str], name: str) -> DataFrame:
    """Number the rows of each value of ``within`` from 0 without gaps.

    ``block`` splits each value's rows into ordered blocks that fit a task;
    a row's number is the size of the earlier blocks plus its place in its
    own block, so no task ever holds all rows of one value.
    """
    blocks = df.withColumn("_block", block)
    sizes = blocks.groupBy(within, "_block").agg(F.count(F.lit(1)).alias("_rows"))
    before = W.partitionBy(within).orderBy("_block").rowsBetween(W.unboundedPreceding, -1)
    starts = sizes.select(
        within, "_block", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_start")
    )
    place = F.row_number().over(W.partitionBy(within, "_block").orderBy(*order))
    return (
        blocks.join(starts, [within, "_block"])
        .withColumn(name, F.col("_start") + place - 1)
        .drop("_block", "_start")
    )


def _checksum(edges: DataFrame) -> tuple:
    spread = F.pmod(F.xxhash64("node", "root"), F.lit(1 << 40))
    return tuple(edges.agg(F.count(F.lit(1)), F.sum(spread)).first())


def components(links: DataFrame, job: str) -> DataFrame:
    """Connected components of ``links`` (two bigint columns, one row per
    link, any direction).

    Returns (node, root) for every linked node but the roots themselves; the
    root is the smallest node of the component.  Alternates the large-star
    and small-star steps, which rewire each node to the smallest neighbour it
    knows, until the links no longer change: a logarithmic number of joins
    even for long chains.
    """
    a, b = links.columns
    edges = staged(
        links.filter(F.col(a) != F.col(b))
        .select(F.greatest(a, b).alias("node"), F.least(a, b).alias("root"))
        .distinct(),
        job,
    )
    seen = _checksum(edges)
    while seen[0]:
        both = edges.unionByName(edges.select(F.col("root").alias("node"), F.col("node").alias("root")))
        least = both.groupBy("node").agg(F.min("root").alias("low"))
        large = (
            both.join(least, "node")
            .filter(F.col("root") > F.col("node"))
            .select(F.col("root").alias("node"), F.least("node", "low").alias("root"))
            .distinct()
        )
        lowest = large.groupBy("node").agg(F.min("root").alias("low"))
        small = (
            large.join(lowest, "node")
            .select(
                F.explode(
                    F.array(
                        F.struct(F.col("node"), F.col("low").alias("root")),
                        F.struct(F.col("root").alias("node"), F.col("low").alias("root")),
                    )
                ).alias("e")
            )
            .select("e.node", "e.root")
            .filter(F.col("node") != F.col("root"))
            .distinct()
        )
        edges = staged(small, job)
        now = _checksum(edges)
        if now == seen:
            break
        seen = now
    return edges
