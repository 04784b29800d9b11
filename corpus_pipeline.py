"""The corpus pipeline: from raw documents to token ids.

Stages run in order.  Each takes (spark, docs, base_dir), works on all that the
one before it kept, and its result is written as Parquet and read again.  All
but the last return the columns of ``documents``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm import bpe, line_dedup, mixture, near_text, quality
from eventide.llm.queries import BYTE_BPE, CRAWLS, read, tokenizer_file
from eventide.llm.tables import staged


def quality_rules(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules."""
    return quality.keep_good(docs, read(spark, base_dir, "labels"))


def repeated_lines(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Cut passages that repeat earlier ones; a document that loses text and
    keeps fewer words than the quality rules ask for goes, so near copies leave no
    scraps."""
    words = F.size(F.filter(F.split("text", "[\\x20\\x09-\\x0D]+"), lambda word: word != ""))
    cut = line_dedup.dedup_lines(docs).filter((F.col("n_removed_lines") == 0) | (words >= quality.MIN_WORDS))
    if "n_chars" in docs.columns:
        cut = cut.withColumn("n_chars", F.when(F.col("n_removed_lines") > 0, F.length("text").cast("bigint")).otherwise(F.col("n_chars")))
    return cut.select(docs.columns)


def near_duplicates(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep one document of each group whose texts overlap by 80 % or more."""
    return near_text.drop_near_duplicates(docs, percent=80)


def source_mixture(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Select documents to the target weights, some in more than one epoch."""
    return mixture.mix(docs, crawls=CRAWLS).select(docs.columns)


def token_ids(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Encode the documents as token ids."""
    return bpe.encode(docs, bpe.load_ranks(spark, tokenizer_file(BYTE_BPE)))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality_rules", quality_rules),
    ("repeated_lines", repeated_lines),
    ("near_duplicates", near_duplicates),
    ("source_mixture", source_mixture),
    ("token_ids", token_ids),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run all stages over the documents under ``base_dir``."""
    docs = read(spark, base_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, base_dir), f"pipeline/{name}")
    return docs
