"""Word tokens, totals and running counts over text lines.

Tokenising is a projection and ``posexplode``; totals are one partial
aggregate; running counts use the bucketed scan, so a very frequent word is
counted in parallel across order buckets.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.functions.text import java_trim, word_tokens
from eventide.operators.scan import running_sum


def tokenize(
    df: DataFrame,
    value: Column | str,
    keep: Sequence[str],
    tokens: Column | None = None,
    token_name: str = "word",
) -> DataFrame:
    """One row per token with its 0-based ``pos``, keeping columns ``keep``.

    By default lines are trimmed of characters up to U+0020, lines then
    empty are dropped, and the rest split at each single whitespace
    character, keeping empty tokens between adjacent separators."""
    col = F.col(value) if isinstance(value, str) else value
    if tokens is None:
        df = df.where(java_trim(col) != F.lit(""))
        tokens = word_tokens(col)
    return df.select(*keep, F.posexplode(tokens).alias("pos", token_name))


def word_totals(tokens: DataFrame, word: str = "word") -> DataFrame:
    """Occurrences of each distinct word."""
    return tokens.groupBy(word).agg(F.count(F.lit(1)).alias("n"))


def running_word_count(
    tokens: DataFrame,
    order: Sequence[Column | str],
    bucket: Column,
    word: str = "word",
) -> DataFrame:
    """Add ``count``: occurrences of the row's word up to and including this
    token in ``order``.  ``bucket`` must rise with ``order``."""
    return running_sum(tokens, [word], order, bucket, F.lit(1).cast("bigint"), "count")
