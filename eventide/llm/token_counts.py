"""Token counts without token ids.

A tokenizer that never joins pieces across white space gives a text as many
tokens as its white-space separated words have together.  So the distinct
words of a group of texts are counted once each, and every text sums the
counts of its words by their frequencies.  Words are matched by 64-bit hash;
each Python worker remembers the counts of words it has met, up to a bound.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

from eventide.llm.arrays import text_blocks

#: Words whose counts a worker remembers; beyond it, it starts afresh.
REMEMBERED = 400_000


def load_tokenizer(spark: SparkSession, path: str):
    """Broadcast a tokenizer file (a few megabytes)."""
    with open(path, encoding="utf-8") as f:
        return spark.sparkContext.broadcast(f.read())


class WordCounts:
    """Tokens per distinct word."""

    def __init__(self, definition: str, remembered: int = REMEMBERED):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._known: dict[int, int] = {}
        self._most = remembered

    def __call__(self, column: pa.Array) -> np.ndarray:
        """Tokens of each text of an Arrow column."""
        totals = [np.zeros(0, np.int64)]
        for texts in text_blocks(column):
            starts, ends, owner = texts.words
            words, first, place = np.unique(texts.hashes(starts, ends), return_index=True, return_inverse=True)
            if len(self._known) > self._most:
                self._known.clear()
            keys = words.tolist()
            new = [i for i, k in enumerate(keys) if k not in self._known]
            raw = texts.data.tobytes()
            spelled = [raw[starts[j] : ends[j]].decode() for j in first[new]]
            for i, found in zip(new, self._tokenizer.encode_batch_fast(spelled, add_special_tokens=False), strict=True):
                self._known[keys[i]] = len(found)
            counts = np.array([self._known[k] for k in keys], np.int64)
            totals.append(np.bincount(owner, counts[place], len(texts)).astype(np.int64))
        return np.concatenate(totals)


_counters: dict[int, WordCounts] = {}


def _counter(definition) -> WordCounts:
    key = hash(definition.value)
    if key not in _counters:
        _counters.clear()
        _counters[key] = WordCounts(definition.value)
    return _counters[key]


def token_counts(
    docs: DataFrame, definition, limit: int = 2048, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Count the tokens of every text (null: empty).

    ``definition`` is a broadcast tokenizer whose pieces end at white space.
    Special strings inside a text count as the tokenizer treats them by
    default; no begin or end tokens are added.  Returns the id column,
    ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit``.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(definition)
        for batch in batches:
            tokens = counter(batch.column(1))
            sizes = [np.diff(texts.offsets) for texts in text_blocks(batch.column(1))]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    pa.array(np.concatenate([np.zeros(0, np.int64), *sizes])),
                    pa.array(tokens),
                    pa.array(tokens > limit),
                ],
                names=[id_col, "n_bytes", "n_tokens", "over_limit"],
            )

    kind = docs.select(id_col).dtypes[0][1]
    return docs.select(id_col, text_col).mapInArrow(
        run, f"`{id_col}` {kind}, n_bytes bigint, n_tokens bigint, over_limit boolean"
    )
