"""Quality rules: fixed limits on word statistics, then a hashed word and
character n-gram classifier with calibrated probabilities.

The classifier is a logistic regression on the shares of a text's hashed
n-grams.  It is fitted on the driver from a bounded sample of labelled
documents (``SAMPLE`` rows of at most ``SAMPLE_BYTES`` each); every document is
then scored whole, in Arrow batches.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.llm.arrays import HASH_BITS, SPACE, Texts, mixed, text_blocks

#: Labelled documents used for fitting, and the longest of them in bytes.
SAMPLE, SAMPLE_BYTES = 1500, 20_000
#: Hashed features of each kind (a power of two).
BUCKETS_LOG2 = 16
#: Documents with a probability of good quality below this are rejected.
THRESHOLD = 0.5
MIN_WORDS, MAX_REPEATED_PERCENT = 50, 50

SYMBOL = np.zeros(256, bool)
SYMBOL[list(b"#*$%&|<>")] = True
_U = np.uint64


def word_statistics(texts: Texts) -> dict[str, np.ndarray]:
    """Whole-text counts: words, characters in words, symbols, repeated lines
    and words inside repeated three-word windows."""
    starts, ends, owner = texts.words
    n = len(texts)
    in_word = ~SPACE[texts.data]
    characters = in_word & ((texts.data & 0xC0) != 0x80)

    line_breaks = np.flatnonzero(texts.data == 0x0A)
    firsts = np.unique(np.concatenate([texts.offsets[:-1], line_breaks + 1]))
    firsts = firsts[firsts < len(texts.data)]
    lasts = np.append(firsts[1:], len(texts.data))[: len(firsts)]
    lasts = lasts - (texts.data[lasts - 1] == 0x0A)
    sums = np.zeros(len(texts.data) + 1, np.int64)
    np.cumsum(in_word, out=sums[1:])
    worded = sums[lasts] > sums[firsts]
    firsts, lasts = firsts[worded], lasts[worded]
    line_owner = np.searchsorted(texts.offsets, firsts, "right") - 1
    lines = (line_owner.astype(np.uint64) << _U(HASH_BITS)) | (texts.hashes(firsts, lasts) >> _U(64 - HASH_BITS))
    distinct_lines = np.bincount((np.unique(lines) >> _U(HASH_BITS)).astype(np.int64), minlength=n)

    repeated = np.zeros(n, np.int64)
    h = texts.hashes(starts, ends)
    if len(h) >= 3:
        own = np.flatnonzero(owner[:-2] == owner[2:])
        window = mixed(h[:-2] + h[1:-1] * _U(0x9E3779B97F4A7C55) + h[2:] * _U(0xD1342543DE82EF95))[own]
        _, which, times = np.unique(
            (owner[own].astype(np.uint64) << _U(HASH_BITS)) | (window >> _U(64 - HASH_BITS)),
            return_inverse=True,
            return_counts=True,
        )
        again = own[times[which] > 1]
        covered = np.zeros(len(h), bool)
        for k in range(3):
            covered[again + k] = True
        repeated = np.bincount(owner[covered], minlength=n)
    return {
        "n_words": np.bincount(owner, minlength=n),
        "word_chars": texts.total(characters),
        "n_symbols": texts.total(SYMBOL[texts.data]),
        "n_dup_lines": np.bincount(line_owner, minlength=n) - distinct_lines,
        "n_repeat_words": repeated,
    }


def _features(texts: Texts) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(text number, bucket) of every n-gram, a kind at a time: words, word
    pairs, and runs of three and five bytes."""
    shift = _U(64 - BUCKETS_LOG2)
    starts, ends, owner = texts.words
    h = texts.hashes(starts, ends)
    yield owner, (h >> shift).astype(np.int64)
    pairs = np.flatnonzero(owner[1:] == owner[:-1]) if len(owner) else owner
    yield owner[pairs], (mixed(h[pairs] + h[pairs + 1] * _U(0x9E3779B97F4A7C55)) >> shift).astype(np.int64)
    place = np.repeat(np.arange(len(texts)), np.diff(texts.offsets))
    data = texts.data.astype(np.uint64)
    for size in (3, 5):
        if len(data) < size:
            yield place[:0], place[:0]
            continue
        last = len(data) - size + 1
        gram = sum(data[k : last + k] << _U(8 * k) for k in range(size))
        whole = place[:last] == place[size - 1 :]
        bucket = (gram * _U(0x9E3779B97F4A7C55)) >> shift
        yield place[:last][whole], bucket[whole].astype(np.int64)


KINDS = 4


@dataclass
class Model:
    """Weights per kind and bucket, an offset, and the calibration line."""

    weights: np.ndarray
    offset: float
    slope: float = 1.0
    shift: float = 0.0

    def probability(self, texts: Texts) -> np.ndarray:
        """Calibrated probability that each text is of good quality."""
        score = np.full(len(texts), self.offset)
        for kind, (owner, bucket) in enumerate(_features(texts)):
            total = np.bincount(owner, self.weights[kind][bucket], len(texts))
            score += total / np.maximum(np.bincount(owner, minlength=len(texts)), 1)
        return _sigmoid(self.slope * score + self.shift)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _fit_line(score: np.ndarray, good: np.ndarray) -> tuple[float, float]:
    """Slope and shift that calibrate scores to probabilities (Platt): Newton
    steps on the logistic loss with targets pulled in from 0 and 1."""
    yes, no = good.sum(), (~good).sum()
    target = np.where(good, (yes + 1) / (yes + 2), 1 / (no + 2))
    x = np.stack([score, np.ones(len(score))])
    line = np.array([1.0, 0.0])
    for _ in range(30):
        p = _sigmoid(line @ x)
        hessian = (x * (p * (1 - p))) @ x.T + 1e-3 * np.eye(2)
        line -= np.linalg.solve(hessian, x @ (p - target) + 1e-3 * (line - [1.0, 0.0]))
    return float(max(line[0], 1e-3)), float(line[1])


def fit(column: pa.Array, good: np.ndarray, steps: int = 80) -> Model | None:
    """Fit on labelled texts; None if only one class is there.

    Every fifth text is held out of the weights and calibrates them.
    """
    good = np.asarray(good, bool)
    if good.all() or not good.any():
        return None
    rows, cells, values, seen = [], [], [], 0
    for texts in text_blocks(column):
        for kind, (owner, bucket) in enumerate(_features(texts)):
            key, times = np.unique((owner << BUCKETS_LOG2) | bucket, return_counts=True)
            row = key >> BUCKETS_LOG2
            rows.append((row + seen).astype(np.int32))
            cells.append(((key & ((1 << BUCKETS_LOG2) - 1)) + (kind << BUCKETS_LOG2)).astype(np.int32))
            values.append((times / np.maximum(np.bincount(owner, minlength=len(texts)), 1)[row]).astype(np.float32))
        seen += len(texts)
    rows, cells, values = (np.concatenate(x) for x in (rows, cells, values))
    held = np.arange(len(good)) % 5 == 4
    if not (good[~held].any() and not good[~held].all() and good[held].any() and not good[held].all()):
        held = np.zeros(len(good), bool)
    train = ~held
    balance = np.where(good, 0.5 / max(good[train].sum(), 1), 0.5 / max((~good)[train].sum(), 1)) * train
    weights, offset = np.zeros(KINDS << BUCKETS_LOG2), 0.0
    squares, offset_squares = np.full(len(weights), 1e-10), 1e-10
    for _ in range(steps):
        score = np.bincount(rows, weights[cells] * values, len(good)) + offset
        error = (_sigmoid(score) - good) * balance
        slope = np.bincount(cells, error[rows] * values, len(weights)) + 1e-8 * weights
        squares += slope**2
        offset_squares += error.sum() ** 2
        weights -= 0.5 * slope / np.sqrt(squares)
        offset -= 0.5 * error.sum() / np.sqrt(offset_squares)
    score = np.bincount(rows, weights[cells] * values, len(good)) + offset
    on = held if held.any() else train
    slope, shift = _fit_line(score[on], good[on])
    return Model(weights.reshape(KINDS, -1).astype(np.float32), float(offset), slope, shift)


def train(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE, sample_bytes: int = SAMPLE_BYTES) -> Model | None:
    """Fit a model on a sample of the documents that ``labels`` (doc_id,
    quality) rates 1 or 0, picked by hash.

    The sample is bounded by rows and by bytes per text, which also bounds
    what reaches the driver.  Without both classes there is no model.
    """
    rated = labels.filter("doc_id IS NOT NULL AND quality IN (0, 1)").groupBy("doc_id").agg(F.max("quality").alias("quality"))
    picked = rated.orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)
    texts = docs.select("doc_id", "text").filter(F.octet_length("text") <= sample_bytes)
    rows = (
        texts.join(F.broadcast(picked), "doc_id")
        .groupBy("doc_id", "quality")
        .agg(F.min("text").alias("text"))
        .orderBy("doc_id")
        .toArrow()
    )
    return fit(rows.column("text"), rows.column("quality").to_numpy() == 1) if rows.num_rows else None


def _verdicts(column: pa.Array, model: Model | None, threshold: float) -> dict[str, np.ndarray]:
    found: list[dict[str, np.ndarray]] = []
    for texts in text_blocks(column):
        row = word_statistics(texts)
        row["base_failed"] = (row["n_words"] < MIN_WORDS) | (
            100 * row["n_repeat_words"] > MAX_REPEATED_PERCENT * row["n_words"]
        )
        row["quality"] = model.probability(texts) if model else np.ones(len(texts))
        row["kept"] = ~row["base_failed"] & (row["quality"] >= threshold)
        found.append(row)
    return {k: np.concatenate([row[k] for row in found]) for k in found[0]} if found else {}


RESULTS = {
    "n_words": "bigint",
    "word_chars": "bigint",
    "n_symbols": "bigint",
    "n_dup_lines": "bigint",
    "n_repeat_words": "bigint",
    "base_failed": "boolean",
    "kept": "boolean",
    "quality": "double",
}


def quality_report(docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Statistics, probability and verdict for every document.

    A document fails the base rules with fewer than 50 words (so an empty or
    null text does) or with over half of its words in repeated three-word
    windows.  Others are kept if their probability of good quality reaches
    ``threshold``; without usable labels the base rules alone decide.
    """
    model = docs.sparkSession.sparkContext.broadcast(train(docs, labels))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = _verdicts(batch.column(1), model.value, threshold)
            if found:
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), *(pa.array(found[k]) for k in RESULTS)], names=["doc_id", *RESULTS]
                )

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(
        run, "doc_id bigint, " + ", ".join(f"{k} {v}" for k, v in RESULTS.items())
    )


def keep_good(docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """The documents that pass the quality rules, with all their columns."""
    model = docs.sparkSession.sparkContext.broadcast(train(docs, labels))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = _verdicts(batch.column("text"), model.value, threshold)
            if found:
                yield batch.filter(pa.array(found["kept"]))

    return docs.mapInArrow(run, docs.schema)
