"""Order-dependent operators against row-by-row models in plain Python, on
the odd tables and on shuffled, repartitioned input with small buckets."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from conftest import data_dir, norm, rows_of
from eventide.operators.accumulate import Accumulator, accumulate, running_accumulate
from eventide.operators.joins import timeout_pairs
from eventide.operators.scan import number_bucket, previous_value, prior_max, reset_count, running_agg, running_sum, time_bucket
from eventide.plans.topics import log_word_count_batch, log_word_totals, source_topic_values, text_strip_prefix
from eventide.sources.tables import read_table

TIMEOUT_US = 10_000_000


def pairing_model(rows):
    """The pairing walk, one key at a time, exactly as specified."""
    by_key = defaultdict(list)
    for k, t, side, seq, v in rows:
        by_key[k].append((t, side, seq, v))
    out = Counter()

    def emit(k, row, status, partner=None):
        left = row if row[1] == 0 else partner
        right = row if row[1] == 1 else partner
        out[(k, left and left[2], left and left[3], right and right[2], right and right[3], status)] += 1

    for k, items in by_key.items():
        items.sort(key=lambda r: (r[0], r[1], r[2]))
        pending = None
        for row in items:
            if pending is None:
                pending = row
                continue
            within = row[0] - pending[0] <= TIMEOUT_US
            if within and row[1] != pending[1]:
                emit(k, pending, "matched", row)
                pending = None
                continue
            emit(k, pending, "superseded" if within else "expired")
            pending = row
        if pending is not None:
            emit(k, pending, "expired")
    return out


def _fix(counter):
    # Model rows use None for a missing side; normalise like Spark rows.
    return Counter({tuple(norm(x) for x in key): n for key, n in counter.items()})


@pytest.mark.parametrize("bucket_seconds", [60.0, 0.5])
def test_timeout_pairs_equal_the_walk(spark, bucket_seconds):
    base = data_dir("odd")
    left = read_table(spark, base, "keyed_records").where("k IS NOT NULL AND ts IS NOT NULL")
    right = read_table(spark, base, "paired_records").where("k IS NOT NULL AND ts IS NOT NULL")
    rows = [(r.k, r.t, 0, r.seq, r.v) for r in left.select("k", F.unix_micros("ts").alias("t"), "seq", "v").collect()]
    rows += [(r.k, r.t, 1, r.seq, r.v) for r in right.select("k", F.unix_micros("ts").alias("t"), "seq", "v").collect()]
    expected = _fix(pairing_model(rows))
    got = Counter(
        tuple(norm(x) for x in r)
        for r in timeout_pairs(left.repartition(5), right.repartition(3), 10.0, bucket_seconds=bucket_seconds).collect()
    )
    assert got == expected


def test_scans_with_tiny_buckets_equal_plain_windows(spark):
    df = read_table(spark, data_dir("odd"), "keyed_records").where("k IS NOT NULL AND v IS NOT NULL").repartition(7)
    order = ["arrival_ts", "seq"]
    b = time_bucket("arrival_ts", 0.25)
    totals_out = running_sum(df, ["k"], order, b, F.col("v").cast("long"), "total")
    prev_out = previous_value(df, ["k"], order, b, "v", "prev")
    model_totals, model_prev, totals, last = Counter(), Counter(), defaultdict(int), {}
    for r in sorted(df.collect(), key=lambda r: (r.k, r.arrival_ts, r.seq)):
        totals[r.k] += r.v
        model_totals[(r.k, r.seq, r.v, totals[r.k])] += 1
        model_prev[(r.k, r.seq, r.v, last.get(r.k))] += 1
        last[r.k] = r.v
    # Copies tie on the order, so each scan is compared on its own.
    assert Counter((r.k, r.seq, r.v, r.total) for r in totals_out.collect()) == model_totals
    assert Counter((r.k, r.seq, r.v, r.prev) for r in prev_out.collect()) == model_prev


def test_prior_max_sees_strictly_earlier_rows(spark):
    df = read_table(spark, data_dir("odd"), "keyed_records").where("ts IS NOT NULL")
    df = df.select("seq", "arrival_ts", F.unix_millis("ts").alias("e"))
    got = prior_max(df, ["arrival_ts", "seq"], time_bucket("arrival_ts", 1), "e", "m")
    rows = Counter((r.seq, r.e, r.m) for r in got.collect())
    model, best, pending = Counter(), None, []
    ordered = sorted(df.collect(), key=lambda r: (r.arrival_ts, r.seq))
    i = 0
    while i < len(ordered):
        j = i
        while j < len(ordered) and (ordered[j].arrival_ts, ordered[j].seq) == (ordered[i].arrival_ts, ordered[i].seq):
            j += 1
        for r in ordered[i:j]:
            model[(r.seq, r.e, best)] += 1
        for r in ordered[i:j]:
            best = r.e if best is None else max(best, r.e)
        i = j
    assert rows == model


def _decoded_app_log(spark, base):
    seen = {}
    for r in read_table(spark, base, "topic_records").collect():
        seen[(r.topic, r.partition, r.offset)] = r
    return seen


def _java_trim(s):
    i, j = 0, len(s)
    while i < j and ord(s[i]) <= 0x20:
        i += 1
    while j > i and ord(s[j - 1]) <= 0x20:
        j -= 1
    return s[i:j]


def _java_split_ws(s):
    import re

    parts = re.split(r"[ \t\n\x0b\f\r]", s)
    while parts and parts[-1] == "" and len(parts) > 1:
        parts.pop()
    if s and all(p == "" for p in parts):
        return []
    return parts


def test_topic_decoding_equals_python(spark):
    base = data_dir("odd")
    records = _decoded_app_log(spark, base)
    expected_values = Counter()
    expected_bodies = Counter()
    for (topic, part, off), r in records.items():
        if r.value is None:
            continue
        text = bytes(r.value).decode("utf-8", "replace")
        if topic == "svc_app_log":
            expected_values[(part, off, text)] += 1
        expected_bodies[(topic, part, off, _java_trim(text)[22:])] += 1
    assert Counter(tuple(r) for r in source_topic_values(spark, base).collect()) == expected_values
    assert Counter(tuple(r) for r in text_strip_prefix(spark, base).collect()) == expected_bodies


def test_log_word_counts_equal_python(spark):
    base = data_dir("odd")
    records = [
        r for (topic, _, _), r in _decoded_app_log(spark, base).items() if topic == "svc_app_log" and r.value is not None
    ]
    records.sort(key=lambda r: (r.timestamp, r.partition, r.offset))
    counts, rows, totals = defaultdict(int), Counter(), Counter()
    for r in records:
        body = _java_trim(bytes(r.value).decode("utf-8", "replace"))[22:]
        if body == "":
            continue
        for pos, word in enumerate(_java_split_ws(body)):
            counts[word] += 1
            rows[(r.partition, r.offset, pos, word, counts[word])] += 1
            totals[word] += 1
    assert Counter(tuple(r) for r in log_word_count_batch(spark, base).collect()) == rows
    assert Counter(tuple(r) for r in log_word_totals(spark, base).collect()) == Counter(
        {(w, n): 1 for w, n in totals.items()}
    )


def test_running_sum_with_a_key_holding_a_third_of_rows(spark):
    # Made-up skew: every third record of the odd table is moved to one key.
    df = read_table(spark, data_dir("odd"), "keyed_records").where("k IS NOT NULL AND v IS NOT NULL")
    df = df.withColumn("k", F.when(F.col("seq") % 3 == 0, F.lit("hot")).otherwise(F.col("k")))
    df = df.repartition(6, "seq")
    got = running_sum(df, ["k"], ["arrival_ts", "seq"], time_bucket("arrival_ts", 60), F.col("v").cast("long"), "total")
    model, totals = Counter(), defaultdict(int)
    for r in sorted(df.collect(), key=lambda r: (r.k, r.arrival_ts, r.seq)):
        totals[r.k] += r.v
        model[(r.k, r.seq, r.v, totals[r.k])] += 1
    assert Counter((r.k, r.seq, r.v, r.total) for r in got.collect()) == model
    hot_buckets = df.where("k = 'hot'").select(time_bucket("arrival_ts", 60).alias("b")).distinct().count()
    assert hot_buckets > 100


def test_topic_ingest_resumes_after_committed_offsets(spark, tmp_path):
    from eventide.plans.topics import ingest_topic_records

    base = data_dir("odd")
    source = f"{base}/topic_records.parquet"
    out = str(tmp_path / "ingest")
    first = ingest_topic_records(spark, source, out)
    expected = Counter(tuple(r) for r in first.select("topic", "partition", "offset").collect())
    assert all(n == 1 for n in expected.values())
    # A second run over the same topic finds nothing new.
    again = ingest_topic_records(spark, source, out)
    assert Counter(tuple(r) for r in again.select("topic", "partition", "offset").collect()) == expected
    # A run that wrote records but never committed them is ignored.
    first.limit(5).write.mode("overwrite").parquet(f"{out}/records/run=999999999-crashed")
    later = ingest_topic_records(spark, source, out)
    assert Counter(tuple(r) for r in later.select("topic", "partition", "offset").collect()) == expected


#: Joins texts in order, which no built-in partial aggregate can do.
TEXTS = Accumulator(list, lambda held, t, n: [*held, f"{t}{n}"], lambda a, b: a + b, lambda held: ("-".join(held), len(held)))


@pytest.mark.parametrize("width", [1, 7, 1000])
def test_accumulators_merge_in_order(spark, width):
    """Wherever a key's records are cut into stretches, an accumulator whose
    merging isn't commutative gives the same results."""
    rows = [(k, i, None if i % 9 == 0 else chr(97 + i % 26), i % 5) for k, size in (("hot", 300), ("b", 9), ("", 1)) for i in range(size)]
    table = spark.createDataFrame(rows, "k string, i long, t string, n int").repartition(5)
    walked = defaultdict(list)
    running = Counter()
    for k, i, t, n in rows:
        walked[k].append(f"{t}{n}")
        running[(k, i, t, n, "-".join(walked[k]), len(walked[k]))] += 1
    args = (["k"], ["i"], number_bucket("i", width), ["t", "n"], TEXTS, "texts string, held int")
    assert rows_of(accumulate(table, *args)) == Counter((k, "-".join(v), len(v)) for k, v in walked.items())
    assert rows_of(running_accumulate(table, *args)) == running
    assert accumulate(table.limit(0), *args).isEmpty() and running_accumulate(table.limit(0), *args).isEmpty()


@pytest.mark.parametrize("width", [3, 1000])
def test_cleared_state_starts_anew(spark, width):
    """A total per key that some records clear, against a walk."""
    rows = [(k, i, (i * 7) % 11 - 4, i % 6 == 5 and None or i % 13 == 0) for k in ("a", "b") for i in range(120)]
    table = spark.createDataFrame(rows, "k string, i long, v int, clears boolean").repartition(4)
    bucket = number_bucket("i", width)
    parts = reset_count(table, ["k"], ["i"], bucket, F.col("clears"), "part")
    found = running_agg(parts, ["k", "part"], ["i"], bucket, F.col("v").cast("bigint"), "total").select("k", "i", "total")
    want, total = Counter(), {}
    for k, i, v, clears in rows:
        total[k] = total.get(k, 0) + v
        want[(k, i, total[k])] += 1
        if clears:
            total[k] = 0
    assert rows_of(found) == want
