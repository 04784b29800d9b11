"""Golden cases built in the test: small keyed streams with 5 ms windows,
two-stream joins, the pairing rules, string and function edge cases."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from eventide.functions.greetings import array_has, hello, hello_binary, hello_simple
from eventide.functions.text import java_trim, space_tokens, strip_prefix, word_tokens
from eventide.operators.joins import interval_join, timeout_pairs, window_cogroup_summary, window_join, window_outer_join
from eventide.operators.scan import number_bucket, running_sum
from eventide.operators.windows import bounds_label, first_by, last_by, max_record_by, min_record_by, window_agg
from eventide.plans import topics

SCHEMA = "seq long, k string, v int, ts timestamp, arrival_ts timestamp"


def keyed_rows(spark, pairs, seq_start=0):
    """(k, v) rows with ts = v ms after the epoch, arriving in list order."""
    epoch = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
    rows = [
        (seq_start + i, k, v, epoch + dt.timedelta(milliseconds=v), epoch + dt.timedelta(seconds=i))
        for i, (k, v) in enumerate(pairs)
    ]
    return spark.createDataFrame(rows, SCHEMA)


F1 = [("hello", 1), ("world", 2), ("hello", 3), ("world", 5)]
F2 = F1 + [("hello", 7), ("world", 9)]
F3_RIGHT = [("hello", 2), ("world", 3), ("hello", 4), ("world", 6), ("hello", 8), ("world", 10)]


def test_running_sum_four_rows(spark):
    df = keyed_rows(spark, F1)
    out = running_sum(df, ["k"], ["arrival_ts", "seq"], number_bucket("seq", 2), F.col("v").cast("long"), "total")
    got = sorted((r.k, r.v, r.total) for r in out.collect())
    assert got == sorted([("hello", 1, 1), ("world", 2, 2), ("hello", 3, 4), ("world", 5, 7)])


def test_keyed_windows_of_six_rows(spark):
    df = keyed_rows(spark, F2)
    out = window_agg(
        df,
        "5 milliseconds",
        [
            F.sum("v").alias("s"),
            F.max("v").alias("mx"),
            F.min("k").alias("mink"),
            max_record_by(F.col("v"), "v").alias("mxby"),
            min_record_by(F.col("v"), "v").alias("minby"),
        ],
        keys=["k"],
    ).withColumn("label", bounds_label("k"))
    got = {(r.k, r.window_start.microsecond // 1000 + r.window_start.second * 1000): r for r in out.collect()}
    assert {k: (r.s, r.mx, r.minby) for k, r in got.items()} == {
        ("hello", 0): (4, 3, 1),
        ("world", 0): (2, 2, 2),
        ("hello", 5): (7, 7, 7),
        ("world", 5): (14, 9, 5),
    }
    assert got[("hello", 0)].label == "[0~5] hello"
    assert got[("world", 5)].label == "[5~10] world"


def test_first_last_and_winning_record_in_one_window(spark):
    # One all-key window: first key, last key, max, max-by, min, min-by.
    df = keyed_rows(spark, [("a", 2), ("b", 4), ("c", 1), ("d", 4), ("e", 1), ("f", 3)])
    df = df.withColumn("ts", F.lit(dt.datetime(2020, 1, 1, tzinfo=dt.timezone.utc)))
    rec = F.struct("k", "v")
    r = window_agg(
        df,
        "1 minute",
        [
            first_by("k").alias("first"),
            last_by("k").alias("last"),
            F.sum("v").alias("s"),
            max_record_by(rec, "v").alias("mxby"),
            min_record_by(rec, "v").alias("minby"),
        ],
    ).collect()[0]
    assert (r.first, r.s, r.last) == ("a", 15, "f")
    assert (r.mxby.k, r.mxby.v, r.minby.k, r.minby.v) == ("b", 4, "c", 1)


def test_window_join_and_outer_joins(spark):
    left, right = keyed_rows(spark, F2), keyed_rows(spark, F3_RIGHT, 100)
    inner = window_join(left, right, "5 milliseconds")
    assert sorted((r.k, r.left_v, r.right_v) for r in inner.collect()) == sorted(
        [("hello", 1, 2), ("hello", 1, 4), ("hello", 3, 2), ("hello", 3, 4), ("hello", 7, 8),
         ("world", 2, 3), ("world", 5, 6), ("world", 9, 6)]
    )
    pad = {"k": "", "v": 0}
    lj = window_outer_join(left, right, "5 milliseconds", "left", fill=pad)
    assert lj.count() == 8
    rj = window_outer_join(left, right, "5 milliseconds", "right", fill=pad)
    extra = [r for r in rj.collect() if r.left_seq is None]
    assert [(r.left_k, r.left_v, r.right_k, r.right_v) for r in extra] == [("", 0, "world", 10)]


def test_outer_join_fill_keeps_real_nulls(spark):
    left = keyed_rows(spark, [("a", 4)])
    right = keyed_rows(spark, [("a", 5)], 10)
    lj = window_outer_join(left, right, "5 milliseconds", "left", fill={"k": "", "v": 0}).collect()
    assert [(r.left_k, r.left_v, r.right_k, r.right_v, r.right_seq) for r in lj] == [("a", 4, "", 0, None)]
    with_null = keyed_rows(spark, [("a", 6)]).withColumn("v", F.lit(None).cast("int"))
    right2 = keyed_rows(spark, [("a", 6)], 10)
    rows = window_outer_join(right2, with_null, "5 milliseconds", "left", fill={"k": "", "v": 0}).collect()
    assert rows[0].right_v is None and rows[0].right_k == "a"


def test_interval_join_bounds(spark):
    left = keyed_rows(spark, F2)
    right = keyed_rows(spark, F3_RIGHT, 100)
    out = interval_join(left, right, -1, 2)
    assert sorted((r.k, r.left_v, r.right_v) for r in out.collect()) == sorted(
        [("hello", 1, 2), ("hello", 3, 2), ("hello", 3, 4), ("hello", 7, 8),
         ("world", 2, 3), ("world", 5, 6), ("world", 9, 10)]
    )
    edge = interval_join(keyed_rows(spark, [("a", 10)]), keyed_rows(spark, [("a", 8), ("a", 9), ("a", 12), ("a", 13)], 10), -1, 2)
    assert sorted(r.right_v for r in edge.collect()) == [9, 12]
    first = [r for r in out.collect() if r.left_v == 1][0]
    assert first.result_ts == dt.datetime(1970, 1, 1, 0, 0, 0, 2000)


def test_cogroup_groups(spark):
    out = window_cogroup_summary(keyed_rows(spark, F2), keyed_rows(spark, F3_RIGHT, 100), "5 milliseconds")
    got = sorted((r.k, r.window_start.microsecond // 1000 + r.window_start.second * 1000, r.left_n, r.right_n) for r in out.collect())
    assert got == sorted([("hello", 0, 2, 2), ("hello", 5, 1, 1), ("world", 0, 1, 1), ("world", 5, 2, 1), ("world", 10, 0, 1)])


def test_pairing_rules(spark):
    # Times are milliseconds; the timeout is 10 s.
    left = keyed_rows(spark, [("a", 1), ("a", 2), ("b", 1), ("c", 1)])
    right = keyed_rows(spark, [("a", 3), ("b", 10001), ("c", 10002)], 100)
    out = timeout_pairs(left, right, 10.0, bucket_seconds=0.002)
    got = sorted(((r.k, r.left_v, r.right_v, r.status) for r in out.collect()), key=str)
    assert got == sorted(
        [("a", 1, None, "superseded"), ("a", 2, 3, "matched"), ("b", 1, 10001, "matched"),
         ("c", 1, None, "expired"), ("c", None, 10002, "expired")], key=str
    )


def test_connected_pairing_example(spark):
    left = keyed_rows(spark, [("hello", 1), ("world", 2)])
    right = keyed_rows(spark, [("hello", 2), ("world", 4), ("other", 10)], 10)
    got = sorted((r.k, r.left_v, r.right_v, r.status) for r in timeout_pairs(left, right, 10.0).collect())
    assert got == [("hello", 1, 2, "matched"), ("other", None, 10, "expired"), ("world", 2, 4, "matched")]


@pytest.mark.parametrize(
    "line, tokens",
    [(" a  b  ", ["", "a", "", "b"]), ("  ", []), ("", [""]), ("x\ty z", ["x\ty", "z"])],
)
def test_space_split(spark, line, tokens):
    got = spark.createDataFrame([(line,)], "s string").select(space_tokens("s").alias("t")).collect()[0].t
    assert got == tokens


def test_trim_strip_and_word_tokens(spark):
    # Made-up lines with control characters for the test.
    df = spark.createDataFrame([("\t a\n",), ("abc",), ("\x0bone\x0b two\r",)], "s string")
    rows = df.select(java_trim("s").alias("t"), strip_prefix("s").alias("p"), word_tokens("s").alias("w")).collect()
    assert rows[0].t == "a" and rows[1].p == "" and rows[2].w == ["one", "", "two"]


def test_function_edges(spark):
    df = spark.createDataFrame(
        [(None, bytearray(b"AB\n\xff"), ["A", None], "D"), ("A", None, [None, "A"], "A"), ("B", bytearray(), [], None)],
        "s string, b binary, tags array<string>, probe string",
    )
    rows = df.select(
        hello_simple("s").alias("hs"), hello("s").alias("h"), hello_binary("b").alias("hb"), array_has("tags", "probe").alias("ac")
    ).collect()
    assert [r.hs for r in rows] == ["Hello, null", "Hello, A", "Hello, B"]
    assert [r.h for r in rows] == [None, "Hello, A", "Hello, B"]
    assert [r.hb for r in rows] == ["Hello, 41 42 0a ff", None, "Hello, "]
    assert [r.ac for r in rows] == [False, True, False]
    nulls = spark.createDataFrame([(None, "A")], "tags array<string>, probe string")
    assert nulls.select(array_has("tags", "probe").alias("x")).collect()[0].x is False


def test_greeting_and_membership_unit_cases(spark):
    df = spark.createDataFrame([(["A", "B", "C"], p) for p in "BCD"], "a array<string>, v string")
    assert [r.x for r in df.select(array_has("a", "v").alias("x")).collect()] == [True, True, False]
    names = spark.createDataFrame([("A",), ("B",)], "s string")
    assert [r.x for r in names.select(hello("s").alias("x")).collect()] == ["Hello, A", "Hello, B"]


def test_running_min_and_max(spark):
    from eventide.operators.scan import running_agg

    df = keyed_rows(spark, [("a", 5), ("a", 3), ("a", 7), ("b", 2), ("a", 1)])
    mn = running_agg(df, ["k"], ["arrival_ts", "seq"], number_bucket("seq", 2), F.col("v"), "m", "min")
    mx = running_agg(df, ["k"], ["arrival_ts", "seq"], number_bucket("seq", 2), F.col("v"), "m", "max")
    assert sorted((r.seq, r.m) for r in mn.collect()) == [(0, 5), (1, 3), (2, 3), (3, 2), (4, 1)]
    assert sorted((r.seq, r.m) for r in mx.collect()) == [(0, 5), (1, 5), (2, 7), (3, 2), (4, 7)]


def test_window_apply_with_pandas(spark):
    from eventide.operators.windows import window_apply_pandas

    def label_sum(pdf):
        # The finisher of a window: one labelled sum.
        start = int(pdf["window_start"].iloc[0].value // 1_000_000)
        return pdf.head(1).assign(label=f"[{start}] {pdf['k'].iloc[0]}", s=int(pdf["v"].sum()))[["label", "s"]]

    out = window_apply_pandas(keyed_rows(spark, F2), "5 milliseconds", label_sum, "label string, s long", keys=["k"])
    assert sorted((r.label, r.s) for r in out.collect()) == [
        ("[0] hello", 4), ("[0] world", 2), ("[5] hello", 7), ("[5] world", 14)
    ]


def test_literal_sources(spark, tmp_path):
    from eventide.sources.text import from_values, read_text_files, sequence

    df = from_values(spark, [("word",), ("word",)], "w string")
    assert [(r.pos, r.w) for r in df.orderBy("pos").collect()] == [(0, "word"), (1, "word")]
    assert [r.id for r in sequence(spark, 1, 2).collect()] == [1, 2]
    # A made-up file with CRLF endings and no newline after the last line.
    f = tmp_path / "lines.txt"
    f.write_bytes(b"demo line 1\r\ndemo line 2\r\ndemo line 3")
    assert sorted(r.value for r in read_text_files(spark, str(f)).collect()) == [
        "demo line 1", "demo line 2", "demo line 3"
    ]


def test_ordered_fold_keeps_the_first_key(spark):
    from eventide.operators.windows import ordered_fold

    # A fold that is not a plain aggregate: keep the first key, add values.
    df = keyed_rows(spark, [("a", 2), ("b", 4), ("c", 1), ("d", 4), ("e", 1), ("f", 3)])
    df = df.withColumn("ts", F.lit(dt.datetime(2020, 1, 1, tzinfo=dt.timezone.utc)))
    rec = F.struct(F.col("k"), F.col("v").cast("long").alias("v"))
    folded = window_agg(
        df.withColumn("r", rec),
        "1 minute",
        [
            ordered_fold(
                "r",
                F.struct(F.lit(None).cast("string").alias("k"), F.lit(0).cast("long").alias("v")),
                lambda acc, r: F.struct(F.coalesce(acc["k"], r["k"]).alias("k"), (acc["v"] + r["v"]).alias("v")),
            ).alias("out")
        ],
    ).collect()[0].out
    assert (folded.k, folded.v) == ("a", 15)


def test_map_rows_pandas_forwards_every_row(spark):
    from eventide.operators.transforms import map_rows_pandas

    df = keyed_rows(spark, F1)
    out = map_rows_pandas(df.select("seq", "k", "v"), lambda it: (pdf for pdf in it), "seq long, k string, v int")
    assert sorted(tuple(r) for r in out.collect()) == sorted(tuple(r) for r in df.select("seq", "k", "v").collect())


def test_log_messages_are_parsed_or_quarantined(spark, tmp_path):
    # Made-up messages: good ones, and ones that break the format somewhere.
    good = {
        b"[2026-03-05 12:00:01] hello": ("2026-03-05 12:00:01", "hello"),
        b" \t[2024-02-29 23:59:59]   a  b\r\n": ("2024-02-29 23:59:59", "  a  b"),
        b"[2026-03-08 02:30:00] \xff": ("2026-03-08 02:30:00", "\ufffd"),
        b"[2026-01-01 00:00:00] one\ntwo": ("2026-01-01 00:00:00", "one\ntwo"),
    }
    bad = [
        None, b"", b"ok", b"[2026-03-05 12:00:01] ", b"[2026-02-29 12:00:01] x", b"[2026-03-05 24:00:00] x",
        b"[2026-03-05 12:00:60] x", b"[2026-03-05 12:00:01]x", "[\u0662026-03-05 12:00:01] x".encode(), b"x [2026-03-05 12:00:01] x",
    ]
    rows = [("t", 0, i, None if i % 2 else b"k", value) for i, value in enumerate([*good, *bad])]
    df = spark.createDataFrame(rows, "topic string, partition int, offset long, key binary, value binary")
    found = topics.parse_log(df, str(tmp_path / "log"))
    at = F.date_format("log_ts", "yyyy-MM-dd HH:mm:ss")
    assert {r.offset: (r.at, r.text) for r in found.select("offset", at.alias("at"), "text").collect()} == dict(enumerate(good.values()))
    kept = spark.read.schema(topics.LOG_COLUMNS).parquet(str(tmp_path / "log")).where("route = 'quarantine'")
    assert {(r.offset, r.key, r.value) for r in kept.collect()} == {(r[2], r[3], r[4]) for r in rows[len(good) :]}
