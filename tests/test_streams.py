"""Streaming jobs on input split into several files, run in two parts with a
restart from the checkpoint in between, against the batch jobs."""

from __future__ import annotations

import os
import re
import tempfile
from collections import Counter, defaultdict
from datetime import timedelta, timezone

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from conftest import assert_same, data_dir, norm, rows_of
from eventide.plans import connected, keyed, ordered, streams, text, topics, window_streams
from eventide.sources.topic import stream_options
from eventide.streaming.batches import read_last


def split_files(table: str, order: list[str], parts: int = 4) -> list[str]:
    """Write ``table`` of the odd tables, sorted by ``order``, as ``parts``
    files with rising modification times; return their paths."""
    data = pq.read_table(os.path.join(data_dir("odd"), f"{table}.parquet"))
    data = data.take(pc.sort_indices(data, sort_keys=[(c, "ascending") for c in order]))
    folder = tempfile.mkdtemp(prefix=f"stream-{table}-")
    step = -(-data.num_rows // parts)
    paths = []
    for i in range(parts):
        path = os.path.join(folder, f"part-{i:03d}.parquet")
        pq.write_table(data.slice(i * step, step), path)
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))
        paths.append(path)
    return paths


def staged(paths: list[str], upto: int) -> str:
    """A source folder holding the first ``upto`` files (hard links)."""
    folder = os.path.join(os.path.dirname(paths[0]), "source")
    os.makedirs(folder, exist_ok=True)
    for p in paths[:upto]:
        target = os.path.join(folder, os.path.basename(p))
        if not os.path.exists(target):
            os.link(p, target)
            st = os.stat(p)
            os.utime(target, (st.st_atime, st.st_mtime))
    return folder


def two_runs(job, paths, **kwargs):
    work = tempfile.mkdtemp(prefix="stream-work-")
    job(source=staged(paths, 2), work=work, max_files_per_trigger=1, **kwargs.get("first", {}))
    return job(source=staged(paths, len(paths)), work=work, max_files_per_trigger=1, **kwargs.get("second", {}))


def test_running_sum_stream_restarts_exactly(spark):
    paths = split_files("keyed_records", ["arrival_ts", "seq"])
    out = two_runs(lambda **kw: streams.running_sum_stream_job(spark, **kw), paths)
    assert_same(rows_of(out), rows_of(ordered.running_sum(spark, data_dir("odd"))))


def test_word_count_stream_restarts_exactly(spark):
    paths = split_files("text_lines", ["line_id"])
    out = two_runs(lambda **kw: streams.word_count_stream_job(spark, **kw), paths)
    assert_same(rows_of(out.select("line_id", "pos", "word", "count")), rows_of(text.word_count(spark, data_dir("odd"))))


def test_word_totals_stream_upserts(spark):
    paths = split_files("text_lines", ["line_id"])
    out = two_runs(lambda **kw: streams.word_totals_stream_job(spark, **kw), paths)
    assert_same(rows_of(out.select("word", "n")), rows_of(text.word_totals(spark, data_dir("odd"))))


def test_line_stream_lands_every_line_once(spark):
    paths = split_files("text_lines", ["line_id"])
    out = two_runs(lambda **kw: streams.source_line_stream_job(spark, **kw), paths)
    assert_same(rows_of(out), rows_of(text.source_text_file(spark, data_dir("odd"))))


def test_log_word_count_stream_restarts_exactly(spark):
    paths = split_files("topic_records", ["timestamp", "partition", "offset"])
    out = two_runs(lambda **kw: streams.log_word_count_job(spark, **kw), paths)
    assert_same(rows_of(out), rows_of(topics.log_word_count_batch(spark, data_dir("odd"))))


def _late_free_windows(spark):
    rows = sorted(
        spark.read.parquet(os.path.join(data_dir("odd"), "keyed_records.parquet"))
        .where("k IS NOT NULL AND v IS NOT NULL AND ts IS NOT NULL")
        .select("k", "v", F.unix_micros("ts").alias("t"), "arrival_ts", "seq")
        .collect(),
        key=lambda r: (r.arrival_ts, r.seq),
    )
    on_time, total = Counter(), Counter()
    seen = None
    for r in rows:
        w = r.t // 60_000_000
        late = seen is not None and seen >= (w + 1) * 60_000_000
        total[(w, r.k)] += 1
        if not late:
            on_time[(w, r.k)] += 1
        seen = r.t if seen is None else max(seen, r.t)
    return on_time, total


def test_window_sum_stream_counts_on_time_rows(spark):
    paths = split_files("keyed_records", ["arrival_ts", "seq"])
    out = two_runs(
        lambda **kw: window_streams.window_sum_stream_job(spark, **kw), paths, first={"end": False}, second={"end": True}
    )
    got = {(r.w, r.k): r.n for r in out.select((F.unix_micros("window_start") / 60_000_000).cast("long").alias("w"), "k", "n").collect()}
    on_time, total = _late_free_windows(spark)
    for key, n in on_time.items():
        assert key in got and n <= got[key] <= total[key]
    assert set(got) <= set(total)


def test_timer_stream_fires_every_timer_once(spark):
    paths = split_files("keyed_records", ["arrival_ts", "seq"])
    out = two_runs(
        lambda **kw: streams.event_time_timer_stream_job(spark, **kw), paths, first={"end": False}, second={"end": True}
    )
    got = out.collect()
    expected = {(r.k, r.fire_ms) for r in ordered.event_time_timer(spark, data_dir("odd")).collect()}
    assert {(r.k, r.fire_ms) for r in got} == expected and len(got) == len(expected)
    per_key = defaultdict(list)
    for r in got:
        per_key[r.k].append(r["count"])
    assert all(sorted(c) == list(range(1, len(c) + 1)) for c in per_key.values())


def scattered(table: str, parts: int = 4) -> str:
    """The table's rows dealt over files by sequence number, so that every file
    but the first holds rows far behind the newest."""
    return staged(split_files(table, ["v", "seq"], parts), parts)


def on_time_files(table: str, parts: int = 4) -> str:
    return staged(split_files(table, ["ts", "seq"], parts), parts)


def fresh() -> str:
    return tempfile.mkdtemp(prefix="stream-work-")


def test_late_rows_still_fire_their_timers(spark):
    out = streams.event_time_timer_stream_job(spark, scattered("keyed_records"), fresh(), 1, end=True)
    expected = rows_of(ordered.event_time_timer(spark, data_dir("odd")).select("k", "fire_ms"))
    assert_same(rows_of(out.select("k", "fire_ms")), expected)


@pytest.mark.parametrize("job", [window_streams.window_sum_stream_job, streams.event_time_timer_stream_job])
def test_an_ended_job_takes_no_more_input(spark, job):
    paths = split_files("keyed_records", ["ts", "seq"])
    work = fresh()
    job(spark, staged(paths, 2), work)
    job(spark, staged(paths, 4), work, end=True)
    with pytest.raises(RuntimeError, match="new work folder"):
        job(spark, staged(paths, 4), work)


def test_stream_joins_find_all_pairs_on_time(spark):
    left, right = on_time_files("keyed_records", 2), on_time_files("paired_records", 2)
    for job, batch in (
        (window_streams.window_join_stream_job, connected.window_join),
        (window_streams.interval_join_stream_job, connected.interval_join),
    ):
        want = rows_of(batch(spark, data_dir("odd")))
        # Both inputs advance together, so no row is behind by ten seconds.
        assert want and not rows_of(job(spark, left, right, fresh(), 1)) - want
        assert_same(rows_of(job(spark, left, right, fresh())), want)


def test_interval_stream_goes_on_and_keeps_only_recent_rows(spark):
    want, work = rows_of(connected.interval_join(spark, data_dir("odd"))), fresh()
    left, right = (split_files(t, ["ts", "seq"]) for t in ("keyed_records", "paired_records"))
    for parts in (2, 4):
        out = window_streams.interval_join_stream_job(spark, staged(left, parts), staged(right, parts), work, 1)
    assert_same(rows_of(out), want)
    waiting = read_last(spark, f"{work}/waiting", window_streams.INTERVAL_ROWS, 1000)
    tops = [spark.read.parquet(source).where("k IS NOT NULL").agg(F.max("ts")).first()[0] for source in (staged(left, 4), staged(right, 4))]
    oldest = waiting.agg(F.min("ts")).first()[0]
    assert min(tops) - timedelta(seconds=10, milliseconds=2) <= oldest


def test_windows_of_two_streams_equal_batch_on_time(spark):
    base = data_dir("odd")
    left, right = on_time_files("keyed_records", 2), on_time_files("paired_records", 2)
    for job, batch in (
        (window_streams.window_cogroup_stream_job, connected.window_cogroup),
        (window_streams.window_right_join_stream_job, connected.window_right_join),
    ):
        assert_same(rows_of(job(spark, left, right, fresh(), 1, end=True)), rows_of(batch(spark, base)))
    joined = window_streams.window_join_stream_job(spark, left, right, fresh(), 1, delay="1 millisecond")
    assert_same(rows_of(joined), rows_of(connected.window_join(spark, base)))


def test_late_right_rows_count_wholly_or_not(spark):
    """However late rows are, no right row comes out both padded and paired,
    or twice in a pair."""
    out = window_streams.window_right_join_stream_job(
        spark, scattered("keyed_records"), scattered("paired_records"), fresh(), 1, end=True
    )
    got, want = rows_of(out), rows_of(connected.window_right_join(spark, data_dir("odd")))
    paired = {r for r in got if r[1] is not None}
    assert all(got[r] <= want[r] for r in paired)
    assert not {r[4] for r in paired} & {r[4] for r in got if r[1] is None}


def test_window_report_stream_equals_batch_on_time(spark):
    paths = split_files("keyed_records", ["ts", "seq"])
    out = two_runs(lambda **kw: window_streams.keyed_window_report_stream_job(spark, **kw), paths, second={"end": True})
    assert_same(rows_of(out), rows_of(keyed.keyed_window_report(spark, data_dir("odd"))))


def test_pair_stream_equals_batch_for_any_files(spark):
    base = data_dir("odd")
    want = rows_of(connected.timeout_pair_join(spark, base))
    for parts in (1, 3):
        left, right = on_time_files("keyed_records", parts), on_time_files("paired_records", parts)
        assert_same(rows_of(streams.timeout_pair_join_stream_job(spark, left, right, fresh(), 1, end=True)), want)


def test_pair_stream_loses_no_late_row(spark):
    out = streams.timeout_pair_join_stream_job(
        spark, scattered("keyed_records"), scattered("paired_records"), fresh(), 1, end=True
    )
    for side, table in (("left_seq", "keyed_records"), ("right_seq", "paired_records")):
        rows = spark.read.parquet(os.path.join(data_dir("odd"), f"{table}.parquet")).where("k IS NOT NULL AND ts IS NOT NULL")
        assert_same(rows_of(out.where(f"{side} IS NOT NULL").select(side)), rows_of(rows.select("seq")))


def one_partition_files() -> list[str]:
    """The application log's records, a file for each topic partition, and a
    replay of the first file at the end."""
    data = pq.read_table(os.path.join(data_dir("odd"), "topic_records.parquet"))
    folder = tempfile.mkdtemp(prefix="stream-topic-")
    kinds = sorted(set(data.column("partition").to_pylist()))
    paths = []
    for i, kind in enumerate([*kinds, kinds[0]]):
        paths.append(os.path.join(folder, f"part-{i:03d}.parquet"))
        pq.write_table(data.filter(pc.equal(data.column("partition"), kind)), paths[-1])
        os.utime(paths[-1], (1_700_000_000 + i, 1_700_000_000 + i))
    return paths


def test_relay_delivers_every_record_once(spark):
    out = two_runs(lambda **kw: streams.topic_relay_job(spark, **kw), one_partition_files())
    records = topics.records(spark, data_dir("odd")).where("topic = 'svc_app_log' AND value IS NOT NULL")
    assert_same(rows_of(out.select("src_partition", "src_offset")), rows_of(records.select("partition", "offset")))
    assert out.where("key != value").isEmpty()


def test_log_words_count_no_replay(spark):
    out = two_runs(lambda **kw: streams.log_word_count_job(spark, **kw), one_partition_files())
    totals = out.groupBy("word").agg(F.max("count").alias("n"), F.count(F.lit(1)).alias("rows"))
    assert totals.where("n != rows").isEmpty()
    assert_same(rows_of(totals.select("word", "n")), rows_of(topics.log_word_totals(spark, data_dir("odd")).select("word", "n")))


def test_log_chain_counts_every_line_once(spark):
    paths = split_files("text_lines", ["line_id"])
    out = two_runs(lambda **kw: streams.publish_relay_count_job(spark, **kw), paths)
    want = Counter()
    for r in spark.read.parquet(os.path.join(data_dir("odd"), "text_lines.parquet")).collect():
        body = ("[2026-01-01 00:00:00] " + r.value).strip("".join(map(chr, range(33))))[22:]
        want.update(re.split("[ \t\n\x0b\f\r]", body) if body else [])
    assert {r.word: r.n for r in out.collect()} == want


def test_tail_leaves_out_the_backlog_by_offset(spark):
    paths = one_partition_files()
    rows = {(r.partition, r.offset): r for r in topics.records(spark, data_dir("odd")).where("topic = 'svc_app_log'").collect()}
    start = sorted(r.timestamp for r in rows.values())[len(rows) // 2]
    last = {}
    for (partition, offset), r in rows.items():
        if r.timestamp < start:
            last[partition] = max(last.get(partition, -1), offset)
    want = {k: r.value.decode("utf-8", "replace") for k, r in rows.items() if r.value is not None and k[1] > last.get(k[0], -1)}
    folder = staged(paths, len(paths))
    at = start.astimezone(timezone.utc)
    found = streams.topic_tail_job(spark, folder, fresh(), at=at, max_files_per_trigger=1).collect()
    assert len(found) == len(want) and {(r.partition, r.offset): r.value for r in found} == want
    assert streams.topic_tail_job(spark, folder, fresh()).isEmpty()
    first = {p: o for p, o in rows if (p, o) in want}
    found = streams.topic_tail_job(spark, folder, fresh(), start=first).collect()
    assert {(r.partition, r.offset) for r in found} == {k for k, r in rows.items() if r.value is not None and k[1] >= first.get(k[0], 0)}


def test_tail_goes_on_from_its_checkpoint(spark):
    paths = one_partition_files()
    work = fresh()
    # Everything there at the first run is backlog; what comes later is not.
    assert streams.topic_tail_job(spark, staged(paths[:1], 1), work).isEmpty()
    out = streams.topic_tail_job(spark, staged(paths, len(paths)), work)
    records = topics.records(spark, data_dir("odd")).where("topic = 'svc_app_log' AND value IS NOT NULL")
    backlog = spark.read.parquet(paths[0]).select("partition").distinct()
    assert_same(rows_of(out.select("partition", "offset")), rows_of(records.join(backlog, "partition", "left_anti").select("partition", "offset")))


def test_topic_sinks_write_every_message(spark):
    base = data_dir("odd")
    lines = streams.sink_topic(spark, base)
    want = spark.read.parquet(os.path.join(base, "text_lines.parquet")).select("line_id", F.col("value").cast("binary").alias("value"))
    assert_same(rows_of(lines.select("line_id", "value")), rows_of(want))
    assert lines.where("key != value").isEmpty()


def test_many_versions_are_compacted(spark):
    table = fresh() + "/t"
    for v in range(34):
        rows = spark.createDataFrame([(f"k{v % 5}", v), (f"own{v}", v)], "word string, n long")
        streams.upsert_by_key(spark, rows, table, "word", v)
    got = dict(tuple(r) for r in streams.read_keyed_table(spark, table).collect())
    assert got == {f"k{v % 5}": v for v in range(34)} | {f"own{v}": v for v in range(34)}
    assert len(os.listdir(table)) < 25


def test_topic_options_keep_the_callers_start():
    options = stream_options(["a", "b"], {"startingOffsets": "latest", "kafka.bootstrap.servers": "host:1"})
    assert options["startingOffsets"] == "latest" and options["subscribe"] == "a,b"
    assert stream_options(["a"], {})["startingOffsets"] == "earliest"


def test_upsert_replay_rebuilds_the_same_version(spark):
    table = tempfile.mkdtemp(prefix="keyed-table-") + "/t"
    first = spark.createDataFrame([("a", 1), ("b", 2)], "word string, n long")
    second = spark.createDataFrame([("b", 5), ("c", 1)], "word string, n long")
    streams.upsert_by_key(spark, first, table, "word", 0)
    streams.upsert_by_key(spark, second, table, "word", 1)
    # The second micro-batch is delivered again after a failure.
    streams.upsert_by_key(spark, second, table, "word", 1)
    got = sorted(tuple(r) for r in streams.read_keyed_table(spark, table).collect())
    assert got == [("a", 1), ("b", 5), ("c", 1)]


def alarm_walk(rows: list[tuple], quiet: int) -> Counter:
    """Alarms of (k, ts, seq) rows taken one by one, with a timer per key."""
    clock, newest, waiting, fired = 0, {}, {}, Counter()
    for k, ts, seq in rows:
        clock = max(clock, ts)
        for key in [key for key, (at, _) in waiting.items() if clock > at + quiet]:
            fired[(key, *waiting.pop(key))] += 1
        if ts > newest.get(k, -1):
            newest[k] = ts
            waiting[k] = (ts, seq)
            if clock > ts + quiet:
                fired[(k, *waiting.pop(k))] += 1
    return fired + Counter((key, *alarm) for key, alarm in waiting.items())


def arrived(spark, condition: str) -> list:
    rows = spark.read.parquet(os.path.join(data_dir("odd"), "keyed_records.parquet")).where(condition)
    return sorted(rows.select("*", F.unix_micros("ts").alias("us")).collect(), key=lambda r: (r.arrival_ts, r.seq))


def test_alarms_equal_a_walk_for_any_files(spark):
    """Later records cancel alarms, late ones don't, and silent keys are found
    by the clock of others; also across a restart."""
    walked = alarm_walk([(r.k, r.us, r.seq) for r in arrived(spark, "k IS NOT NULL AND ts IS NOT NULL")], 600_000_000)
    for parts in (1, 5):
        paths = split_files("keyed_records", ["arrival_ts", "seq"], parts)
        out = two_runs(lambda **kw: streams.silence_alarm_job(spark, **kw), paths, second={"end": True}) if parts > 1 else (
            streams.silence_alarm_job(spark, staged(paths, 1), fresh(), end=True)
        )
        assert_same(rows_of(out.select("k", F.unix_micros("last_ts"), "last_seq")), walked)


def test_closed_windows_reach_a_function_once(spark):
    """Windows without late records hold exactly their records; late ones count
    or not, and no window comes out twice."""
    held, late, newest = defaultdict(list), set(), 0
    for r in arrived(spark, "k IS NOT NULL AND ts IS NOT NULL AND v IS NOT NULL"):
        window = (r.us // 3_600_000_000, r.k)
        held[window].append((r.seq, r.v, r.us))
        if newest >= (window[0] + 1) * 3_600_000_000:
            late.add(window)
        newest = max(newest, r.us)
    paths = split_files("keyed_records", ["arrival_ts", "seq"], 5)

    def job(**kw):
        return window_streams.closed_windows_job(spark, size="1 hour", function=window_streams.pause_profile, schema=window_streams.PROFILE, **kw)

    rows = two_runs(job, paths, second={"end": True}).select((F.unix_micros("window_start") / 3_600_000_000).cast("long"), "k", "seqs", "v_median", "longest_pause_ms").collect()
    found = {(r[0], r[1]): tuple(r[2:]) for r in rows}
    assert len(found) == len(rows)
    exact = {w: window_streams.pause_profile(h) for w, h in held.items() if w not in late}
    assert len(exact) > 100 and {w: found[w] for w in exact} == exact


def test_current_values_of_any_arrival_order(spark):
    """The highest offset of a key wins although its records come in any order
    and again; a deletion holds; messages without key stand apart, once."""
    records = topics.records(spark, data_dir("odd")).collect()
    newest = {}
    for r in records:
        if r.key is not None:
            place = (r.topic, r.partition, bytes(r.key))
            newest[place] = max(newest.get(place, r), r, key=lambda x: x.offset)
    want = Counter((*p, r.offset, bytes(r.value), norm(r.timestamp)) for p, r in newest.items() if r.value is not None)
    for order in (["offset"], ["value", "offset"]):
        out, nameless = two_runs(lambda **kw: streams.topic_current_values_job(spark, **kw), split_files("topic_records", order))
        assert_same(rows_of(out), want)
        assert_same(rows_of(nameless.select("topic", "partition", "offset")), Counter((r.topic, r.partition, r.offset) for r in records if r.key is None))


def test_readers_see_a_batch_in_all_outputs_or_none(spark):
    """A batch whose last output wasn't written stays unseen in all of them."""
    paths, work = split_files("topic_records", ["offset"]), fresh()
    current, nameless = streams.topic_current_values_job(spark, staged(paths, 2), work, 1)
    before = rows_of(current), rows_of(nameless)
    row = spark.createDataFrame([(("t", 0, b"k"), 1, b"v", None)], "id struct<topic: string, partition: int, key: binary>, offset long, value binary, timestamp timestamp")
    streams.upsert_by_key(spark, row, f"{work}/current", "id", 2)
    assert tuple(rows_of(t) for t in streams.read_current_values(spark, work)) == before
    streams.commit_batch(spark, work, 2)
    assert streams.read_current_values(spark, work)[0].where("topic = 't'").count() == 1


def test_offsets_seen_stay_small(spark):
    """Replays count once over many batches, and the files kept don't grow."""
    seen, files = fresh() + "/seen", {}
    for batch in range(40):
        rows = [("t", batch % 2, o) for o in range(batch * 50, batch * 50 + 80)] + [("t", 0, 7)]
        new = streams.new_records(spark.createDataFrame(rows, "topic string, partition int, offset long"), batch, seen, ["topic", "partition", "offset"])
        before = {("t", b % 2, o) for b in range(batch) for o in [*range(b * 50, b * 50 + 80)]} | ({("t", 0, 7)} if batch else set())
        assert {tuple(r) for r in new.collect()} == set(rows) - before
        files[batch] = sum(len(os.listdir(os.path.join(seen, d))) for d in os.listdir(seen))
    assert files[39] <= 2 * files[19]


def test_a_silent_input_does_not_hold_the_pairing_back(spark):
    """With one input silent, its partner's records come out before the end."""
    left = split_files("keyed_records", ["ts", "seq"], 6)
    right = staged(split_files("paired_records", ["ts", "seq"], 40), 1)
    held = streams.timeout_pair_join_stream_job(spark, staged(left, 6), right, fresh(), 1)
    moving = streams.timeout_pair_join_stream_job(spark, staged(left, 6), right, fresh(), 1, idle_ms=3_600_000)
    assert moving.count() > 2 * held.count()
