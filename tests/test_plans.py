"""Physical plans: native expressions only, no cartesian products, ordered
scans split by bucket, filters and columns pushed into the scan."""

from __future__ import annotations

import pytest

from conftest import assert_same, data_dir, rows_of
from eventide.operators.joins import timeout_pairs
from eventide.plans import connected, keyed, ordered, text
from eventide.sources.tables import read_table


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


NATIVE = {
    "window_sum": keyed.window_sum,
    "all_window_reduce": keyed.all_window_reduce,
    "running_sum": ordered.running_sum,
    "event_time_watermark": ordered.event_time_watermark,
    "event_time_timer": ordered.event_time_timer,
    "interval_join": connected.interval_join,
    "timeout_pair_join": connected.timeout_pair_join,
    "word_count_by_window": text.word_count_by_window,
}


@pytest.mark.parametrize("name", sorted(NATIVE))
def test_native_plan(spark, name):
    plan = plan_of(NATIVE[name](spark, data_dir("sf0.001")))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan, f"{name} plans {bad}"


@pytest.mark.parametrize("how", ["full", "left", "right"])
def test_pairing_holds_no_table_of_spans(spark, how):
    """Spans of a key's time are summed up in sorted order; a hash table of them
    would take as much memory as the records."""
    sides = [read_table(spark, data_dir("sf0.001"), t) for t in ("keyed_records", "paired_records")]
    assert "Aggregate" not in plan_of(timeout_pairs(*sides, 10.0, how=how))


@pytest.mark.parametrize("job", [connected.timeout_left_join, connected.timeout_right_join])
def test_outer_pairs_are_not_parted_by_status(spark, job):
    """A folder per status would have each task sort its pairs before writing.
    The side output still holds the key of every pair that timed out."""
    pairs = job(spark, data_dir("sf0.001"))
    files = pairs.inputFiles()
    assert files and not any("/status=" in f for f in files)
    expired = spark.read.parquet(f"{files[0].rpartition('/pairs/')[0]}/expired")
    assert_same(rows_of(expired), rows_of(pairs.where("status = 'expired'").select("k")))


def test_running_scan_is_not_partitioned_by_key_alone(spark):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = plan_of(ordered.running_sum(spark, data_dir("sf0.001")))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    # The records are windowed per key and bucket; only the per-bucket
    # summary is gathered per key.
    row_window = [ln for ln in plan.splitlines() if "Window [sum(_w0" in ln]
    assert row_window and all("windowspecdefinition(k#" in ln and "_bucket#" in ln.split("windowspecdefinition(")[1].split(",")[1] for ln in row_window)
    assert "Exchange hashpartitioning(k#" in plan and "_bucket#" in plan


def test_filter_and_columns_reach_the_scan(spark):
    df = keyed.filter_rows(spark, data_dir("sf0.001"))
    plan = plan_of(df)
    assert "PushedFilters: [IsNotNull(k), EqualTo(k," in plan
    proj = keyed.window_max(spark, data_dir("sf0.001"))
    assert "ReadSchema: struct<k:string,v:int,ts:timestamp>" in plan_of(proj)
