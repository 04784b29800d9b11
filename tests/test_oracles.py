"""Each batch job against the DuckDB SQL that states its result, on the
small tables and on the odd tables (nulls, copies, dirty keys)."""

from __future__ import annotations

from collections import Counter

import pytest

from conftest import assert_same, data_dir, duck, norm, rows_of, sql_rows
from eventide.plans import connected, functions, keyed, ordered, text, topics
from eventide.sources.tables import KEYED_SCHEMA

CASES = {
    "tumbling_window": (keyed.tumbling_window, keyed.TUMBLING_WINDOW_SQL),
    "window_reduce": (keyed.window_reduce, keyed.WINDOW_REDUCE_SQL),
    "window_reduce_finish": (keyed.window_reduce_finish, keyed.WINDOW_REDUCE_FINISH_SQL),
    "window_aggregate": (keyed.window_aggregate, keyed.WINDOW_AGGREGATE_SQL),
    "window_aggregate_finish": (keyed.window_aggregate_finish, keyed.WINDOW_AGGREGATE_FINISH_SQL),
    "window_sum": (keyed.window_sum, keyed.WINDOW_SUM_SQL),
    "window_max": (keyed.window_max, keyed.WINDOW_MAX_SQL),
    "window_max_by": (keyed.window_max_by, keyed.WINDOW_MAX_BY_SQL),
    "window_min": (keyed.window_min, keyed.WINDOW_MIN_SQL),
    "window_min_by": (keyed.window_min_by, keyed.WINDOW_MIN_BY_SQL),
    "window_largest_fall": (keyed.window_largest_fall, keyed.WINDOW_LARGEST_FALL_SQL),
    "window_apply": (keyed.window_apply, keyed.WINDOW_APPLY_SQL),
    "keyed_window_report": (keyed.keyed_window_report, keyed.KEYED_WINDOW_REPORT_SQL),
    "all_window_reduce": (keyed.all_window_reduce, keyed.ALL_WINDOW_REDUCE_SQL),
    "all_window_aggregate": (keyed.all_window_aggregate, keyed.ALL_WINDOW_AGGREGATE_SQL),
    "all_window_sum": (keyed.all_window_sum, keyed.ALL_WINDOW_SUM_SQL),
    "all_window_max": (keyed.all_window_max, keyed.ALL_WINDOW_MAX_SQL),
    "all_window_max_by": (keyed.all_window_max_by, keyed.ALL_WINDOW_MAX_BY_SQL),
    "all_window_min": (keyed.all_window_min, keyed.ALL_WINDOW_MIN_SQL),
    "all_window_min_by": (keyed.all_window_min_by, keyed.ALL_WINDOW_MIN_BY_SQL),
    "all_window_apply": (keyed.all_window_apply, keyed.ALL_WINDOW_APPLY_SQL),
    "all_window_process": (keyed.all_window_process, keyed.ALL_WINDOW_PROCESS_SQL),
    "map_project": (keyed.map_project, keyed.MAP_PROJECT_SQL),
    "filter_rows": (keyed.filter_rows, keyed.FILTER_ROWS_SQL),
    "row_process": (keyed.row_process, keyed.ROW_PROCESS_SQL),
    "side_output": (keyed.side_output, keyed.SIDE_OUTPUT_SQL),
    "sink_print": (keyed.sink_print, keyed.SINK_PRINT_SQL),
    "time_format": (keyed.time_format, keyed.TIME_FORMAT_SQL),
    "running_sum": (ordered.running_sum, ordered.RUNNING_SUM_SQL),
    "running_reduce": (ordered.running_reduce, ordered.RUNNING_REDUCE_SQL),
    "running_balance": (ordered.running_balance, ordered.RUNNING_BALANCE_SQL),
    "keyed_value_state": (ordered.keyed_value_state, ordered.KEYED_VALUE_STATE_SQL),
    "keyed_process": (ordered.keyed_process, ordered.KEYED_PROCESS_SQL),
    "event_time_timer": (ordered.event_time_timer, ordered.EVENT_TIME_TIMER_SQL),
    "keyed_timer_report": (ordered.keyed_timer_report, ordered.KEYED_TIMER_REPORT_SQL),
    "event_time_watermark": (ordered.event_time_watermark, ordered.EVENT_TIME_WATERMARK_SQL),
    "union_all": (connected.union_all, connected.UNION_ALL_SQL),
    "co_map": (connected.co_map, connected.CO_MAP_SQL),
    "co_flat_map": (connected.co_flat_map, connected.CO_FLAT_MAP_SQL),
    "co_flat_map_chars": (connected.co_flat_map_chars, connected.CO_FLAT_MAP_CHARS_SQL),
    "co_process": (connected.co_process, connected.CO_PROCESS_SQL),
    "keyed_co_process": (connected.keyed_co_process, connected.KEYED_CO_PROCESS_SQL),
    "window_join": (connected.window_join, connected.WINDOW_JOIN_SQL),
    "interval_join": (connected.interval_join, connected.INTERVAL_JOIN_SQL),
    "window_cogroup": (connected.window_cogroup, connected.WINDOW_COGROUP_SQL),
    "window_left_join": (connected.window_left_join, connected.WINDOW_LEFT_JOIN_SQL),
    "window_right_join": (connected.window_right_join, connected.WINDOW_RIGHT_JOIN_SQL),
    "timeout_pair_join": (connected.timeout_pair_join, connected.TIMEOUT_PAIR_JOIN_SQL),
    "timeout_left_join": (connected.timeout_left_join, connected.TIMEOUT_LEFT_JOIN_SQL),
    "timeout_right_join": (connected.timeout_right_join, connected.TIMEOUT_RIGHT_JOIN_SQL),
    "timeout_unmatched": (connected.timeout_unmatched, connected.TIMEOUT_UNMATCHED_SQL),
    "account_settlement": (connected.account_settlement, connected.ACCOUNT_SETTLEMENT_SQL),
    "source_text_file": (text.source_text_file, text.SOURCE_TEXT_FILE_SQL),
    "flat_map_tokens": (text.flat_map_tokens, text.FLAT_MAP_TOKENS_SQL),
    "word_count": (text.word_count, text.WORD_COUNT_SQL),
    "word_totals": (text.word_totals, text.WORD_TOTALS_SQL),
    "word_count_by_window": (text.word_count_by_window, text.WORD_COUNT_BY_WINDOW_SQL),
    "trending_words": (text.trending_words, text.TRENDING_WORDS_SQL),
    "utf8_payload": (text.utf8_payload, text.UTF8_PAYLOAD_SQL),
    "log_publish": (text.log_publish, text.LOG_PUBLISH_SQL),
    "topic_offset_audit": (topics.topic_offset_audit, topics.TOPIC_OFFSET_AUDIT_SQL),
    "fn_hello_simple": (functions.fn_hello_simple, functions.FN_HELLO_SIMPLE_SQL),
    "fn_hello": (functions.fn_hello, functions.FN_HELLO_SQL),
    "fn_hello_binary": (functions.fn_hello_binary, functions.FN_HELLO_BINARY_SQL),
    "fn_array_contains": (functions.fn_array_contains, functions.FN_ARRAY_CONTAINS_SQL),
    "sql_functions": (functions.sql_functions, functions.SQL_FUNCTIONS_SQL),
}


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request):
    base = data_dir(request.param)
    return base, duck(base)


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql(spark, tables, name):
    base, con = tables
    job, sql = CASES[name]
    assert_same(rows_of(job(spark, base)), sql_rows(con, sql))


def test_window_process_adds_one_processing_time(spark, tables):
    base, con = tables
    found = keyed.window_process(spark, base)
    want = con.execute(f"SELECT window_start, k, v_sum FROM ({keyed.WINDOW_SUM_SQL})")
    assert_same(rows_of(found.select("window_start", "k", "v_sum")), Counter(tuple(norm(v) for v in r) for r in want.fetchall()))
    assert found.select("processed_at").distinct().count() == 1
    assert found.where("window_end != window_start + INTERVAL 1 MINUTE").isEmpty()


def test_routed_jobs_take_an_empty_table(spark, tmp_path):
    spark.createDataFrame([], KEYED_SCHEMA).write.parquet(f"{tmp_path}/keyed_records.parquet")
    for job in (keyed.side_output, ordered.keyed_timer_report, ordered.running_balance):
        assert job(spark, str(tmp_path)).collect() == []
