"""Type checks of the DataFrame forms and registration of the SQL forms."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from eventide.functions.greetings import (
    SQL_FUNCTIONS,
    checked_array_has,
    checked_hello,
    checked_hello_binary,
    register_sql_functions,
)
from eventide.functions.timefmt import iso_local_time, plain_time


def test_wrong_argument_types_are_rejected_before_running(spark):
    df = spark.createDataFrame([(1, [1], 1.0, "x")], "i int, ai array<int>, d double, s string")
    with pytest.raises(TypeError):
        checked_hello(df, "i")
    with pytest.raises(TypeError):
        checked_hello_binary(df, "s")
    with pytest.raises(TypeError):
        checked_array_has(df, "ai", "d")
    with pytest.raises(TypeError):
        checked_array_has(df, "s", "s")


def test_sql_functions_are_registered_with_help(spark):
    names = register_sql_functions(spark)
    assert names == ["hello", "hello_simple", "hello_binary", "array_has"]
    for name in names:
        text = " ".join(r[0] for r in spark.sql(f"DESCRIBE FUNCTION EXTENDED {name}").collect())
        assert "Usage" in text, text
    row = spark.sql(
        "SELECT hello('A') AS a, hello_simple(NULL) AS b, hello_binary(X'41420AFF') AS c, "
        "array_has(array('A', NULL), 'D') AS d, array_has(array(NULL, 'A'), 'A') AS e"
    ).collect()[0]
    assert tuple(row) == ("Hello, A", "Hello, null", "Hello, 41 42 0a ff", False, True)
    # Built-ins keep their own meaning.
    assert spark.sql("SELECT array_contains(array('A', NULL), 'D') AS x").collect()[0].x is None


def test_each_sql_function_has_a_description():
    assert all("Usage" in doc for *_, doc in SQL_FUNCTIONS)


def test_times_are_utc_in_any_session_zone(spark):
    # 02:30 UTC that day falls into the hour New York skips for summer time.
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        ts = F.timestamp_micros(F.lit(1_772_937_000_250_000))
        row = spark.range(1).select(plain_time(ts), iso_local_time(ts), plain_time(F.lit(None).cast("timestamp"))).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert tuple(row) == ("2026-03-08 02:30:00", "2026-03-08T02:30:00.25", None)
