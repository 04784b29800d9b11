"""Jobs that apply the greeting and membership functions to argument rows,
through the DataFrame API (with type checks) and through SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventide.functions.greetings import (
    checked_array_has,
    checked_hello,
    checked_hello_binary,
    hello_simple,
    register_sql_functions,
)
from eventide.sources.tables import read_table


def fn_inputs(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "fn_inputs")


def fn_hello_simple(spark: SparkSession, base_dir: str) -> DataFrame:
    """Greet each name; a missing name is greeted as ``null``."""
    df = fn_inputs(spark, base_dir)
    return df.select("row_id", hello_simple("s").alias("greeting"))


FN_HELLO_SIMPLE_SQL = "SELECT row_id, 'Hello, ' || coalesce(s, 'null') AS greeting FROM fn_inputs"


def fn_hello(spark: SparkSession, base_dir: str) -> DataFrame:
    """Greet each name; a missing name gives a missing greeting."""
    df = fn_inputs(spark, base_dir)
    return df.select("row_id", checked_hello(df, "s").alias("greeting"))


FN_HELLO_SQL = "SELECT row_id, 'Hello, ' || s AS greeting FROM fn_inputs"


def fn_hello_binary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Greet raw bytes shown as space-separated lower-case hex."""
    df = fn_inputs(spark, base_dir)
    return df.select("row_id", checked_hello_binary(df, "b").alias("greeting"))


FN_HELLO_BINARY_SQL = """
SELECT row_id, 'Hello, ' || regexp_replace(lower(hex(b)), '(..)', '\\1 ', 'g')[1:-2] AS greeting
FROM fn_inputs WHERE b IS NULL OR octet_length(b) > 0
UNION ALL SELECT row_id, 'Hello, ' AS greeting FROM fn_inputs WHERE octet_length(b) = 0
"""


def fn_array_contains(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether each list holds the probe value; never null."""
    df = fn_inputs(spark, base_dir)
    return df.select("row_id", checked_array_has(df, "tags", "probe").alias("found"))


FN_ARRAY_CONTAINS_SQL = """
SELECT row_id, coalesce(list_contains(list_filter(tags, lambda x: x IS NOT NULL), probe), false) AS found
FROM fn_inputs
"""


def sql_functions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Register the four functions for SQL and call them over all argument
    rows."""
    register_sql_functions(spark)
    fn_inputs(spark, base_dir).createOrReplaceTempView("eventide_fn_inputs")
    return spark.sql(
        "SELECT row_id, hello(s) AS hello, hello_simple(s) AS hello_simple, "
        "hello_binary(b) AS hello_binary, array_has(tags, probe) AS array_has "
        "FROM eventide_fn_inputs"
    )


SQL_FUNCTIONS_SQL = """
SELECT row_id, 'Hello, ' || s AS hello, 'Hello, ' || coalesce(s, 'null') AS hello_simple,
       CASE WHEN b IS NULL THEN NULL WHEN octet_length(b) = 0 THEN 'Hello, '
            ELSE 'Hello, ' || regexp_replace(lower(hex(b)), '(..)', '\\1 ', 'g')[1:-2] END AS hello_binary,
       coalesce(list_contains(list_filter(tags, lambda x: x IS NOT NULL), probe), false) AS array_has
FROM fn_inputs
"""
