"""Greeting and list-membership functions, for the DataFrame API and SQL.

The DataFrame forms check argument types against the schema before a plan is
built, so a wrong type fails before any row is read.  The SQL forms are SQL
functions whose bodies Catalyst inlines into generated code; Spark SQL's
implicit casts apply to them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

GREETING = "Hello, "


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def hello_simple(c: Column | str) -> Column:
    """``Hello, <s>``; a null name gives the text ``Hello, null``."""
    return F.concat(F.lit(GREETING), F.coalesce(_col(c), F.lit("null")))


def hello(c: Column | str) -> Column:
    """``Hello, <s>``; a null name gives null."""
    return F.concat(F.lit(GREETING), _col(c))


def hello_binary(c: Column | str) -> Column:
    """``Hello, `` then each byte as two lower-case hex digits, separated by
    single spaces; null gives null."""
    hexed = F.lower(F.hex(_col(c)))
    return F.concat(F.lit(GREETING), F.regexp_replace(hexed, "(..)(?=.)", "$1 "))


def array_has(items: Column | str, value: Column | str) -> Column:
    """True exactly when a non-null element equals ``value``; never null.

    A null list, an empty list or a null value give false, and null elements
    neither match nor make the answer null."""
    return F.coalesce(F.array_contains(_col(items), _col(value)), F.lit(False))


def _field_type(df: DataFrame, name: str) -> T.DataType:
    return df.schema[name].dataType


def _is_text(t: T.DataType) -> bool:
    return isinstance(t, (T.StringType, T.CharType, T.VarcharType))


def checked_hello(df: DataFrame, name: str) -> Column:
    """``hello`` on column ``name`` after checking it holds text."""
    t = _field_type(df, name)
    if not _is_text(t):
        raise TypeError(f"hello takes a text argument, got {t.simpleString()}")
    return hello(name)


def checked_hello_binary(df: DataFrame, name: str) -> Column:
    """``hello_binary`` on column ``name`` after checking it holds bytes."""
    t = _field_type(df, name)
    if not isinstance(t, T.BinaryType):
        raise TypeError(f"hello_binary takes a binary argument, got {t.simpleString()}")
    return hello_binary(name)


def checked_array_has(df: DataFrame, items: str, value: str) -> Column:
    """``array_has`` after checking that ``items`` is a list whose element type
    equals the type of ``value`` and is orderable."""
    at, vt = _field_type(df, items), _field_type(df, value)
    if not isinstance(at, T.ArrayType):
        raise TypeError(f"array_has takes a list first, got {at.simpleString()}")
    if isinstance(at.elementType, (T.MapType,)) or at.elementType != vt:
        raise TypeError(
            "array_has needs a list of the value's type, got "
            f"{at.simpleString()} and {vt.simpleString()}"
        )
    return array_has(items, value)


# Name, parameters, result type, body, and help text of each SQL function.
SQL_FUNCTIONS = (
    (
        "hello",
        "s STRING",
        "STRING",
        "concat('Hello, ', s)",
        "hello(str) - Returns 'Hello, ' followed by str; null gives null. "
        "Usage: SELECT hello('A') returns 'Hello, A'.",
    ),
    (
        "hello_simple",
        "s STRING",
        "STRING",
        "concat('Hello, ', coalesce(s, 'null'))",
        "hello_simple(str) - Returns 'Hello, ' followed by str; null gives "
        "'Hello, null'. Usage: SELECT hello_simple('A') returns 'Hello, A'.",
    ),
    (
        "hello_binary",
        "b BINARY",
        "STRING",
        "concat('Hello, ', regexp_replace(lower(hex(b)), '(..)(?=.)', '$1 '))",
        "hello_binary(bin) - Returns 'Hello, ' followed by the bytes as "
        "space-separated lower-case hex; null gives null. "
        "Usage: SELECT hello_binary(X'41420AFF') returns 'Hello, 41 42 0a ff'.",
    ),
    (
        "array_has",
        "a ARRAY<STRING>, v STRING",
        "BOOLEAN",
        "coalesce(array_contains(a, v), false)",
        "array_has(list, value) - Returns true if a non-null element of list "
        "equals value, else false; never null. "
        "Usage: SELECT array_has(array('A','B','C'), 'B') returns true.",
    ),
)


def register_sql_functions(spark: SparkSession) -> list[str]:
    """Make the functions callable from SQL in this session.

    Refuses to shadow a built-in or other non-SQL function of the same name;
    a SQL function left by an earlier registration is replaced."""
    names = []
    for name, params, returns, body, doc in SQL_FUNCTIONS:
        if spark.catalog.functionExists(name):
            existing = spark.catalog.getFunction(name)
            if not existing.className.startswith("sqlFunction"):
                raise ValueError(f"{name} would shadow the function {existing.className}")
        comment = doc.replace("'", "\\'")
        spark.sql(
            f"CREATE OR REPLACE TEMPORARY FUNCTION {name}({params}) "
            f"RETURNS {returns} COMMENT '{comment}' RETURN {body}"
        )
        names.append(name)
    return names
