"""Text expressions with the string rules of the JVM stream programs.

All are built-in Column expressions, so they run inside generated code.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters removed by a JVM String.trim(): every code point up to U+0020.
TRIM_CHARS = "".join(chr(c) for c in range(0x21))

# The JVM regex class \s: space, tab, line feed, vertical tab, form feed and
# carriage return.
WHITESPACE = "[ \\t\\n\\x0B\\f\\r]"

SPACE = " "

# Width of the "[yyyy-MM-dd HH:mm:ss] " prefix of log messages.
LOG_PREFIX_WIDTH = 22


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def java_trim(c: Column | str) -> Column:
    """Strip leading and trailing characters up to U+0020 (Spark's ``trim``
    strips only spaces)."""
    return F.btrim(_col(c), F.lit(TRIM_CHARS))


def java_split(c: Column | str, delimiter: str) -> Column:
    """Split at each match of the regex ``delimiter`` like the JVM's
    ``String.split``: trailing empty tokens are dropped, so a string made only
    of delimiters gives ``[]``, while ``""`` gives ``[""]``.  Leading and
    inner empty tokens are kept."""
    s = _col(c)
    body = F.regexp_replace(s, f"(?:{delimiter})+\\z", "")
    return (
        F.when((s != F.lit("")) & (body == F.lit("")), F.array().cast("array<string>"))
        .otherwise(F.split(body, delimiter, -1))
    )


def strip_prefix(c: Column | str, width: int = LOG_PREFIX_WIDTH) -> Column:
    """Drop the first ``width`` code points; shorter text gives ``""``."""
    return F.substring(_col(c), width + 1, 2147483647)


def strip_cr(c: Column | str) -> Column:
    """Remove one trailing carriage return (the CR of a CRLF ending)."""
    return F.regexp_replace(_col(c), "\\r\\z", "")


def utf8_decode(c: Column | str) -> Column:
    """Decode UTF-8 bytes, replacing each invalid sequence by U+FFFD."""
    return F.make_valid_utf8(_col(c).cast("string"))


def utf8_encode(c: Column | str) -> Column:
    """The UTF-8 bytes of a string."""
    return _col(c).cast("binary")


def word_tokens(c: Column | str) -> Column:
    """Tokens of a line for word counting: trim, then split at each single
    whitespace character.  Callers drop lines that are empty after the trim."""
    return java_split(java_trim(c), WHITESPACE)


def space_tokens(c: Column | str) -> Column:
    """Tokens of an untrimmed line split at single spaces only."""
    return java_split(c, SPACE)
