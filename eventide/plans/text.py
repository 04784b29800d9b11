"""Jobs over text lines: landing, tokenising, word counts and publishing
lines as messages.

``text_lines`` holds lines read from landed files or a line stream, with
their file, a line id that rises in reading order, and the write time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.functions.text import space_tokens, strip_cr, utf8_encode
from eventide.functions.timefmt import plain_time
from eventide.operators.scan import number_bucket
from eventide.operators.windows import tumble, window_end
from eventide.operators.words import running_word_count, tokenize, word_totals as count_words
from eventide.session import run_dir
from eventide.sources.tables import read_table
from eventide.sources.topic import write_topic

# Order buckets of line ids for running word counts: lines per bucket.  A
# frequent word gets at most a few occurrences per line, so a bucket's window
# partition stays small, while the per-word carry table has one row per
# 65,536 lines.
LINE_BUCKET = 65_536

LOG_TOPIC = "text_log"
RELAY_TOPIC = "line_relay"

# DuckDB: lines trimmed of characters up to U+0020, then their tokens split at
# single whitespace characters.
TOKENS_SQL = """
WITH trimmed AS (
  SELECT line_id, ts, regexp_replace(value, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g') AS t FROM text_lines),
toks AS (SELECT line_id, ts, regexp_split_to_array(t, '[ \\t\\n\\x0B\\f\\r]') AS a FROM trimmed WHERE t <> ''),
tokens AS (SELECT line_id, ts, unnest(a) AS word, CAST(unnest(generate_series(0, len(a) - 1)) AS INTEGER) AS pos FROM toks)
"""


def lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "text_lines")


def source_text_file(spark: SparkSession, base_dir: str) -> DataFrame:
    """Land lines with their file and line identity, removing the carriage
    return of CRLF endings; written to an output table and returned from it."""
    df = lines(spark, base_dir).select("line_id", "path", "ts", strip_cr("value").alias("value"))
    out = run_dir(spark, "source_text_file")
    df.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


SOURCE_TEXT_FILE_SQL = """
SELECT line_id, path, ts, CASE WHEN suffix(value, chr(13)) THEN value[1:-2] ELSE value END AS value
FROM text_lines
"""


def flat_map_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each untrimmed line split at single spaces into one row per token."""
    df = lines(spark, base_dir)
    return tokenize(df, "value", ["line_id"], tokens=space_tokens("value"), token_name="token").select(
        "line_id", "pos", "token"
    )


FLAT_MAP_TOKENS_SQL = """
WITH s AS (SELECT line_id, value, regexp_replace(value, ' +$', '') AS body FROM text_lines),
a AS (SELECT line_id, CASE WHEN value <> '' AND body = '' THEN []::VARCHAR[] ELSE string_split(body, ' ') END AS toks FROM s)
SELECT line_id, CAST(unnest(generate_series(0, len(toks) - 1)) AS INTEGER) AS pos, unnest(toks) AS token
FROM a WHERE len(toks) > 0
"""


def word_tokens(spark: SparkSession, base_dir: str, keep: tuple[str, ...] = ("line_id",)) -> DataFrame:
    """Word tokens of all lines (trimmed, blank lines dropped, split at single
    whitespace characters)."""
    return tokenize(lines(spark, base_dir), "value", list(keep))


def word_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Running count of each word in line order, one row per token, written
    to an output folder and returned from it."""
    tokens = word_tokens(spark, base_dir)
    counted = running_word_count(tokens, ["line_id", "pos"], number_bucket("line_id", LINE_BUCKET))
    out = run_dir(spark, "word_count")
    counted.select("line_id", "pos", "word", "count").write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


WORD_COUNT_SQL = TOKENS_SQL + """
SELECT line_id, pos, word, COUNT(*) OVER (PARTITION BY word ORDER BY line_id, pos
       ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS count
FROM tokens
"""


def word_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Occurrences of each distinct word over all lines."""
    return count_words(word_tokens(spark, base_dir, keep=()))


WORD_TOTALS_SQL = TOKENS_SQL + "SELECT word, COUNT(*) AS n FROM tokens GROUP BY word"


def word_count_by_window(spark: SparkSession, base_dir: str) -> DataFrame:
    """Word frequencies per one-minute window of line write time."""
    df = tumble(lines(spark, base_dir), "1 minute", "ts")
    tokens = tokenize(df, "value", ["window_start"])
    return tokens.groupBy("window_start", "word").agg(F.count(F.lit(1)).alias("n"))


WORD_COUNT_BY_WINDOW_SQL = TOKENS_SQL + """
SELECT TIMESTAMPTZ '1970-01-01 00:00:00+00' + to_microseconds((epoch_us(ts) // 60000000) * 60000000) AS window_start,
       word, COUNT(*) AS n
FROM tokens GROUP BY 1, 2
"""


def trending_words(spark: SparkSession, base_dir: str, top: int = 10) -> DataFrame:
    """The ``top`` words of each hour whose use rose most against the hour
    before; equal rises in code-point order."""
    rows = tumble(lines(spark, base_dir), "1 hour", "ts")
    counts = tokenize(rows, "value", ["window_start"]).where("word != ''").groupBy("window_start", "word").agg(F.count(F.lit(1)).alias("n"))
    # Each count also stands as the next hour's earlier one.
    now = counts.select("window_start", "word", "n", F.lit(0).cast("bigint").alias("prev_n"))
    after = counts.select(window_end("window_start", "1 hour").alias("window_start"), "word", F.lit(0).cast("bigint").alias("n"), F.col("n").alias("prev_n"))
    both = now.unionByName(after).groupBy("window_start", "word").agg(F.sum("n").alias("n"), F.sum("prev_n").alias("prev_n"))
    place = F.row_number().over(Window.partitionBy("window_start").orderBy(F.desc(F.col("n") - F.col("prev_n")), "word"))
    ranked = both.where("n > prev_n").withColumn("place", place).where(F.col("place") <= top)
    return ranked.select(F.col("window_start").alias("hour_start"), "place", "word", "n", "prev_n")


TRENDING_WORDS_SQL = TOKENS_SQL + """
, c AS (SELECT epoch_us(ts) // 3600000000 AS h, word, count(*) AS n FROM tokens WHERE word <> '' GROUP BY 1, 2),
r AS (SELECT c.h, c.word, c.n, coalesce(p.n, 0) AS prev_n FROM c LEFT JOIN c p ON p.h = c.h - 1 AND p.word = c.word)
SELECT TIMESTAMPTZ '1970-01-01 00:00:00+00' + to_microseconds(h * 3600000000) AS hour_start,
       row_number() OVER (PARTITION BY h ORDER BY n - prev_n DESC, word)::INTEGER AS place, word, n, prev_n
FROM r WHERE n > prev_n QUALIFY place <= 10
"""


def utf8_payload(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each line encoded as a UTF-8 message payload, with its length."""
    df = lines(spark, base_dir).select("line_id", utf8_encode("value").alias("payload"))
    return df.select("line_id", "payload", F.length("payload").alias("n_bytes"))


UTF8_PAYLOAD_SQL = """
SELECT line_id, encode(value) AS payload, CAST(octet_length(encode(value)) AS INTEGER) AS n_bytes FROM text_lines
"""


def log_messages(df: DataFrame, topic: str) -> DataFrame:
    """Lines as log messages: key is the UTC write time as
    ``yyyy-MM-dd HH:mm:ss``, value is ``[time] line``."""
    t = plain_time("ts")
    return df.select(
        "line_id",
        F.lit(topic).alias("topic"),
        utf8_encode(t).alias("key"),
        utf8_encode(F.concat(F.lit("["), t, F.lit("] "), F.col("value"))).alias("value"),
    )


def log_publish(
    spark: SparkSession, base_dir: str, kafka_options: dict[str, str] | None = None
) -> DataFrame:
    """Publish every line as a log message keyed by its formatted time, with
    all replicas acknowledging; returns the messages sent."""
    messages = log_messages(lines(spark, base_dir), LOG_TOPIC)
    out = run_dir(spark, "log_publish")
    messages.write.mode("overwrite").parquet(f"{out}/sent")
    sent = spark.read.parquet(f"{out}/sent")
    write_topic(sent, path=None if kafka_options else f"{out}/topics", kafka_options=kafka_options)
    return sent


LOG_PUBLISH_SQL = """
SELECT line_id, 'text_log' AS topic, encode(strftime(ts AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S')) AS key,
       encode('[' || strftime(ts AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S') || '] ' || value) AS value
FROM text_lines
"""


SINK_TOPIC_SQL = """
SELECT line_id, 'line_relay' AS topic, encode(value) AS key, encode(value) AS value FROM text_lines
"""
