"""Jobs over two keyed streams: unions, connected per-side maps, window and
interval joins, co-groups and the one-to-one timeout pairing.

Left (side 1) is ``keyed_records``; right (side 2) is ``paired_records``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.timefmt import epoch_ms
from eventide.operators.joins import (
    interval_join as keyed_interval_join,
    timeout_pairs,
    window_cogroup_summary,
    window_join as keyed_window_join,
    window_outer_join,
)
from eventide.operators.scan import reset_count, time_bucket
from eventide.operators.transforms import code_points, union_all as union_frames
from eventide.session import run_dir
from eventide.sources.tables import read_table

JOIN_WINDOW = "5 milliseconds"
INTERVAL_LOWER_MS = -1
INTERVAL_UPPER_MS = 2
PAIR_TIMEOUT_SECONDS = 10.0
# Span of event time that one task numbers of a key's records.
ACCOUNT_BUCKET_SECONDS = 10


def _sides(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, base_dir, "keyed_records"), read_table(spark, base_dir, "paired_records")


def _keyed_timed(df: DataFrame) -> DataFrame:
    return df.where(F.col("k").isNotNull() & F.col("ts").isNotNull())


# ------------------------------------------------------ unions and co-maps


def union_all(spark: SparkSession, base_dir: str) -> DataFrame:
    """Both streams merged into one, every row kept."""
    left, right = _sides(spark, base_dir)
    return union_frames(left, right)


UNION_ALL_SQL = "SELECT * FROM keyed_records UNION ALL SELECT * FROM paired_records"


def _co_label(spark: SparkSession, base_dir: str, first: str, second: str) -> DataFrame:
    left, right = _sides(spark, base_dir)

    def side(df: DataFrame, prefix: str) -> DataFrame:
        return df.where(F.col("k").isNotNull()).select(
            "seq", F.concat(F.lit(prefix), F.col("k")).alias("label"), "v"
        )

    return side(left, first).unionByName(side(right, second))


def co_map(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each stream mapped by its own function into one output; the key is
    tagged with the side."""
    return _co_label(spark, base_dir, "map1 : ", "map2 : ")


CO_MAP_SQL = """
SELECT seq, 'map1 : ' || k AS label, v FROM keyed_records WHERE k IS NOT NULL
UNION ALL SELECT seq, 'map2 : ' || k, v FROM paired_records WHERE k IS NOT NULL
"""


def co_flat_map(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each stream flat-mapped by its own function (one output per record
    here) into one output."""
    return _co_label(spark, base_dir, "flatMap1 : ", "flatMap2 : ")


CO_FLAT_MAP_SQL = """
SELECT seq, 'flatMap1 : ' || k AS label, v FROM keyed_records WHERE k IS NOT NULL
UNION ALL SELECT seq, 'flatMap2 : ' || k, v FROM paired_records WHERE k IS NOT NULL
"""


def co_flat_map_chars(spark: SparkSession, base_dir: str) -> DataFrame:
    """Both streams' keys exploded into one row per code point."""
    left, right = _sides(spark, base_dir)

    def side(df: DataFrame, n: int) -> DataFrame:
        return df.select(
            F.lit(n).alias("side"), "seq", F.posexplode(code_points("k")).alias("pos", "ch")
        )

    return side(left, 1).unionByName(side(right, 2))


CO_FLAT_MAP_CHARS_SQL = """
SELECT side, seq, CAST(i - 1 AS INTEGER) AS pos, chars[i] AS ch FROM (
  SELECT side, seq, chars, unnest(generate_series(1, len(chars))) AS i FROM (
    SELECT 1 AS side, seq, regexp_extract_all(k, '(?s).') AS chars FROM keyed_records WHERE k <> ''
    UNION ALL
    SELECT 2 AS side, seq, regexp_extract_all(k, '(?s).') AS chars FROM paired_records WHERE k <> ''))
"""


def _process_label(n: int) -> Column:
    return F.concat(
        F.lit(f"processElement{n} : "),
        F.coalesce(F.col("k"), F.lit("null")),
        F.lit("_"),
        epoch_ms("ts").cast("string"),
    )


def co_process(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-side processing that reads each record's event time into a
    label; no shuffle."""
    left, right = _sides(spark, base_dir)

    def side(df: DataFrame, n: int) -> DataFrame:
        return df.where(F.col("ts").isNotNull()).select("seq", _process_label(n).alias("label"), "v")

    return side(left, 1).unionByName(side(right, 2))


CO_PROCESS_SQL = """
SELECT seq, 'processElement1 : ' || coalesce(k, 'null') || '_' || epoch_ms(ts) AS label, v
FROM keyed_records WHERE ts IS NOT NULL
UNION ALL
SELECT seq, 'processElement2 : ' || coalesce(k, 'null') || '_' || epoch_ms(ts), v
FROM paired_records WHERE ts IS NOT NULL
"""


def keyed_co_process(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-side processing of the two streams connected by key.  The label
    needs no state, so the streams are not shuffled by key."""
    left, right = _sides(spark, base_dir)

    def side(df: DataFrame, n: int) -> DataFrame:
        return _keyed_timed(df).select("seq", "k", _process_label(n).alias("label"), "v")

    return side(left, 1).unionByName(side(right, 2))


KEYED_CO_PROCESS_SQL = """
SELECT seq, k, 'processElement1 : ' || k || '_' || epoch_ms(ts) AS label, v
FROM keyed_records WHERE k IS NOT NULL AND ts IS NOT NULL
UNION ALL
SELECT seq, k, 'processElement2 : ' || k || '_' || epoch_ms(ts), v
FROM paired_records WHERE k IS NOT NULL AND ts IS NOT NULL
"""


# ------------------------------------------------------------------- joins

# DuckDB: both sides with their 5 ms window number.
_JOIN_SIDES_SQL = """
WITH l AS (SELECT seq, k, v, ts, epoch_us(ts) // 5000 AS w FROM keyed_records
           WHERE k IS NOT NULL AND ts IS NOT NULL),
     r AS (SELECT seq, k, v, ts, epoch_us(ts) // 5000 AS w FROM paired_records
           WHERE k IS NOT NULL AND ts IS NOT NULL)
"""

_EPOCH_SQL = "TIMESTAMPTZ '1970-01-01 00:00:00+00'"


def window_join(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every left-right pair with the same key in the same 5 ms window."""
    left, right = _sides(spark, base_dir)
    out = keyed_window_join(_keyed_timed(left), _keyed_timed(right), JOIN_WINDOW)
    return out.select("window_start", "k", "left_seq", "left_v", "right_seq", "right_v")


WINDOW_JOIN_SQL = _JOIN_SIDES_SQL + f"""
SELECT {_EPOCH_SQL} + to_microseconds(l.w * 5000) AS window_start, l.k,
       l.seq AS left_seq, l.v AS left_v, r.seq AS right_seq, r.v AS right_v
FROM l JOIN r ON l.k = r.k AND l.w = r.w
"""


def interval_join(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pairs with equal keys where the right event time lies from 1 ms before
    to 2 ms after the left one, with the later of the two times."""
    left, right = _sides(spark, base_dir)
    out = keyed_interval_join(
        _keyed_timed(left), _keyed_timed(right), INTERVAL_LOWER_MS, INTERVAL_UPPER_MS
    )
    return out.select("k", "left_seq", "left_v", "right_seq", "right_v", "result_ts")


INTERVAL_JOIN_SQL = _JOIN_SIDES_SQL + """
SELECT l.k, l.seq AS left_seq, l.v AS left_v, r.seq AS right_seq, r.v AS right_v,
       greatest(l.ts, r.ts) AS result_ts
FROM l JOIN r ON l.k = r.k
 AND epoch_us(r.ts) BETWEEN epoch_us(l.ts) - 1000 AND epoch_us(l.ts) + 2000
"""


def window_cogroup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per key and 5 ms window with rows on either side: each side's row
    count and value sum."""
    left, right = _sides(spark, base_dir)
    return window_cogroup_summary(_keyed_timed(left), _keyed_timed(right), JOIN_WINDOW)


WINDOW_COGROUP_SQL = _JOIN_SIDES_SQL + f"""
, la AS (SELECT k, w, COUNT(*) AS n, CAST(coalesce(SUM(v), 0) AS BIGINT) AS s FROM l GROUP BY 1, 2),
  ra AS (SELECT k, w, COUNT(*) AS n, CAST(coalesce(SUM(v), 0) AS BIGINT) AS s FROM r GROUP BY 1, 2)
SELECT coalesce(la.k, ra.k) AS k, {_EPOCH_SQL} + to_microseconds(coalesce(la.w, ra.w) * 5000) AS window_start,
       coalesce(la.n, 0) AS left_n, coalesce(ra.n, 0) AS right_n,
       coalesce(la.s, 0) AS left_v_sum, coalesce(ra.s, 0) AS right_v_sum
FROM la FULL OUTER JOIN ra ON la.k = ra.k AND la.w = ra.w
"""

_PAD = {"k": "", "v": 0}


def window_left_join(spark: SparkSession, base_dir: str) -> DataFrame:
    """Left outer join per key and 5 ms window; a missing right side is
    padded with an empty key and a zero value."""
    left, right = _sides(spark, base_dir)
    return window_outer_join(_keyed_timed(left), _keyed_timed(right), JOIN_WINDOW, "left", fill=_PAD)


WINDOW_LEFT_JOIN_SQL = _JOIN_SIDES_SQL + f"""
SELECT {_EPOCH_SQL} + to_microseconds(l.w * 5000) AS window_start,
       l.seq AS left_seq, l.k AS left_k, l.v AS left_v, r.seq AS right_seq,
       CASE WHEN r.seq IS NULL THEN '' ELSE r.k END AS right_k,
       CASE WHEN r.seq IS NULL THEN 0 ELSE r.v END AS right_v
FROM l LEFT JOIN r ON l.k = r.k AND l.w = r.w
"""


def window_right_join(spark: SparkSession, base_dir: str) -> DataFrame:
    """Right outer join per key and 5 ms window; a missing left side is
    padded with an empty key and a zero value."""
    left, right = _sides(spark, base_dir)
    return window_outer_join(_keyed_timed(left), _keyed_timed(right), JOIN_WINDOW, "right", fill=_PAD)


WINDOW_RIGHT_JOIN_SQL = _JOIN_SIDES_SQL + f"""
SELECT {_EPOCH_SQL} + to_microseconds(r.w * 5000) AS window_start,
       l.seq AS left_seq, CASE WHEN l.seq IS NULL THEN '' ELSE l.k END AS left_k,
       CASE WHEN l.seq IS NULL THEN 0 ELSE l.v END AS left_v,
       r.seq AS right_seq, r.k AS right_k, r.v AS right_v
FROM l RIGHT JOIN r ON l.k = r.k AND l.w = r.w
"""


def timeout_pair_join(spark: SparkSession, base_dir: str) -> DataFrame:
    """One-to-one pairing of left and right records per key within 10 s;
    every record appears once as matched, superseded or expired."""
    left, right = _sides(spark, base_dir)
    return timeout_pairs(_keyed_timed(left), _keyed_timed(right), PAIR_TIMEOUT_SECONDS)


def _outer_pairs(spark: SparkSession, base_dir: str, how: str) -> DataFrame:
    """One side of the pairing, and a side output ``expired`` with the keys of
    its records that timed out.  The pairing is computed once and written as it
    comes: a folder per status would need every task's pairs sorted once more."""
    left, right = _sides(spark, base_dir)
    out = run_dir(spark, f"timeout_{how}_join")
    found = timeout_pairs(_keyed_timed(left), _keyed_timed(right), PAIR_TIMEOUT_SECONDS, how=how)
    found.write.parquet(f"{out}/pairs")
    pairs = spark.read.schema(found.schema).parquet(f"{out}/pairs")
    pairs.where("status = 'expired'").select("k").write.parquet(f"{out}/expired")
    return pairs


def timeout_left_join(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every left record of the pairing, with its partner if one came within
    10 s."""
    return _outer_pairs(spark, base_dir, "left")


def timeout_right_join(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every right record of the pairing, with its partner if one came within
    10 s."""
    return _outer_pairs(spark, base_dir, "right")


def timeout_unmatched(spark: SparkSession, base_dir: str) -> DataFrame:
    """The side output of the pairing: key, side and sequence number of each
    record whose pairing timed out."""
    pairs = timeout_pair_join(spark, base_dir).where(F.col("status") == "expired")
    return pairs.select(
        "k",
        F.when(F.col("left_seq").isNotNull(), F.lit("left")).otherwise(F.lit("right")).alias("side"),
        F.coalesce("left_seq", "right_seq").alias("seq"),
    )


def account_settlement(spark: SparkSession, base_dir: str) -> DataFrame:
    """Keyed state that is cleared: left records add to their key's account, and
    each right record settles and empties it.

    One row per right record with the account it settled, and one per key whose
    account is still open at the end."""
    left, right = (_keyed_timed(side).select("k", "ts", "seq", "v") for side in _sides(spark, base_dir))
    rows = left.withColumn("side", F.lit(0)).unionByName(right.withColumn("side", F.lit(1)))
    settles = F.col("side") == 1
    bucket = time_bucket("ts", ACCOUNT_BUCKET_SECONDS)
    numbered = reset_count(rows, ["k"], ["ts", "side", "seq"], bucket, settles, "account")
    accounts = numbered.groupBy("k", "account").agg(
        F.max(F.when(settles, F.col("seq"))).alias("right_seq"),
        F.max(F.when(settles, F.col("v"))).alias("right_v"),
        F.count_if(~settles).alias("n"),
        F.coalesce(F.sum(F.when(~settles, F.col("v").cast("bigint"))), F.lit(0)).alias("v_sum"),
        F.min(F.when(~settles, F.col("ts"))).alias("opened_ts"),
    )
    return accounts.drop("account")


ACCOUNT_SETTLEMENT_SQL = """
WITH u AS (SELECT k, ts, 0 AS side, seq, v FROM keyed_records UNION ALL SELECT k, ts, 1, seq, v FROM paired_records),
a AS (SELECT *, coalesce(sum(side) OVER (PARTITION BY k ORDER BY ts, side, seq
             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS account
      FROM u WHERE k IS NOT NULL AND ts IS NOT NULL)
SELECT k, max(seq) FILTER (side = 1) AS right_seq, max(v) FILTER (side = 1) AS right_v, count(*) FILTER (side = 0) AS n,
       coalesce(sum(v) FILTER (side = 0), 0)::BIGINT AS v_sum, min(ts) FILTER (side = 0) AS opened_ts
FROM a GROUP BY k, account
"""

# DuckDB: the pairing walk written with window functions over whole keys.
_PAIRS_SQL = """
WITH u AS (
  SELECT k, epoch_us(ts) AS t, 0 AS side, seq, v FROM keyed_records WHERE k IS NOT NULL AND ts IS NOT NULL
  UNION ALL
  SELECT k, epoch_us(ts) AS t, 1 AS side, seq, v FROM paired_records WHERE k IS NOT NULL AND ts IS NOT NULL),
o AS (SELECT *, row_number() OVER w AS rn, lag(side) OVER w AS p_side, lag(t) OVER w AS p_t,
             lead(side) OVER w AS n_side, lead(t) OVER w AS n_t, lead(seq) OVER w AS n_seq, lead(v) OVER w AS n_v
      FROM u WINDOW w AS (PARTITION BY k ORDER BY t, side, seq)),
b AS (SELECT *, CASE WHEN p_side IS NOT NULL AND p_side <> side AND t - p_t <= 10000000 THEN NULL ELSE rn END AS brk FROM o),
c AS (SELECT *, max(brk) OVER (PARTITION BY k ORDER BY rn
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS start FROM b),
d AS (SELECT *, (rn - start) % 2 AS odd,
             coalesce(n_side <> side AND n_t - t <= 10000000, false) AS m,
             coalesce(n_side = side AND n_t - t <= 10000000, false) AS sup FROM c),
pairs AS (
SELECT k,
       CASE WHEN side = 0 THEN seq WHEN m THEN n_seq END AS left_seq,
       CASE WHEN side = 0 THEN v WHEN m THEN n_v END AS left_v,
       CASE WHEN side = 1 THEN seq WHEN m THEN n_seq END AS right_seq,
       CASE WHEN side = 1 THEN v WHEN m THEN n_v END AS right_v,
       CASE WHEN m THEN 'matched' WHEN sup THEN 'superseded' ELSE 'expired' END AS status
FROM d WHERE odd = 0)
"""

TIMEOUT_PAIR_JOIN_SQL = _PAIRS_SQL + "SELECT * FROM pairs"

TIMEOUT_LEFT_JOIN_SQL = _PAIRS_SQL + "SELECT * FROM pairs WHERE left_seq IS NOT NULL"

TIMEOUT_RIGHT_JOIN_SQL = _PAIRS_SQL + "SELECT * FROM pairs WHERE right_seq IS NOT NULL"

TIMEOUT_UNMATCHED_SQL = _PAIRS_SQL + """
SELECT k, CASE WHEN left_seq IS NOT NULL THEN 'left' ELSE 'right' END AS side,
       coalesce(left_seq, right_seq) AS seq
FROM pairs WHERE status = 'expired'
"""
