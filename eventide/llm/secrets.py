"""Secrets in texts, and weak candidates confirmed by what stands near them.

Strong patterns (assigned passwords, access keys, long hexadecimal strings)
are reported as they are.  Parts of a credential that say little alone (a user
or key name, a secret-looking string, an endpoint) are reported only where a
complementary part stands close by in the same text: an interval join links
names and endpoints to secrets.

Everything is a DataFrame expression.  Spans count characters from 0, their end
excluded.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.llm.tables import staged, text_key

ASSIGNED = "(?i:(password|passwd|secret|token|api_?key))[\"']?\\x20*[:=]\\x20*[\"']?([A-Za-z0-9+/_.=-]+)"
#: Strong kinds in report order: pattern, and the group and least length that
#: a match needs.
STRONG = {
    "assign": (ASSIGNED, 2, 8),
    "access": ("AKIA[A-Z0-9]+", 0, 16),
    "hex": ("[0-9a-f]{32,}", 0, 32),
}
#: Weak kinds: a name that identifies an account, a string of mixed case and
#: digits as secrets have, and a service address.
WEAK = {
    "identifier": "(?i:\\b(?:user(?:name)?|login|account|client_?id|access_?key_?id))[\"']?\\x20*[:=]\\x20*[\"']?[A-Za-z0-9@._-]{3,}",
    "candidate": "(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*+[0-9])(?=[a-z0-9+/_-]*+[A-Z])(?=[A-Z0-9+/_-]*+[a-z])[A-Za-z0-9+/_-]{20,}+",
    "endpoint": "\\b[a-z][a-z0-9+.-]{1,9}://[A-Za-z0-9._~:@/-]{4,}",
}
KINDS = [*STRONG, *WEAK]
#: Kinds that may confirm a weak one.
COMPLEMENTS = {
    "identifier": ("candidate", "assign", "hex"),
    "candidate": ("identifier", "endpoint", "access"),
    "endpoint": ("candidate", "assign", "hex"),
}
#: Characters that may lie between complementary parts.
SCOPE = 200

SPAN = "array<struct<start:int,kind:int,end:int>>"


def match_spans(text: Column, kind: str, pattern: str, group: int = 0, least: int = 0) -> Column:
    """Leftmost non-overlapping matches of a pattern as spans, less those
    whose ``group`` is shorter than ``least``.

    The text between matches, from splitting at the same pattern, gives their
    places.
    """
    between = F.transform(F.split(text, pattern, -1), lambda x: F.length(x))
    found = F.arrays_zip(
        between.alias("gap"),
        F.transform(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), lambda x: F.length(x)).alias("size"),
        F.transform(F.regexp_extract_all(text, F.lit(pattern), F.lit(group)), lambda x: F.length(x)).alias("own"),
    )
    start = F.struct(F.lit(0).alias("at"), F.array().cast(SPAN).alias("spans"))
    number = F.lit(KINDS.index(kind))

    def add(state: Column, m: Column) -> Column:
        first = state["at"] + m["gap"]
        last = first + F.coalesce(m["size"], F.lit(0))
        span = F.array(F.struct(first.alias("start"), number.alias("kind"), last.alias("end")))
        return F.struct(
            last.alias("at"), F.when(m["own"] >= least, F.concat(state["spans"], span)).otherwise(state["spans"]).alias("spans")
        )

    return F.when(text.rlike(pattern), F.aggregate(found, start, add, lambda s: s["spans"])).otherwise(F.array().cast(SPAN))


def _listed(spans: Column) -> Column:
    """``kind:start:end`` of sorted spans, comma-joined."""
    names = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", names[s["kind"]], s["start"].cast("string"), s["end"].cast("string"))), ","
    )


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", scope: int = SCOPE) -> DataFrame:
    """Report the secrets of every text (null: empty).

    Returns ``doc_id``, the number of strong spans per kind, ``base_sha256``
    (of the strong spans' list) and ``spans``: strong ones and confirmed weak
    ones as ``kind:start:end``, by start, then kind.  Texts without secrets
    have an empty list.  A weak span inside a strong one is not reported again.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    strong = [match_spans(text, kind, *how) for kind, how in STRONG.items()]
    weak = [match_spans(text, kind, pattern) for kind, pattern in WEAK.items()]
    scanned = staged(
        docs.select(
            F.col(id_col).alias("doc_id"),
            text_key(F.col(text_col)).alias("key"),
            F.concat(*strong).alias("strong"),
            F.concat(*weak).alias("weak"),
        ),
        "secrets/scanned",
    )
    parts = (
        scanned.filter("size(weak) > 0 AND size(weak) + size(strong) > 1")
        .select("doc_id", "key", "strong", F.explode(F.concat("weak", "strong")).alias("s"))
        .select("doc_id", "key", "strong", "s.*")
    )
    covered = F.exists("strong", lambda s: (s["start"] < F.col("end")) & (s["end"] > F.col("start")))
    candidates = parts.filter((F.col("kind") >= len(STRONG)) & ~covered).drop("strong")
    # Parts meet in stretches of the text, so a text with many parts is not
    # compared pair by pair: a partner is listed under the stretches it touches,
    # a candidate under those within its scope.
    width = 4 * scope

    def stretches(first: Column, last: Column) -> Column:
        return F.explode(F.sequence(F.floor(first / width), F.floor(last / width)))

    own = candidates.withColumn("stretch", stretches(F.col("start") - scope, F.col("end") + scope)).alias("own")
    partners = parts.drop("strong").withColumn("stretch", stretches(F.col("start"), F.col("end"))).alias("partner")
    matching = [KINDS.index(a) * len(KINDS) + KINDS.index(b) for a, kinds in COMPLEMENTS.items() for b in kinds]
    confirmed = (
        own.join(
            partners,
            F.col("own.doc_id").eqNullSafe(F.col("partner.doc_id"))
            & (F.col("own.key") == F.col("partner.key"))
            & (F.col("own.stretch") == F.col("partner.stretch"))
            & (F.col("partner.start") - F.col("own.end") <= scope)
            & (F.col("own.start") - F.col("partner.end") <= scope)
            & (F.col("own.kind") * len(KINDS) + F.col("partner.kind")).isin(matching),
            "left_semi",
        )
        .groupBy(F.struct("doc_id", "key").alias("found_in"))
        .agg(F.collect_set(F.struct("start", "kind", "end")).alias("confirmed"))
    )
    joined = scanned.join(confirmed, F.struct("doc_id", "key").eqNullSafe(F.col("found_in")), "left")
    ordered = F.array_sort("strong")
    spans = F.array_sort(F.concat("strong", F.coalesce("confirmed", F.array().cast(SPAN))))

    def count(kind: str) -> Column:
        return F.size(F.filter("strong", lambda s: s["kind"] == KINDS.index(kind))).cast("bigint").alias(f"n_{kind}")

    return joined.select("doc_id", *[count(kind) for kind in STRONG], F.sha2(_listed(ordered), 256).alias("base_sha256"), _listed(spans).alias("spans"))
