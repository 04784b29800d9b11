"""Mixing sources to target weights by hierarchical budgets.

The token budget flows down a tree of domains, languages and sources in
proportion to weights.  A branch cannot take more than its documents give in
``max_epochs`` passes; what it leaves goes to its siblings, and only what all
of them leave goes back to the level above.  Each leaf then takes whole seeded
epochs of its documents and, of the last epoch, the prefix that fits.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from eventide.llm.tables import staged

LEVELS = ("domain", "lang", "source")
#: Default weights of a node among its siblings, by level and name; 1 where
#: none is given.  The crawl dump is one domain, curated sources the other.
WEIGHTS = {"domain": {"crawl": 0.36, "curated": 0.64}, "lang": {"en": 0.64, "de": 0.13, "fr": 0.13, "es": 0.1}}
#: Tokens wanted per token there is, and passes over a document at most.
BUDGET, MAX_EPOCHS = 1.2, 2
#: Documents of a leaf that are put in order at once.
ROWS = 4000


def estimated_tokens(text: Column) -> Column:
    """About four bytes of UTF-8 make a token; every document has one."""
    return F.greatest(F.ceil(F.octet_length(F.coalesce(text, F.lit(""))) / F.lit(4)), F.lit(1)).cast("bigint")


def domain_of(source: Column, crawls: Sequence[str]) -> Column:
    """The domain of a source: ``crawl`` for those named, else ``curated``."""
    return F.when(source.isin(*crawls), "crawl").otherwise("curated")


def _weight(level: str, weights: dict[str, dict[str, float]]) -> Column:
    given = weights.get(level) or {}
    if not given:
        return F.lit(1.0)
    table = F.create_map(*[F.lit(x) for pair in given.items() for x in (pair[0], float(pair[1]))])
    return F.coalesce(F.try_element_at(table, F.col(level)), F.lit(1.0))


def allocate(
    leaves: DataFrame, weights: dict[str, dict[str, float]], budget: float = BUDGET, max_epochs: float = MAX_EPOCHS
) -> DataFrame:
    """Token targets of the leaves (domain, lang, source, tokens).

    At each level a node's budget is shared by water-filling: with siblings
    ordered by how many tokens they can give per weight, those that cannot
    fill their share give all they have, and the others share the rest.
    """
    level_budgets = leaves.agg(
        F.least(F.sum("tokens") * F.lit(float(budget)), F.sum("tokens") * F.lit(float(max_epochs))).alias("budget")
    )
    above: list[str] = []
    for level in LEVELS:
        path = [*above, level]
        nodes = leaves.groupBy(*path).agg((F.sum("tokens") * F.lit(float(max_epochs))).alias("most"))
        # The root's budget is one row, so this join multiplies nothing.
        nodes = nodes.join(level_budgets, above) if above else nodes.withColumn("budget", level_budgets.scalar())
        nodes = nodes.withColumn("weight", _weight(level, weights))
        siblings = W.partitionBy(*above) if above else W.partitionBy(F.lit(0))
        order = siblings.orderBy(F.try_divide("most", "weight").asc_nulls_last(), level)
        before = F.coalesce(F.sum("most").over(order.rowsBetween(W.unboundedPreceding, -1)), F.lit(0.0))
        rest = F.sum("weight").over(order.rowsBetween(0, W.unboundedFollowing))
        share = nodes.withColumn("share", F.try_divide(F.col("budget") - before, rest))
        per_weight = F.max("share").over(siblings)
        level_budgets = share.withColumn("budget", F.least("most", F.col("weight") * F.coalesce(per_weight, F.lit(0.0)))).select(*path, "budget")
        above = path
    return level_budgets.withColumnRenamed("budget", "target")


def mix(
    docs: DataFrame,
    weights: dict[str, dict[str, float]] | None = None,
    budget: float = BUDGET,
    max_epochs: float = MAX_EPOCHS,
    seed: int = 17,
    crawls: Sequence[str] = (),
    domain: Column | None = None,
    tokens: Column | None = None,
) -> DataFrame:
    """Select documents so that the leaves' tokens follow their targets.

    ``docs`` has doc_id, text, lang and source.  ``crawls`` names the sources that
    are crawl dumps; or ``domain`` gives each row's domain.  Returns its rows with the
    struct ``mix`` (domain, tokens, epoch); a document taken in several epochs
    has a row for each.  Null languages and sources are leaves of their own.
    Rows equal in id and text are taken or left together.  An input column
    ``mix`` is replaced.
    """
    key = F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col("doc_id"), F.col("text")), 1)
    leaf = F.struct(
        (domain_of(F.col("source"), crawls) if domain is None else domain).alias("domain"),
        F.coalesce("lang", F.lit("")).alias("lang"),
        F.coalesce("source", F.lit("")).alias("source"),
    )
    own = estimated_tokens(F.col("text")) if tokens is None else tokens
    slim = staged(docs.select(leaf.alias("leaf"), own.alias("tokens"), key.alias("key")).select("leaf.*", "tokens", "key"), "mixture/documents")
    leaves = staged(slim.groupBy(*LEVELS).agg(F.sum("tokens").alias("tokens"), F.count(F.lit(1)).alias("rows")), "mixture/leaves")
    epochs = F.floor(F.col("target") / F.col("tokens") + F.lit(1e-9))
    plan = (
        leaves.join(allocate(leaves, WEIGHTS if weights is None else weights, budget, max_epochs), list(LEVELS))
        .withColumn("epochs", epochs.cast("int"))
        .withColumn("left", F.greatest(F.floor(F.col("target") - F.col("epochs") * F.col("tokens")), F.lit(0)))
        .withColumn("blocks", F.ceil(F.col("rows") / F.lit(ROWS)))
        .select(*LEVELS, "epochs", "left", "blocks")
    )
    plan = staged(plan, "mixture/plan")

    # The key is the order of the last epoch.  Its blocks' sums show in which
    # block the budget ends; only there are documents added up one by one.
    block = F.floor(F.col("key") / F.lit(2.0**63) * F.col("blocks"))
    keyed = slim.join(plan, list(LEVELS)).withColumn("block", block)
    sums = keyed.groupBy(*LEVELS, "left", "block").agg(F.sum("tokens").alias("held"), F.max("key").alias("last"))
    so_far = F.sum("held").over(W.partitionBy(*LEVELS).orderBy("block"))
    ends = sums.withColumn("so_far", so_far)
    whole = ends.filter("so_far <= left").groupBy(*LEVELS).agg(F.max("last").alias("cut"))
    # One row per leaf; as a table its size is known, so the join below needn't
    # deal a large leaf's documents into one task.
    final = staged(
        ends.filter("so_far > left AND so_far - held < left").select(*LEVELS, "block", (F.col("so_far") - F.col("held")).alias("before")),
        "mixture/ends",
    )
    running = F.col("before") + F.sum("tokens").over(W.partitionBy(*LEVELS).orderBy("key").rangeBetween(W.unboundedPreceding, 0))
    part = (
        keyed.join(final, [*LEVELS, "block"])
        .withColumn("running", running)
        .filter("running <= left")
        .groupBy(*LEVELS)
        .agg(F.max("key").alias("cut"))
    )
    cuts = whole.unionByName(part).groupBy(*LEVELS).agg(F.max("cut").alias("cut"))
    chosen = staged(
        plan.join(cuts, list(LEVELS), "left").select(
            F.struct(*LEVELS).alias("_leaf"), F.col("epochs").alias("_epochs"), F.coalesce("cut", F.lit(-1)).alias("_cut")
        ),
        "mixture/cuts",
    )
    taken = F.col("_epochs") + F.when(key <= F.col("_cut"), 1).otherwise(0)
    return (
        docs.drop("mix")
        .join(chosen, leaf == F.col("_leaf"))
        .withColumn("_taken", taken)
        .filter("_taken > 0")
        .withColumn("_epoch", F.explode(F.sequence(F.lit(0), F.col("_taken") - 1)))
        .select(
            *[c for c in docs.columns if c != "mix"],
            F.struct(F.col("_leaf.domain").alias("domain"), own.alias("tokens"), F.col("_epoch").alias("epoch")).alias("mix"),
        )
    )
