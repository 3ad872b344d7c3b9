"""Mix sources to target weights within a token budget.

The sources are leaves of a tree such as domain, language, source. The budget flows
from the root: each node gives every child its weighted share. A child that cannot use
its share leaves the rest to its siblings, and only what no sibling can use goes back to
the node above. Each leaf then spends its budget on whole passes over its documents and
on a prefix of one more pass in seeded order.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tillroll.staging import materialize

#: High bits of the order hash that form a bin; a leaf's prefix ends inside one bin.
BIN_BITS = 14
UNKNOWN = "unknown"
#: Names the weight of all values that have none of their own.
OTHERS = "*"


def word_count(text: Column) -> Column:
    """Number of words, the default measure of tokens; NULL has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"\S+")), F.lit(0)).cast("long")


def _weight(level: str, weights: Mapping[str, float]) -> Column:
    named = {value: weight for value, weight in weights.items() if value != OTHERS}
    out = F.lit(float(weights.get(OTHERS, min(named.values(), default=1.0))))
    for value, weight in sorted(named.items()):
        out = F.when(F.col(level) == value, float(weight)).otherwise(out)
    return out


def leaf_budgets(
    leaves: DataFrame, levels: Sequence[str], weights: Mapping[str, Mapping[str, float]], budget: float, max_epochs: float
) -> DataFrame:
    """Add ``budget`` to leaves with ``tokens``: what each may spend, at most ``max_epochs`` passes.

    Values without a weight weigh as much as ``OTHERS``, by default as the smallest weight given for their
    level, or 1 where the level has none. A leaf's weight counts among its siblings only.
    """
    granted = leaves.agg(F.lit(float(budget)).alias("budget"))
    for depth in range(1, len(levels) + 1):
        above, own = list(levels[: depth - 1]), list(levels[:depth])
        nodes = leaves.groupBy(*own).agg((F.sum("tokens") * float(max_epochs)).alias("room"))
        nodes = nodes.withColumn("weight", _weight(own[-1], weights.get(own[-1], {})))
        nodes = nodes.join(granted, above) if above else nodes.crossJoin(F.broadcast(granted))
        siblings = Window.partitionBy(*(above or [F.lit(0)]))
        by_need = siblings.orderBy(F.col("room") / F.nullif("weight", F.lit(0.0)).alias("need"), own[-1])
        # Children fill up in the order of room per weight until the rest can take its full share.
        left = F.col("budget") - (F.sum("room").over(by_need) - F.col("room"))
        to_serve = F.sum("weight").over(by_need.rowsBetween(0, Window.unboundedFollowing))
        full = F.col("room") * to_serve <= left * F.col("weight")
        nodes = nodes.withColumn("full", F.coalesce(full, F.lit(False)))
        spent = F.sum(F.when(F.col("full"), F.col("room")).otherwise(0.0)).over(siblings)
        sharing = F.sum(F.when(F.col("full"), 0.0).otherwise(F.col("weight"))).over(siblings)
        share = F.col("weight") * (F.col("budget") - spent) / F.nullif(sharing, F.lit(0.0))
        granted = nodes.select(
            *own, F.when(F.col("full"), F.col("room")).otherwise(F.coalesce(share, F.lit(0.0))).alias("budget")
        )
    return leaves.join(granted, list(levels))


def mix_sources(
    docs: DataFrame,
    levels: Sequence[str],
    weights: Mapping[str, Mapping[str, float]],
    budget: float | None = None,
    max_epochs: float = 4.0,
    seed: int = 11,
) -> DataFrame:
    """Select documents for each leaf's budget: ``(doc_id, epoch, tokens, *levels)``.

    ``docs`` has ``(doc_id, tokens, *levels)``. The budget defaults to all tokens there are.
    A document appears once per epoch in which it is used. NULL in a level counts as
    ``unknown``. A leaf never exceeds its budget: its last prefix ends before the document that
    would. Leaves without tokens and documents without an id are left out, and rows that repeat
    an id are used together. Other columns are ignored, and an empty table gives no rows.
    """
    rows = docs.filter(F.col("doc_id").isNotNull()).select(
        "doc_id", F.coalesce("tokens", F.lit(0)).alias("tokens"), *[F.coalesce(F.col(c).cast("string"), F.lit(UNKNOWN)).alias(c) for c in levels]
    )
    rows = materialize(rows, "mix-rows")
    leaves = materialize(rows.groupBy(*levels).agg(F.sum("tokens").alias("tokens")), "mix-leaves")
    total = budget if budget is not None else leaves.agg(F.coalesce(F.sum("tokens"), F.lit(0))).first()[0]
    passes = F.floor(F.col("budget") / F.col("tokens") + 1e-9)
    plan = materialize(
        leaf_budgets(leaves.filter("tokens > 0"), levels, weights, total, max_epochs).select(
            *levels, passes.alias("passes"), (F.col("budget") - passes * F.col("tokens")).alias("rest")
        ),
        "mix-plan",
    )
    order = F.xxhash64(F.lit(seed), "passes", "doc_id")
    placed = rows.join(plan, list(levels)).withColumn("at", order).withColumn("bin", F.shiftright("at", 64 - BIN_BITS))
    bins = placed.groupBy(*levels, "rest", "bin").agg(F.sum("tokens").alias("tokens"))
    running = Window.partitionBy(*levels).orderBy("bin")
    ends = (
        bins.withColumn("before", F.sum("tokens").over(running) - F.col("tokens"))
        .filter(F.col("before") <= F.col("rest"))
        .groupBy(*levels)
        .agg(F.max_by(F.struct("bin", "before"), "bin").alias("last"))
        .select(*levels, F.col("last.bin").alias("last_bin"), F.col("last.before").alias("before"))
    )
    ends = materialize(ends, "mix-ends")
    within = Window.partitionBy(*levels).orderBy("at", "doc_id")
    border = (
        placed.join(ends, list(levels))
        .filter(F.col("bin") == F.col("last_bin"))
        .withColumn("used", F.col("before") + F.sum("tokens").over(within))
        .filter(F.col("used") <= F.col("rest"))
        .groupBy(*levels)
        .agg(F.max(F.struct("at", "doc_id")).alias("last_row"))
    )
    cut = materialize(ends.join(border, list(levels), "left").join(plan, list(levels)), "mix-cuts")
    chosen = rows.join(cut, list(levels)).withColumn("at", order)
    own_bin = F.shiftright("at", 64 - BIN_BITS)
    in_prefix = (own_bin < F.col("last_bin")) | (
        (own_bin == F.col("last_bin")) & F.coalesce(F.struct("at", "doc_id") <= F.col("last_row"), F.lit(False))
    )
    times = F.col("passes") + in_prefix.cast("int")
    return (
        chosen.withColumn("times", times.cast("int"))
        .filter("times > 0")
        .select("doc_id", F.explode(F.sequence(F.lit(0), F.col("times") - 1)).alias("epoch"), "tokens", *levels)
    )
