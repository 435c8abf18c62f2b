"""Sums over every subtree of a tree given as a table, by contracting it in parallel.

Each round *rakes* the leaves, adding their sums to their parents, and
*compresses* chains: of the nodes with a single child, about every second one
is bypassed. That halves long chains, so a conversation of a million turns takes
some twenty rounds, not a million. Bypassed nodes are expanded again in reverse order,
when the sums of the nodes below them are known.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridspill.sources.store import cut_lineage


def _coin(turn: int, bits: int) -> Column:
    """Whether a node may be bypassed in a round.

    The bits of its depth pick every second node of an untouched chain, then every second of those
    that are left; after as many rounds as a depth has bits, a hash decides.
    """
    if turn < bits:
        return F.shiftright("depth", turn).bitwiseAND(1) == 1
    return F.xxhash64("node", F.lit(turn)).bitwiseAND(1) == 1


def subtree_sums(tree: DataFrame, values: Sequence[str]) -> DataFrame:
    """``(node, *values)``, each value summed over the node and all nodes below it.

    ``tree`` has ``node`` (unique), ``parent`` (null for a root), ``depth`` and the
    values. The values of a node's children are combined per task, so a node may have any number of them.
    """
    kids = tree.where("parent IS NOT NULL").groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_kids"))
    # A live node holds the sums of what was raked into it, and in over_* those of the nodes bypassed above it.
    live = cut_lineage(tree.select("node", "parent", "depth", *values, *(F.lit(0).cast("long").alias(f"over_{v}")
                                                                        for v in values))
                       .join(kids, "node", "left").fillna(0, ["n_kids"]))
    bits = (live.agg(F.max("depth")).first()[0] or 0).bit_length()
    raked, bypassed = [], []
    while not live.isEmpty():
        coin, leaf = _coin(len(raked), bits), F.col("n_kids") == 0
        below = live.where("parent IS NOT NULL").groupBy(F.col("parent").alias("node")).agg(
            F.count_if(leaf).alias("n_raked"), F.max(F.when(~leaf, F.col("node"))).alias("child"),
            F.bool_or(~leaf & coin).alias("child_coin"),
            *(F.sum(F.when(leaf, F.col(v) + F.col(f"over_{v}")).otherwise(0)).alias(f"add_{v}") for v in values),
            *(F.max(F.when(~leaf, F.col(f"over_{v}"))).alias(f"child_{v}") for v in values))
        raked.append(live.where(leaf).select("node", *values))
        rest = live.where(~leaf).join(below, "node").withColumn("n_kids", F.col("n_kids") - F.col("n_raked"))
        rest = cut_lineage(rest.withColumns({v: F.col(v) + F.col(f"add_{v}") for v in values}).withColumn(
            "bypass", (F.col("n_kids") == 1) & F.col("parent").isNotNull() & coin & ~F.col("child_coin")))
        cut = rest.where("bypass")
        bypassed.append(cut.select("node", "child", *((F.col(v) + F.col(f"child_{v}")).alias(v) for v in values)))
        moved = cut.select(F.col("child").alias("node"), F.col("parent").alias("up"),
                           *((F.col(v) + F.col(f"over_{v}")).alias(f"more_{v}") for v in values))
        live = cut_lineage(rest.where("NOT bypass").join(moved, "node", "left").select(
            "node", F.coalesce("up", "parent").alias("parent"), "depth", "n_kids", *values,
            *((F.col(f"over_{v}") + F.coalesce(f"more_{v}", F.lit(0))).alias(f"over_{v}") for v in values)))
    known = None
    for leaves, cut in zip(reversed(raked), reversed(bypassed)):
        if known is None:
            known = leaves
            continue
        lower = known.select(F.col("node").alias("child"), *(F.col(v).alias(f"below_{v}") for v in values))
        opened = cut.join(lower, "child").select("node", *((F.col(v) + F.col(f"below_{v}")).alias(v) for v in values))
        known = known.unionByName(leaves).unionByName(cut_lineage(opened))
    return live.select("node", *values) if known is None else known
