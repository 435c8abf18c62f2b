"""Merkle manifest of a dataset: one root digest, and for every row a proof that it belongs to it.

The rows of a group are the leaves of a binary tree in a fixed order, and the
groups' roots are the leaves of the tree above them. Whoever has the root can
check any single row with a few dozen digests, without the rest of the data.

Levels are built with windows over runs of at most 1,024 neighbouring nodes.
The first row below a node carries the node's digest; the digest of its sibling
stands a fixed number of rows before or after it. The tops of the runs are the
nodes of the next pass, so no group is ever gathered in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridspill.llm.ordering import number_rows
from gridspill.sources.store import cut_lineage

# Levels built per pass; a run has two to the power of this many nodes.
LEVELS = 10

STEPS = "array<struct<left:string,right:string>>"


def combine(*digests: Column) -> Column:
    """SHA-256 of the concatenated inputs, as lowercase hex."""
    return F.sha2(F.concat(*digests), 256)


def leaf_digest(*columns: str | Column) -> Column:
    """Digest of a row's values.

    Each value counts as its length in UTF-8 bytes, a colon and the value, a missing one
    as ``-``, so no two different rows are read alike.
    """
    values = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    return combine(*(F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-"))
                     for v in values))


def fold(leaf: Column, proof: Column) -> Column:
    """The root that a leaf digest and its proof lead to."""
    return F.aggregate(proof, leaf, lambda node, step: combine(step["left"], node, step["right"]))


def siblings(proof: Column) -> Column:
    """All digests of a proof, one after the other."""
    return F.array_join(F.transform(proof, lambda step: F.concat(step["left"], step["right"])), "")


def _climb(nodes: DataFrame, levels: int) -> DataFrame:
    """Build ``levels`` levels over ``nodes(group, position, size, digest)``.

    Adds ``block``, the number of the node's run, ``top``, the digest above the run
    (on its first row only), and ``steps``, the siblings on the way there.
    """
    run = Window.partitionBy("__group", "block").orderBy("position")
    so_far = run.rowsBetween(Window.unboundedPreceding, 0)
    rows = nodes.withColumn("block", F.shiftright("position", levels)).withColumn("top", F.col("digest"))
    for level in range(levels):
        apart = 1 << level
        first = F.col("position").bitwiseAND(apart - 1) == 0
        right = F.col("position").bitwiseAND(apart) != 0
        # A group with a single node left is complete. A last node without a sibling is hashed alone.
        open_ = F.col("size") > apart
        beside = F.when(right, F.lag("top", apart).over(run)).otherwise(
            F.coalesce(F.lead("top", apart).over(run), F.lit("")))
        rows = rows.withColumn("__beside", F.when(open_ & first, beside))
        rows = rows.withColumn(f"__{level}", F.last("__beside", ignorenulls=True).over(so_far))
        rows = rows.withColumn("top", F.when(~open_, F.col("top"))
                               .when(first & ~right, combine(F.col("top"), F.col("__beside"))))
    steps = []
    for level in range(levels):
        right, beside = F.col("position").bitwiseAND(1 << level) != 0, F.col(f"__{level}")
        steps.append(F.when(beside.isNotNull(), F.struct(
            F.when(right, beside).otherwise("").alias("left"), F.when(right, "").otherwise(beside).alias("right"))))
    return rows.withColumn("steps", F.array_compact(F.array(*steps)).cast(STEPS)).drop(
        "__beside", *(f"__{level}" for level in range(levels)))


def _passes(nodes: DataFrame, levels: int) -> list[DataFrame]:
    """``nodes`` and the tops of their runs, pass by pass, down to one node per group."""
    passes = [nodes]
    while len(passes) == 1 or (passes[-1].agg(F.max("size")).first()[0] or 0) > 1:
        tops = _climb(passes[-1], levels).where(F.col("position").bitwiseAND((1 << levels) - 1) == 0)
        passes.append(cut_lineage(tops.select(
            "__group", F.col("block").alias("position"),
            F.shiftright(F.col("size") + ((1 << levels) - 1), levels).alias("size"), F.col("top").alias("digest"))))
    return passes


def _attach(passes: list[DataFrame], above: DataFrame, levels: int) -> DataFrame:
    """Carry what ``above`` knows of the last pass's nodes down to the first pass's rows.

    ``above`` has ``__group``, ``position``, ``__above`` (the steps from that node up) and any other columns.
    """
    carried = [c for c in above.columns if c not in ("__group", "position", "__above")]
    for nodes in reversed(passes[:-1]):
        above = above.select("__group", F.col("position").alias("block"), "__above", *carried)
        above = (_climb(nodes, levels).drop("top").join(above, ["__group", "block"])
                 .withColumn("__above", F.concat("steps", "__above")).drop("steps", "block"))
    return above


def build_manifest(rows: DataFrame, leaf: str, group: str, order: str, levels: int = LEVELS) -> DataFrame:
    """Add ``subroot``, ``root`` and ``proof`` to ``rows``, whose column ``leaf`` holds their digests.

    Within each value of the text column ``group`` leaves ascend by ``order``, then by digest;
    groups ascend by their name's bytes. A missing group is a group of its own, and comes
    first, as does a missing ``order``. A repeated row is a leaf each time. ``proof`` lists
    the siblings on the way from the leaf to the root, each to the ``left`` or the ``right``.
    An empty table has no rows and no root.
    """
    renamed = rows.select(F.struct(*rows.columns).alias("__source"), F.col(order).alias("__order"),
                          F.col(leaf).alias("digest"),
                          F.coalesce(F.concat(F.lit("="), group), F.lit("")).alias("__group"))
    leaves = _passes(number_rows(cut_lineage(renamed), "__group", ["__order", "digest"]), levels)
    tops = leaves[-1].select(F.lit("").alias("__group"), F.col("__group").alias("__name"), "digest")
    groups = _passes(number_rows(tops, "__group", ["__name"]), levels)
    root = groups[-1].select("__group", "position", F.col("digest").alias("root"), F.array().cast(STEPS).alias("__above"))
    above = _attach(groups, root, levels).select(
        F.col("__name").alias("__group"), F.lit(0).cast("long").alias("position"),
        F.col("digest").alias("subroot"), "root", "__above")
    return _attach(leaves, above, levels).select("__source.*", "subroot", "root", F.col("__above").alias("proof"))
