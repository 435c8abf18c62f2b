"""Prefix trie of conversations: which of them begin alike, and how much text they share.

Conversations that branch from common turns repeat these turns in the training
data. A node of the trie is a distinct sequence of first turns; its subtree tells
how many bytes could be read once instead of once per conversation.

A sequence is known by 128 bits: hashes of each turn and its position, combined by
exclusive or. Long conversations can thus be hashed piece by piece, and a
node's parent follows from the node and its last turn.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridspill.llm.contraction import subtree_sums
from gridspill.llm.ordering import number_rows
from gridspill.sources.store import cut_lineage

# Turns of a conversation that one window holds.
PIECE_TURNS = 1024
# Conversation ids are joined into one string in ranges of this many.
ID_RANGE = 1 << 16


class Trie(NamedTuple):
    """``nodes`` of the trie, and in ``ends`` the node ``(a, b)`` at which each conversation ends."""
    nodes: DataFrame
    ends: DataFrame


def number_turns(turns: DataFrame) -> DataFrame:
    """``(conv_id, position, a, b, n_bytes)`` of every turn, from position 1, in the order of ``turn``.

    ``a`` and ``b`` are hashes of role and text, in which a missing one counts as empty; ``n_bytes`` is
    the length of the text in UTF-8. A missing ``turn`` comes first, and turns of equal number are ordered by
    hash, so repeated rows are turns of their own. Rows without a ``conv_id`` are left out.
    """
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    rows = turns.where("conv_id IS NOT NULL").select(
        "conv_id", "turn", F.xxhash64(F.lit(1), role, text).alias("a"), F.xxhash64(F.lit(2), role, text).alias("b"),
        F.octet_length(text).alias("n_bytes"))
    return number_rows(rows, "conv_id", ["turn", "a", "b"]).select(
        "conv_id", (F.col("position") + 1).alias("position"), "a", "b", "n_bytes")


def _prefixes(turns: DataFrame) -> DataFrame:
    """Turn the hashes of turns into those of all turns up to them, and add the ones before as ``up_a``, ``up_b``."""
    marked = turns.withColumns({c: F.xxhash64("position", c) for c in "ab"}).withColumn(
        "piece", F.floor((F.col("position") - 1) / PIECE_TURNS))
    whole = marked.groupBy("conv_id", "piece").agg(*(F.bit_xor(c).alias(f"all_{c}") for c in "ab"))
    before = Window.partitionBy("conv_id").orderBy("piece").rowsBetween(Window.unboundedPreceding, -1)
    carried = whole.select("conv_id", "piece", *(F.bit_xor(f"all_{c}").over(before).alias(f"all_{c}")
                                                 for c in "ab")).where("piece > 0")
    run = Window.partitionBy("conv_id", "piece").orderBy("position").rowsBetween(Window.unboundedPreceding, 0)
    rows = marked.withColumns({f"to_{c}": F.bit_xor(c).over(run) for c in "ab"}).join(
        carried, ["conv_id", "piece"], "left")

    def prefix(c: str) -> Column:
        return F.col(f"to_{c}").bitwiseXOR(F.coalesce(f"all_{c}", F.lit(0)))

    return rows.select("conv_id", "position", "n_bytes", *(prefix(c).alias(c) for c in "ab"),
                       *(prefix(c).bitwiseXOR(F.col(c)).alias(f"up_{c}") for c in "ab"))


def build_trie(turns: DataFrame, conversations: DataFrame) -> Trie:
    """The trie of all ``conversations(conv_id)``, of which some may have no turns.

    ``turns`` is what ``number_turns`` returns: each conversation's positions run from 1 without a
    gap. The root, at depth 0, belongs to all conversations. Per node: ``conv_id``, the smallest
    member; ``parent_conv_id``, that of the parent (null for the root); ``depth``; ``n_convs``, members;
    ``n_children``; ``n_leaves``, nodes without children in its subtree (itself included); ``saved_bytes``,
    the bytes that the subtree's nodes repeat: for each node, its last text once per member but the first.
    No conversations give no nodes.
    """
    prefixes = cut_lineage(_prefixes(turns))
    convs = conversations.where("conv_id IS NOT NULL").select("conv_id").distinct()
    members = [F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")]
    root = convs.agg(*members).where("n_convs > 0").select(
        *(F.lit(0).cast("long").alias(c) for c in ("a", "b")), *(F.lit(None).cast("long").alias(c) for c in ("up_a", "up_b")),
        F.lit(0).cast("long").alias("depth"), F.lit(0).alias("n_bytes"), "conv_id", "n_convs")
    nodes = prefixes.groupBy("a", "b").agg(
        *(F.max(c).alias(c) for c in ("up_a", "up_b")), F.max("position").alias("depth"),
        F.max("n_bytes").alias("n_bytes"), *members).unionByName(root)
    nodes = cut_lineage(nodes.withColumn("node", F.monotonically_increasing_id()))
    # A node may have very many children; adaptive execution splits its partition of this join.
    above = nodes.select(F.col("a").alias("up_a"), F.col("b").alias("up_b"), F.col("node").alias("parent"),
                         F.col("conv_id").alias("parent_conv_id"))
    nodes = cut_lineage(nodes.join(above, ["up_a", "up_b"], "left"))
    kids = nodes.groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    nodes = nodes.join(kids, "node", "left").fillna(0, ["n_children"])
    sums = subtree_sums(nodes.select(
        "node", "parent", "depth", (F.col("n_children") == 0).cast("long").alias("n_leaves"),
        ((F.col("n_convs") - 1) * F.col("n_bytes")).alias("saved_bytes")), ["n_leaves", "saved_bytes"])
    last = prefixes.groupBy("conv_id").agg(*(F.max_by(c, "position").alias(c) for c in "ab"))
    ends = convs.join(last, "conv_id", "left").fillna(0, ["a", "b"])
    return Trie(nodes.join(sums, "node").select("a", "b", "conv_id", "depth", "parent_conv_id", "n_convs",
                                                "n_children", "n_leaves", "saved_bytes"), ends)


def conversation_trie(conversations: DataFrame) -> Trie:
    """The trie of a table of turns (``conv_id``, ``turn``, ``role``, ``text``)."""
    return build_trie(number_turns(conversations), conversations.select("conv_id"))


def _hash_lists(batches):
    """SHA-256 of the strings of each node, which come in order and are joined by commas."""
    import hashlib

    import pandas as pd

    node, digest, done = None, None, []
    for batch in batches:
        for a, b, ids in zip(batch["a"], batch["b"], batch["ids"]):
            if (a, b) != node:
                if node is not None:
                    done.append((*node, digest.hexdigest()))
                node, digest = (a, b), hashlib.sha256(ids.encode())
            else:
                digest.update(b"," + ids.encode())
        yield pd.DataFrame(done, columns=["a", "b", "ends_sha256"]).astype({"a": "int64", "b": "int64"})
        done = []
    if node is not None:
        yield pd.DataFrame([(*node, digest.hexdigest())], columns=["a", "b", "ends_sha256"])


def digest_ends(ends: DataFrame) -> DataFrame:
    """``(a, b, ends_sha256)``: SHA-256 of the ascending, comma-joined ids of the conversations ending at a node.

    Ids are joined by ranges first, and the ranges of a node then hashed one after the other, so
    the list of a node at which very many conversations end is never held in memory.
    """
    ranges = ends.groupBy("a", "b", F.floor(F.col("conv_id") / ID_RANGE).alias("range")).agg(
        F.array_join(F.array_sort(F.collect_list("conv_id")), ",").alias("ids"))
    return ranges.repartition("a", "b").sortWithinPartitions("a", "b", "range").select("a", "b", "ids").mapInPandas(
        _hash_lists, "a long, b long, ends_sha256 string")
