"""Exact duplicates by naming blocks of text with integers.

Two texts are equal when they are identical once white space is deleted. The
text of every document that may have an equal is cut into blocks of fixed
size, and the distinct blocks, sorted, get integer names. Then adjacent names
are paired and the sorted distinct pairs named in turn, until one name is left
for each document. Equal names mean equal texts: nothing rests on a hash.

A document whose length, beginning and end no other document shares has its
identity already, so its text takes no part in the naming.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridspill.llm.tables import text_key, without_spaces
from gridspill.sources.store import cut_lineage

# Characters per block: most documents need one to three, the longest a few
# hundred, so pairing ends after at most ten levels.
BLOCK_CHARS = 2048
# Characters from either end of a text that must agree before it is compared.
EDGE_CHARS = 48


def give_names(rows: DataFrame, content: list[str]) -> DataFrame:
    """Replace ``content`` by ``name``, one integer per distinct value.

    Distinct values are combined in each map task first, so a block that a
    third of all documents share costs a row per task. Each partition of them is
    sorted and numbered in a range of its own. The result is checkpointed: names
    hold only within the run that gave them.
    """
    names = (rows.select(*content).distinct().sortWithinPartitions(*content)
             .withColumn("name", F.monotonically_increasing_id()))
    return cut_lineage(rows.join(names, content).drop(*content))


def identify(texts: DataFrame, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """``(doc_id, text_key, levels, name)``: equal texts get equal ``levels`` and ``name``.

    ``texts`` has one row per ``doc_id`` and ``text_key`` with its ``squeezed``
    text. ``levels`` is the number of pairings the text took.
    """
    n_blocks = F.greatest(F.lit(1), F.ceil(F.char_length("squeezed") / block_chars))
    starts = F.sequence(F.lit(0), n_blocks - 1)
    blocks = (texts.select("doc_id", "text_key", "squeezed", n_blocks.alias("parts"),
                           F.explode(starts).alias("pos"))
              .withColumn("block", F.expr(f"substring(squeezed, pos * {block_chars} + 1, {block_chars})"))
              .drop("squeezed"))
    named, level, done = give_names(blocks, ["block"]), 0, []
    while True:
        done.append(named.where("parts = 1").select("doc_id", "text_key",
                                                    F.lit(level).alias("levels"), "name"))
        rest = named.where("parts > 1")
        if rest.isEmpty():
            break
        side = F.col("pos") % 2
        pairs = (rest.groupBy("doc_id", "text_key", F.floor(F.col("pos") / 2).alias("pos"))
                 .agg(F.max(F.when(side == 0, F.col("name"))).alias("left"),
                      F.coalesce(F.max(F.when(side == 1, F.col("name"))), F.lit(-1)).alias("right"),
                      F.ceil(F.first("parts") / 2).alias("parts")))
        named, level = give_names(pairs, ["left", "right"]), level + 1
    found = done[0]
    for more in done[1:]:
        found = found.unionByName(more)
    return found


def exact_duplicates(docs: DataFrame, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """For each document, the document of equal text that stays.

    Of equal texts the one with the most characters stays (white space
    counts here), then the one with the smallest id. Returns ``doc_id,
    keep_id, group_size, kept, text_sha256, text_key``.

    A missing text counts as empty, and empty texts equal each other. Rows
    that repeat both id and text give one row, and each counts in
    ``group_size``; a missing id sorts first. An empty table gives no rows.
    Other columns are ignored.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    squeezed = docs.select("doc_id", text_key(text).alias("text_key"),
                           F.char_length(text).alias("n_chars"),
                           without_spaces(text).alias("squeezed"))
    outline = ["n_squeezed", "head", "tail"]
    seen = cut_lineage(
        squeezed.select("doc_id", "text_key", "n_chars",
                        F.char_length("squeezed").alias("n_squeezed"),
                        F.substring("squeezed", 1, EDGE_CHARS).alias("head"),
                        F.substring("squeezed", -EDGE_CHARS, EDGE_CHARS).alias("tail"),
                        F.sha2("squeezed", 256).alias("text_sha256"))
        .groupBy("doc_id", "text_key", "n_chars", *outline, "text_sha256")
        .agg(F.count("*").alias("copies")))
    shared = seen.groupBy(*outline).agg(F.count("*").alias("n")).where("n > 1").drop("n")
    alike = cut_lineage(seen.join(shared, outline, "left_semi")
                        .select("doc_id", "text_key", "n_chars", "copies"))
    same_row = (F.col("t.doc_id").eqNullSafe(F.col("a.doc_id"))
                & (F.col("t.text_key") == F.col("a.text_key")))
    texts = (squeezed.alias("t").join(alike.alias("a"), same_row, "left_semi")
             .dropDuplicates(["doc_id", "text_key"]))
    named = identify(texts, block_chars)

    ids = named.alias("t").join(alike.alias("a"), same_row).select(
        "a.*", F.col("t.levels").alias("levels"), F.col("t.name").alias("name"))
    first = F.min(F.struct((-F.col("n_chars")).alias("shorter"), "doc_id", "text_key"))
    groups = ids.groupBy("levels", "name").agg(first.alias("first"),
                                               F.sum("copies").alias("group_size"))
    members = ids.join(groups, ["levels", "name"]).select("doc_id", "text_key", "first", "group_size")
    alone = F.col("a.group_size").isNull()
    keep_id = F.when(alone, F.col("t.doc_id")).otherwise(F.col("a.first.doc_id"))
    stays = alone | (F.col("a.first.doc_id").eqNullSafe(F.col("t.doc_id"))
                     & (F.col("a.first.text_key") == F.col("t.text_key")))
    return seen.alias("t").join(members.alias("a"), same_row, "left").select(
        "t.doc_id", keep_id.alias("keep_id"),
        F.coalesce("a.group_size", "t.copies").alias("group_size"), stays.alias("kept"),
        "t.text_sha256", "t.text_key")
