"""Near-duplicate documents by SimHash fingerprints.

A document's fingerprint has 64 bits; two documents are linked when their
fingerprints differ in few bits, and linked documents form groups.

To find links without comparing all pairs, each fingerprint is embedded as the
bit counts of its 32 two-bit segments. The Manhattan distance between two such
count vectors never exceeds the number of differing bits. So the search is a
grid join: the vector is cut into eight blocks, and two vectors within distance
d agree exactly on at least 8 - d blocks. Each choice of 8 - d blocks is a
grid whose cells hold the fingerprints that agree there. Pairs within a cell
are tested by the Manhattan bound, then by the exact number of differing bits.

The counts are written in unary (0, 1, 2 as 00, 01, 11), so the Manhattan
distance is itself a bit count, and all of this stays in Spark expressions.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from math import comb

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridspill.llm.components import components
from gridspill.llm.shipping import ship_code
from gridspill.llm.tables import text_key
from gridspill.sources.store import cut_lineage

SHINGLE_WORDS = 4
MAX_BITS = 4
HASH_SEED = 42
BLOCKS = 8
LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")
# Shingles hashed and summed at a time, so a very long text needs no more memory.
SLICE = 1 << 16


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of the word shingles of ``text``, as an unsigned 64-bit integer.

    A bit is set when over half of the shingles' hashes have it; repeated
    shingles count each time. A text of fewer words is one shingle, and a text
    without words has fingerprint zero.
    """
    words = (text or "").encode("utf-8", "replace").translate(LOWER).split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    starts = np.concatenate(([0], ends[:-1]))
    n = max(1, len(words) - shingle_words + 1)
    stops = ends[shingle_words - 1:] - 1 if len(words) >= shingle_words else ends[-1:] - 1
    digest, totals = xxhash.xxh64_intdigest, np.zeros(64, np.int64)
    for at in range(0, n, SLICE):
        hashes = np.array([digest(joined[a:b], HASH_SEED) for a, b in
                           zip(starts[at:min(at + SLICE, n)].tolist(), stops[at:at + SLICE].tolist())],
                          np.uint64)
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        totals += bits.sum(0, dtype=np.int64)
    return int(np.packbits(2 * totals > n, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``(doc_id, text_key, fp)`` per row of ``docs``; ``fp`` is the fingerprint as a signed long."""
    ship_code(docs.sparkSession)

    @F.pandas_udf("long")
    def simhash(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(np.array([fingerprint(t, shingle_words) for t in texts],
                                     np.uint64).view(np.int64))

    return docs.select("doc_id", text_key(docs["text"]).alias("text_key"),
                       simhash(docs["text"]).alias("fp"))


def signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def segment_counts(fp: Column) -> Column:
    """The bit counts of the 32 two-bit segments, each in unary."""
    low = F.lit(0x5555555555555555)
    either = fp.bitwiseOR(F.shiftrightunsigned(fp, 1)).bitwiseAND(low)
    both = fp.bitwiseAND(F.shiftrightunsigned(fp, 1)).bitwiseAND(low)
    return either.bitwiseOR(F.shiftleft(both, 1))


def grids(max_bits: int) -> list[tuple[int, int]]:
    """For each choice of blocks that must agree: their mask, and that of the blocks passed over.

    A pair may agree on more blocks than a grid asks for. It counts only in the
    grid of its first agreeing blocks, where every block passed over differs.
    """
    block = [0xFF << (8 * b) for b in range(BLOCKS)]
    return [(signed(sum(block[b] for b in chosen)),
             sum(1 << b for b in range(chosen[-1]) if b not in chosen))
            for chosen in combinations(range(BLOCKS), BLOCKS - max_bits)]


def near_pairs(cells: DataFrame, max_bits: int) -> DataFrame:
    """Links ``(u, v)`` within the cells, each link once, as pairs of fingerprints."""
    a, b = cells.alias("a"), cells.alias("b")
    apart = F.col("a.counts").bitwiseXOR(F.col("b.counts"))
    differ = F.lit(0)
    for k in range(BLOCKS):
        here = apart.bitwiseAND(F.lit(signed(0xFF << (8 * k)))) != 0
        differ = differ.bitwiseOR(F.when(here, 1 << k).otherwise(0))
    near = ((F.col("a.grid") == F.col("b.grid")) & (F.col("a.cell") == F.col("b.cell"))
            & (F.col("a.fp") < F.col("b.fp"))
            & (F.bit_count(apart) <= max_bits)
            & (F.bit_count(F.col("a.fp").bitwiseXOR(F.col("b.fp"))) <= max_bits)
            & (differ.bitwiseAND(F.col("a.passed")) == F.col("a.passed")))
    return a.join(b, near).select(F.col("a.fp").alias("u"), F.col("b.fp").alias("v"))


def crowd_links(fps: DataFrame, max_bits: int) -> DataFrame:
    """Links that connect ``fps`` just as all pairs within ``max_bits`` would, without forming pairs.

    Two fingerprints within ``max_bits`` share a midpoint at most half that
    (rounded up) from each. Every fingerprint names its possible midpoints.
    With an even ``max_bits`` all that name one midpoint are within reach of
    each other, so each is linked to the smallest of them; there can be no more
    of them than a midpoint has neighbours.
    """
    if max_bits % 2:
        raise ValueError("midpoints need an even number of bits")
    flips = [signed(sum(1 << b for b in bits)) for r in range(max_bits // 2 + 1)
             for bits in combinations(range(64), r)]
    named = fps.select("fp", F.explode(F.array(*map(F.lit, flips))).alias("flip")).select(
        "fp", F.col("fp").bitwiseXOR(F.col("flip")).alias("midpoint"))
    groups = named.groupBy("midpoint").agg(F.collect_list("fp").alias("near")).where("size(near) > 1")
    return groups.select(F.array_min("near").alias("u"), F.explode("near").alias("v")).where(
        "u != v").distinct()


def near_links(fps: DataFrame, max_bits: int = MAX_BITS, crowd: int | None = None) -> DataFrame:
    """Links between distinct fingerprints ``fp`` that give the groups of all pairs within ``max_bits``.

    Cells hold few fingerprints unless many texts are variants of one. Where a
    cell holds so many that its pairs outnumber the midpoints they could name
    (``crowd``), its members are linked through midpoints instead. Either way
    every near pair ends up in one group.
    """
    if not 0 <= max_bits < BLOCKS or max_bits % 2:
        raise ValueError(f"max_bits must be even and below {BLOCKS}")
    crowd = crowd or 2 * sum(comb(64, r) for r in range(max_bits // 2 + 1))
    grid = F.explode(F.array(*(F.struct(F.lit(k).alias("grid"), F.lit(mask).alias("mask"),
                                        F.lit(passed).alias("passed"))
                               for k, (mask, passed) in enumerate(grids(max_bits)))))
    cells = (fps.select("fp", segment_counts(F.col("fp")).alias("counts"), grid.alias("g"))
             .select("fp", "counts", "g.grid", "g.passed",
                     F.col("counts").bitwiseAND(F.col("g.mask")).alias("cell")))
    filled = cells.groupBy("grid", "cell").agg(F.count("*").alias("members")).where("members > 1")
    shared = cut_lineage(cells.join(filled, ["grid", "cell"]))
    pairs = near_pairs(shared.where(F.col("members") <= crowd), max_bits)
    crowded = shared.where(F.col("members") > crowd).select("fp").distinct()
    return pairs.unionByName(crowd_links(crowded, max_bits))


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS,
                    max_bits: int = MAX_BITS) -> DataFrame:
    """``(doc_id, fingerprint, component_id, text_key)`` per row of ``docs``.

    ``component_id`` is the smallest id that links of at most ``max_bits``
    differing bits lead to, the document itself included. Texts without words
    and missing texts have fingerprint zero and are linked like any other. Rows
    that repeat an id are judged apart; a missing id is nobody's smallest id
    unless its whole group has none. An empty table gives no rows.
    """
    marks = cut_lineage(fingerprints(docs, shingle_words))
    distinct = cut_lineage(marks.groupBy("fp").agg(F.min("doc_id").alias("least")))
    found = components(near_links(distinct.select("fp"), max_bits))
    linked = distinct.join(found, distinct["fp"] == found["node"])
    lowest = linked.groupBy("component").agg(F.min("least").alias("component_id"))
    linked = linked.join(lowest, "component").select("fp", "component_id")
    groups = distinct.join(linked, "fp", "left").select(
        "fp", F.coalesce("component_id", "least").alias("component_id"))
    return marks.join(groups, "fp").select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id", "text_key")
