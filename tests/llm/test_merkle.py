"""The Merkle manifest against a tree built in plain Python."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from gridspill.llm import merkle


def h(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def tree(leaves):
    """The root, and for every leaf its siblings on the way up."""
    nodes, proofs = [(x, [i]) for i, x in enumerate(leaves)], [[] for _ in leaves]
    while len(nodes) > 1:
        above = []
        for pair in (nodes[i:i + 2] for i in range(0, len(nodes), 2)):
            for k, (_, below) in enumerate(pair):
                for i in below:
                    proofs[i].append("".join(d for j, (d, _) in enumerate(pair) if j != k))
            above.append((h(*(d for d, _ in pair)), [i for _, below in pair for i in below]))
        nodes = above
    return nodes[0][0], proofs


@pytest.fixture(scope="module")
def rows(spark):
    """Groups of 1 to 150 rows, a missing group, repeated rows, a missing id, and columns named like results."""
    made = [(i, lang, f"text {i}", "x") for lang, n in (("de", 1), ("en", 150), ("fr", 33), (None, 8), ("é", 3))
            for i in range(n)]
    made += [(5, "en", "text 5", "x"), (None, "en", None, None)]
    return spark.createDataFrame(made, "doc_id long, lang string, text string, root string")


@pytest.mark.parametrize("levels", [2, 3, 10])
def test_manifest_equals_a_plain_tree(rows, levels):
    leaves = rows.drop("root").withColumn("leaf", merkle.leaf_digest("doc_id", "text"))
    found = merkle.build_manifest(leaves, "leaf", "lang", "doc_id", levels).select(
        "*", merkle.siblings(F.col("proof")).alias("beside"), merkle.fold(F.col("leaf"), F.col("proof")).alias("end"),
        merkle.fold(F.lit("0" * 64), F.col("proof")).alias("forged")).collect()
    assert len(found) == rows.count()

    def field(value):
        return "-" if value is None else f"{len(str(value).encode())}:{value}"

    groups = {}
    for r in rows.collect():
        groups.setdefault(r.lang, []).append((r.doc_id is not None, r.doc_id or 0, h(field(r.doc_id), field(r.text))))
    order = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    built = {g: tree([x[2] for x in sorted(groups[g])]) for g in order}
    root, tops = tree([built[g][0] for g in order])
    expected = sorted((g or "", x[2], built[g][0], root, "".join(built[g][1][i] + tops[k]))
                      for k, g in enumerate(order) for i, x in enumerate(sorted(groups[g])))
    assert sorted((r.lang or "", r.leaf, r.subroot, r.root, r.beside) for r in found) == expected
    assert all(r.end == r.root and r.forged != r.root for r in found)


def test_an_empty_table_has_no_root(rows):
    leaves = rows.where("false").withColumn("leaf", merkle.leaf_digest("doc_id"))
    assert merkle.build_manifest(leaves, "leaf", "lang", "doc_id").count() == 0
