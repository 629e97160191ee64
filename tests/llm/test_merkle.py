"""The Merkle manifest against plain hashing of lists. All rows are made up for the tests."""

import hashlib
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from blockledger.llm import merkle


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row):
    values = [None if v is None else str(v) for v in row]
    return sha(*["-" if v is None else f"{len(v.encode())}:{v}" for v in values])


def tree(nodes):
    """The root of a list of nodes and each one's proof."""
    proofs, spots = [""] * len(nodes), list(range(len(nodes)))
    while len(nodes) > 1:
        for i, at in enumerate(spots):
            run = at // 3 * 3
            proofs[i] += "".join(nodes[run:at] + nodes[at + 1:run + 3])
            spots[i] = at // 3
        nodes = [sha(*nodes[k:k + 3]) for k in range(0, len(nodes), 3)]
    return nodes[0], proofs


def source_key(source):
    return source is not None, (source or "").encode()


def expected(rows):
    leaves = sorted(((row[1], row[0], leaf(row)) for row in rows), key=lambda r: (source_key(r[0]), r[1] is not None, r[1] or 0, r[2]))
    groups = [(s, list(g)) for s, g in groupby(leaves, key=lambda r: r[0])]
    trees = [tree([r[2] for r in g]) for _, g in groups]
    root, last = tree([subroot for subroot, _ in trees])
    return sorted((r[1] or -1, r[2], subroot, root, sha(own + up))
                  for (_, g), (subroot, proofs), up in zip(groups, trees, last) for r, own in zip(g, proofs))


@pytest.mark.parametrize("sizes", [[1], [1, 2, 3, 4], [243, 244, 10, 1, 728, 730]])
def test_roots_and_proofs_equal_plain_hashing(spark, sizes):
    names = ["b", None, "", "é", "a", "B"]
    rows = [(1000 * s + k, names[s], None if k % 5 else "en", k or None, None if k == 3 else f"text é {k}\n")
            for s, size in enumerate(sizes) for k in range(size)]
    rows += [(7, "b", "en", 1, "a repeated row")] * 2 + [(None, "b", None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, lang string, n_chars long, text string").repartition(5)
    found = merkle.manifest(docs.select("doc_id", "source", merkle.leaf().alias("leaf"), merkle.leaf(text=F.lit("changed")).alias("other"))).select(
        "*", F.sha2(merkle.proof_text(F.col("path")), 256).alias("proof"), merkle.folded(F.col("leaf"), F.col("path")).alias("again"),
        merkle.folded(F.col("other"), F.col("path")).alias("wrong")).collect()
    assert sorted((r.doc_id or -1, r.leaf, r.subroot, r.root, r.proof) for r in found) == expected(rows)
    assert all(r.again == r.root != r.wrong for r in found)


def test_no_rows_give_no_manifest(spark):
    assert merkle.manifest(spark.createDataFrame([], "doc_id long, source string, leaf string")).count() == 0
