"""Near-duplicate documents by SimHash fingerprints and vantage-point search.

Fingerprints that differ in at most ``reach`` bits agree wholly in at least one
of ``reach + 1`` bands, so they lie at distance 0 from each other there. Each
band value is a shard, in which all pairs are compared. A large shard is first
split by distance to a vantage point where that saves comparisons, which it
seldom does; the halves overlap by the reach (the triangle bound). Splitting by
distance alone would not prune: between unrelated texts distances lie at
32 +- 4 bits, so a search of reach 4 crosses most boundaries.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blockledger.llm.tables import packed, read, unpacked
from blockledger.operators.components import components
from blockledger.session import cut_lineage

SHINGLE_WORDS = 4
REACH = 4
HASH_SEED = 42
LEAF = 256
CHUNK = 1 << 16


def fingerprint(text: bytes | None, words: int = SHINGLE_WORDS) -> int:
    """Majority of each bit over the hashes of the text's word shingles; 0 for a text without words."""
    tokens = (text or b"").lower().split()
    if not tokens:
        return 0
    joined = b" ".join(tokens)
    ends = np.cumsum([len(t) + 1 for t in tokens]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    ends = ends[min(words, len(tokens)) - 1:]
    ones, digest = np.zeros(64, np.int64), xxhash.xxh64_intdigest
    spans = list(zip(starts[: len(ends)].tolist(), ends.tolist()))
    for at in range(0, len(spans), CHUNK):
        hashes = np.array([digest(joined[s:e], HASH_SEED) for s, e in spans[at:at + CHUNK]], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(spans), bitorder="little").view("<u8")[0])


def near_pairs(codes: np.ndarray, reach: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Index pairs of ``codes`` at most ``reach`` bits apart; a pair may come more than once."""
    inner_edge = reach // 2
    todo = [np.arange(len(codes))]
    while todo:
        rows = todo.pop()
        if len(rows) > LEAF:
            away = np.bitwise_count(codes[rows] ^ codes[rows[0]]).astype(int)
            cut = int(np.median(away))
            inner, outer = rows[away <= cut + inner_edge], rows[away > cut + inner_edge - reach]
            if len(inner) ** 2 + len(outer) ** 2 < 0.9 * len(rows) ** 2:
                todo += [inner, outer]
                continue
        for at in range(0, len(rows), LEAF):
            block = rows[at:at + LEAF]
            a, b = np.nonzero(np.bitwise_count(codes[block][:, None] ^ codes[rows[at:]]) <= reach)
            apart = a < b
            yield block[a[apart]], rows[at:][b[apart]]


def lowest_linked(size: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each of ``size`` items the lowest one it is connected with through the links a-b."""
    label = np.arange(size)
    while len(a):
        low, new = np.minimum(label[a], label[b]), label.copy()
        np.minimum.at(new, a, low)
        np.minimum.at(new, b, low)
        new = new[new]
        if (new == label).all():
            break
        label = new
    return label


def _shard_links(reach: int):
    """Links of a partition's shards, at most one for each row: from its id to the lowest it is connected with."""

    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [[b.column(i).to_numpy(zero_copy_only=False) for i in range(3)] for b in batches]
        if not parts:
            return
        shard, code, node = (np.concatenate(x) for x in zip(*parts))
        order = np.lexsort((node, shard))
        shard, code, node = shard[order], code[order].view(np.uint64), node[order]
        edges = np.concatenate(([0], np.flatnonzero(np.diff(shard)) + 1, [len(shard)]))
        for start, end in zip(edges.tolist(), edges[1:].tolist()):
            label = np.arange(end - start)
            for a, b in near_pairs(code[start:end], reach) if end - start > 1 else ():
                if len(a):
                    a, b = label[a], label[b]
                    label = lowest_linked(end - start, a, b)[label]
            moved = np.flatnonzero(label != np.arange(end - start))
            if len(moved):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(node[start + moved]), pa.array(node[start + label[moved]])], ["a", "b"])

    return links


def fingerprints(docs: DataFrame, words: int = SHINGLE_WORDS) -> DataFrame:
    """doc_id and its fingerprint as a signed 64-bit number."""

    @F.arrow_udf("long")
    def code(texts: pa.Array) -> pa.Array:
        return pa.array(np.array([fingerprint(t.as_py(), words) for t in texts], np.uint64).view(np.int64))

    return docs.select("doc_id", code(F.col("text").cast("binary")).alias("code"))


def near_duplicates(docs: DataFrame, words: int = SHINGLE_WORDS, reach: int = REACH) -> DataFrame:
    """doc_id, ``fingerprint`` in hex and ``component_id``, the smallest doc_id reachable over links.

    Two documents are linked when their fingerprints differ in at most
    ``reach`` bits. Null, empty and blank texts have fingerprint zero and are
    linked like any other. A repeated row gives a repeated result row; a row
    without doc_id has its own null component.
    """
    coded = cut_lineage(fingerprints(docs, words))
    # Copies share a fingerprint, so each is searched once, under its smallest doc_id.
    codes = cut_lineage(coded.groupBy("code").agg(F.min("doc_id").alias("node")).where("node is not null"))
    width = -(-64 // (reach + 1))
    bands = F.array(*[
        F.shiftrightunsigned("code", i * width).bitwiseAND((1 << width) - 1) * (reach + 1) + i for i in range(reach + 1)])
    links = (codes.select(F.explode(bands).alias("shard"), "code", "node").repartition("shard")
             .mapInArrow(_shard_links(reach), "a long, b long"))
    groups = components(links)
    labelled = codes.join(groups, "node", "left").select("code", F.coalesce("component", "node").alias("component_id"))
    return coded.join(labelled, "code", "left").select(
        "doc_id", F.lower(F.lpad(F.hex("code"), 16, "0")).alias("fingerprint"),
        F.when(F.col("doc_id").isNotNull(), F.col("component_id")).alias("component_id"))


def one_of_each(docs: DataFrame, words: int = SHINGLE_WORDS, reach: int = REACH) -> DataFrame:
    """``docs`` without the near-duplicates of a document with a smaller doc_id.

    Rows with the same doc_id stay or go together, and rows without one always stay.
    """
    gone = near_duplicates(docs.select("doc_id", "text"), words, reach).where("component_id < doc_id").select("doc_id").distinct()
    rows = packed(docs).withColumn("doc_id", F.col("row.doc_id"))
    return unpacked(rows.join(gone, "doc_id", "left_anti"))


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document with its fingerprint and the group of near-duplicates it belongs to."""
    return near_duplicates(read(spark, sf_dir, "documents"))
