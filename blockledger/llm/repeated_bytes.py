"""Removal of byte strings that occur more than once anywhere in the corpus.

Places are grouped by a short string near them and then compared over the full
length, by 64-bit hashes. No suffixes are sorted, and places drop out as soon as
their string is known to be unique.

1. Neighbouring places share an anchor of 32 bytes. A run of places whose
   anchor occurs once has no repeats.
2. Runs that repeat whole, with all the bytes of their strings, are repeats.
3. What is left, mostly the edges of repeated passages, is compared place by
   place over the full length.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from blockledger.llm.tables import read
from blockledger.session import new_work_dir

LENGTH = 200
ANCHOR = 32
# Runs around one anchor that one task compares; those of a more frequent anchor are split by their places' distance to it.
TASK_RUNS = 20_000
BASE = np.uint64(0x9E3779B97F4A7C15)
INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
# One random number for each byte value.
BYTE_VALUES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)


def mixed(hashes: np.ndarray) -> np.ndarray:
    """The hashes with every bit depending on all of them."""
    hashes = (hashes ^ (hashes >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return hashes ^ (hashes >> np.uint64(32))


class Prefixes:
    """Hashes of any stretch of a text, from one pass of prefix sums."""

    powers = np.ones(1, np.uint64)
    inverses = np.ones(1, np.uint64)

    def __init__(self, text: np.ndarray):
        if len(self.powers) <= len(text):
            n = 2 * len(text) + 2
            Prefixes.powers = np.cumprod(np.concatenate(([np.uint64(1)], np.full(n, BASE))), dtype=np.uint64)
            Prefixes.inverses = np.cumprod(np.concatenate(([np.uint64(1)], np.full(n, INVERSE))), dtype=np.uint64)
        self.sums = np.concatenate(([np.uint64(0)], np.cumsum(BYTE_VALUES[text] * self.powers[:len(text)], dtype=np.uint64)))

    def every(self, length: int) -> np.ndarray:
        """The hash of the string of ``length`` bytes at each place."""
        sums = self.sums[length:] - self.sums[:-length]
        return mixed(sums * self.inverses[:len(sums)])

    def at(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mixed((self.sums[ends] - self.sums[starts]) * self.inverses[starts])


def anchored_runs(text: np.ndarray, length: int) -> tuple[Prefixes, np.ndarray, np.ndarray, np.ndarray] | None:
    """Runs of places whose strings share an anchor: first and last place, anchor.

    The anchor of a string is the place of its smallest hash over ANCHOR
    bytes, so equal strings have it at the same place within them.
    """
    if len(text) < length:
        return None
    prefixes = Prefixes(text)
    place = np.arange(len(text) - ANCHOR + 1, dtype=np.uint64)
    low = prefixes.every(ANCHOR) & ~np.uint64((1 << 28) - 1) | place
    width, span = 1, length - ANCHOR + 1
    while 2 * width <= span:
        low = np.minimum(low[:-width], low[width:])
        width *= 2
    if span > width:
        low = np.minimum(low[:len(low) - (span - width)], low[span - width:])
    first = np.concatenate(([0], np.flatnonzero(np.diff(low)) + 1))
    last = np.concatenate((first[1:], [len(low)])) - 1
    return prefixes, first, last, (low[first] & np.uint64((1 << 28) - 1)).astype(np.int64)


ROW = ["doc_id", "text_hash"]


def _runs(length: int):
    """All runs of all texts, with the hash of the anchor and that of all bytes of the run's strings."""

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for row, text in enumerate(batch.column(2)):
                run = anchored_runs(np.frombuffer(text.as_py() or b"", np.uint8), length)
                if run:
                    prefixes, first, last, anchor = run
                    shape = ((last - first) * length + anchor - first).astype(np.uint64) * BASE
                    found.append((np.full(len(first), row), first, last - first + 1, anchor - first,
                                  prefixes.at(anchor, anchor + ANCHOR).view(np.int64),
                                  mixed(prefixes.at(first, last + length) ^ shape).view(np.int64)))
            if found:
                rows, first, places, anchor, a, x = map(np.concatenate, zip(*found))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(rows)), batch.column(1).take(pa.array(rows)),
                     *[pa.array(c.astype(np.int32)) for c in (first, places, anchor)], pa.array(a), pa.array(x)],
                    [*ROW, "first", "places", "anchor", "a", "x"])

    return runs


def _cut_out(length: int, task_runs: int):
    """The bytes of the runs to compare place by place, split where their anchor is frequent."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                doc_id, text_hash, text, runs = (c[row].as_py() for c in batch.columns)
                out = []
                for run in runs:
                    # Equal strings lie equally far before their anchor.
                    step = max(length * task_runs // max(run["n_runs"], task_runs), 1)
                    at, end = run["first"], run["first"] + run["places"]
                    while at < end:
                        part = (run["first"] + run["anchor"] - at) // step
                        until = min(end, run["first"] + run["anchor"] - part * step + 1)
                        out.append((run["a"], part, at, run["open"], text[at:until - 1 + length]))
                        at = until
                a, part, first, is_open, cuts = zip(*out)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([doc_id] * len(out), pa.int64()), pa.array([text_hash] * len(out), pa.int64()), pa.array(a, pa.int64()),
                     pa.array(part, pa.int32()), pa.array(first, pa.int32()), pa.array(is_open), pa.array(cuts, pa.binary())],
                    [*ROW, "a", "part", "first", "open", "bytes"])

    return cut


def _compare(length: int):
    """Spans of the places whose string another place of the partition has too."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, places, owners, rows, n_rows = [], [], [], [], 0
        for batch in batches:
            sizes = np.array([len(b.as_py()) for b in batch.column("bytes")])
            text = np.frombuffer(b"".join(b.as_py() for b in batch.column("bytes")), np.uint8)
            count = sizes - length + 1
            inside = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
            hashes.append(Prefixes(text).every(length)[inside + np.repeat(np.cumsum(sizes) - sizes, count)])
            places.append((inside + np.repeat(batch.column("first").to_numpy(), count)).astype(np.int32))
            owners.append((np.repeat(np.arange(len(sizes)), count) + n_rows).astype(np.int32))
            rows.append(batch.select([*ROW, "open"]))
            n_rows += len(sizes)
        if not rows:
            return
        hashes, places, owners = map(np.concatenate, (hashes, places, owners))
        rows = pa.Table.from_batches(rows)
        order = np.argsort(hashes)
        same = np.diff(hashes[order]) == 0
        repeated = np.zeros(len(hashes), bool)
        repeated[order[1:][same]] = repeated[order[:-1][same]] = True
        repeated &= rows["open"].to_numpy()[owners]
        places, owners = places[repeated], owners[repeated]
        starts = np.concatenate(([True], (np.diff(places) != 1) | (np.diff(owners) != 0)))[:len(places)]
        first = np.flatnonzero(starts)
        last = np.concatenate((first[1:], [len(places)]))[:len(first)] - 1
        found = rows.select(ROW).take(pa.array(owners[first]))
        found = found.append_column("start", pa.array(places[first])).append_column("end", pa.array(places[last] + length, pa.int32()))
        yield from found.combine_chunks().to_batches()

    return compare


def repeated_spans(docs: DataFrame, length: int = LENGTH, task_runs: int = TASK_RUNS) -> DataFrame:
    """doc_id, text_hash, ``start`` and ``end`` of stretches covered by strings of ``length`` bytes that occur again.

    Spans may overlap. ``docs`` has doc_id, text_hash and the text's bytes.
    """
    spark = docs.sparkSession
    folder = new_work_dir(spark, "repeats")
    runs = docs.mapInArrow(_runs(length), "doc_id long, text_hash long, first int, places int, anchor int, a long, x long")
    frequent = runs.groupBy("a").agg(
        F.count("*").alias("n_runs"), (F.min("x") == F.max("x")).alias("alike")).where("n_runs > 1")
    # Written first, so that the join may split the runs of a frequent anchor over several tasks.
    frequent.write.parquet(f"{folder}/frequent")
    frequent = spark.read.schema(frequent.schema).parquet(f"{folder}/frequent")
    runs.join(frequent, "a").write.partitionBy("alike").parquet(f"{folder}/runs")
    near = spark.read.schema(
        "a long, doc_id long, text_hash long, first int, places int, anchor int, x long, n_runs long, alike boolean"
    ).parquet(f"{folder}/runs")

    # Runs of one anchor that differ: one of each kind is compared, and its result matters if no other is like it.
    kinds = near.where("not alike").groupBy("a", "x").agg(
        F.count("*").alias("n"), F.min(F.struct(*ROW, "first", "places", "anchor", "n_runs")).alias("one"))
    kinds.write.parquet(f"{folder}/kinds")
    kinds = spark.read.schema(kinds.schema).parquet(f"{folder}/kinds")
    whole = near.where("alike").select(*ROW, "first", "places").union(
        near.where("not alike").join(kinds.where("n > 1").select("a", "x"), ["a", "x"]).select(*ROW, "first", "places"))

    wanted = kinds.select("one.*", "a", (F.col("n") == 1).alias("open")).groupBy(*ROW).agg(
        F.collect_list(F.struct("a", "first", "places", "anchor", "n_runs", "open")).alias("runs"))
    same_row = [docs[c].eqNullSafe(wanted[c]) for c in ROW]
    # A repeated row needs to be cut only once; its runs all repeat.
    cuts = (docs.join(wanted, same_row).select(docs["doc_id"], docs["text_hash"], "text", "runs")
            .mapInArrow(_cut_out(length, task_runs), "doc_id long, text_hash long, a long, part int, first int, open boolean, bytes binary"))
    edges = cuts.repartition("a", "part").mapInArrow(_compare(length), "doc_id long, text_hash long, start int, end int")
    return whole.select(*ROW, F.col("first").alias("start"), (F.col("first") + F.col("places") - 1 + length).alias("end")).union(edges)


@F.arrow_udf(StructType([StructField("n_bytes", LongType()), StructField("n_removed", LongType()),
                         StructField("n_spans", LongType()), StructField("kept_sha256", StringType())]))
def _removal(texts: pa.Array, spans: pa.Array) -> pa.Array:
    rows = []
    for text, own in zip(texts, spans):
        text, kept = text.as_py() or b"", hashlib.sha256()
        removed = count = at = 0
        for start, end in merged_spans(own.as_py() or []):
            kept.update(text[at:start])
            removed, count, at = removed + end - start, count + 1, end
        kept.update(text[at:])
        rows.append({"n_bytes": len(text), "n_removed": removed, "n_spans": count, "kept_sha256": kept.hexdigest()})
    return pa.array(rows, pa.struct([("n_bytes", pa.int64()), ("n_removed", pa.int64()), ("n_spans", pa.int64()), ("kept_sha256", pa.string())]))


def merged_spans(spans: list[dict[str, int]]) -> list[tuple[int, int]]:
    """The stretches that ``spans`` cover together, in order."""
    out: list[tuple[int, int]] = []
    for start, end in sorted((s["start"], s["end"]) for s in spans):
        if out and start <= out[-1][1]:
            out[-1] = out[-1][0], max(end, out[-1][1])
        else:
            out.append((start, end))
    return out


def without_repeats(docs: DataFrame, length: int = LENGTH, task_runs: int = TASK_RUNS) -> DataFrame:
    """Per row of ``docs``: doc_id, ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept_sha256``.

    Every byte is removed that a string of ``length`` bytes covers which also
    starts anywhere else, in the same text too. Strings are judged on the texts
    as given. Null texts are empty, and texts shorter than ``length`` lose
    nothing. Repeated rows are copies of each other, so they lose all strings.
    """
    texts = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    spans = repeated_spans(texts, length, task_runs).groupBy(*ROW).agg(F.collect_list(F.struct("start", "end")).alias("spans"))
    joined = texts.join(spans, [texts[c].eqNullSafe(spans[c]) for c in ROW], "left").select(texts["doc_id"], "text", "spans")
    return joined.select("doc_id", _removal("text", "spans").alias("r")).select("doc_id", "r.*")


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What the removal of repeated byte strings leaves of every document."""
    return without_repeats(read(spark, sf_dir, "documents"))
