"""Removal of lines that repeat across documents, against levelled sorted runs of line hashes.

The index grows batch by batch. Each batch's line keys are anti-joined with the
runs: keys the runs lack become a new sorted run, keys they hold are counted as
repeats. When a level has ``fan_in`` runs, they are merged into one run of the
next level, so the number of runs grows with the logarithm of the batches.
"""

from __future__ import annotations

import string
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blockledger.llm.tables import packed, read, sha256_hex, unpacked
from blockledger.session import new_work_dir

MIN_CHARS = 20
MIN_DOCS = 3
BATCHES = 4
FAN_IN = 3
BLANKS = " \t\n\x0b\f\r"
KEY = ["h1", "h2"]


def lower_ascii(text: Column) -> Column:
    """``text`` with A-Z in lower case and every other character as it is."""
    return F.when(F.octet_length(text) == F.char_length(text), F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase))


def lines_of(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


class LineRuns:
    """Levelled sorted runs of line keys with the number of documents holding each and the largest of them.

    No key is in two runs. ``levels`` holds the runs' folders, lowest level
    first; pass those of an earlier object to go on with its index.
    """

    def __init__(self, spark: SparkSession, folder: str, fan_in: int = FAN_IN,
                 levels: list[list[str]] | None = None, repeats: list[str] | None = None):
        self.spark, self.folder, self.fan_in = spark, folder, fan_in
        self.levels = levels or [[]]
        self.repeats = repeats or []
        self._written = sum(map(len, self.levels)) + len(self.repeats)

    def _write(self, df: DataFrame, label: str) -> str:
        self._written += 1
        path = f"{self.folder}/{label}-{self._written}"
        df.write.parquet(path)
        return path

    def _read(self, paths: list[str]) -> DataFrame:
        schema = "h1 long, h2 long, n_docs long, last_doc long"
        return self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema)

    def known(self) -> DataFrame:
        return self._read([path for level in self.levels for path in level])

    def add(self, batch: DataFrame) -> DataFrame:
        """Add the lines (h1, h2, doc_id) of documents not added before; return the keys the runs lacked."""
        per_doc = batch.select(*KEY, "doc_id").distinct()
        counted = self._read([self._write(
            per_doc.groupBy(*KEY).agg(F.count("*").alias("n_docs"), F.max("doc_id").alias("last_doc")), "batch")])
        known = self.known().select(*KEY)
        if any(self.levels):
            self.repeats.append(self._write(counted.join(known, KEY, "left_semi"), "repeats"))
            counted = counted.join(known, KEY, "left_anti")
        run = self._write(self._sorted(counted), "run")
        self.levels[0].append(run)
        self._compact()
        return self._read([run])

    def _sorted(self, df: DataFrame) -> DataFrame:
        return df.repartitionByRange(*KEY).sortWithinPartitions(*KEY)

    def _compact(self) -> None:
        for level, runs in enumerate(self.levels):
            if len(runs) >= self.fan_in:
                if level + 1 == len(self.levels):
                    self.levels.append([])
                self.levels[level + 1].append(self._write(self._sorted(self._read(runs)), f"level{level + 1}"))
                self.levels[level] = []

    def repeated(self, min_docs: int) -> DataFrame:
        """Keys found in at least ``min_docs`` documents, with the largest doc_id holding each."""
        again = self._read(self.repeats).groupBy(*KEY).agg(
            F.sum("n_docs").alias("more_docs"), F.max("last_doc").alias("more_last"))
        return (self.known().join(again, KEY, "left")
                .where(F.col("n_docs") + F.coalesce("more_docs", F.lit(0)) >= min_docs)
                .select(*KEY, F.greatest("last_doc", "more_last").alias("last_doc")))


def drop_repeated_lines(docs: DataFrame, min_docs: int = MIN_DOCS, min_chars: int = MIN_CHARS,
                        batches: int = BATCHES) -> DataFrame:
    """``row`` (the document), ``n_lines``, ``n_dropped`` and ``kept_text`` for each row of ``docs``.

    A line's key is the line without blanks at its ends and with A-Z in lower
    case. Keys of at least ``min_chars`` characters held by at least
    ``min_docs`` documents lose all their lines except in the largest doc_id
    that holds them. A null or empty text is one empty line and stays empty.
    Repeated rows count as one document and are treated alike. A null doc_id
    neither counts nor loses lines.
    """
    spark = docs.sparkSession
    folder = new_work_dir(spark, "lines")
    # Two texts under one doc_id are told apart by their hash.
    keyed = packed(docs).withColumns({"doc_id": F.col("row.doc_id"), "text_hash": F.xxhash64("row.text")})
    line = lower_ascii(F.btrim("line", F.lit(BLANKS)))
    (docs.select("doc_id", F.xxhash64("text").alias("text_hash"), F.posexplode(lines_of(F.col("text"))).alias("pos", "line"))
     .where((F.octet_length("line") >= min_chars) & F.col("doc_id").isNotNull())
     .select("doc_id", "text_hash", "pos", line.alias("line"))
     .where(F.char_length("line") >= min_chars)
     .select("doc_id", "text_hash", "pos", F.xxhash64("line").alias("h1"), F.xxhash64(F.lit(1), "line").alias("h2"))
     .write.parquet(f"{folder}/lines"))
    lines = spark.read.parquet(f"{folder}/lines")

    cuts = lines.select(F.percentile_approx("doc_id", [i / batches for i in range(1, batches)], 1000)).first()[0] or []
    runs = LineRuns(spark, folder)
    edges = [None, *sorted(set(cuts)), None]
    for low, high in zip(edges, edges[1:]):
        inside = [F.col("doc_id") > low] * (low is not None) + [F.col("doc_id") <= high] * (high is not None)
        runs.add(lines.where(reduce(Column.__and__, inside, F.lit(True))))

    # Written first, so that the join may split the lines of a frequent key over several tasks.
    runs.repeated(min_docs).write.parquet(f"{folder}/repeated")
    repeated = spark.read.schema("h1 long, h2 long, last_doc long").parquet(f"{folder}/repeated")
    dropped = (lines.join(repeated, KEY).where(F.col("doc_id") < F.col("last_doc"))
               .groupBy("doc_id", "text_hash").agg(F.array_sort(F.collect_set("pos")).alias("cuts")))
    marked = (keyed.join(dropped, ["doc_id", "text_hash"], "left")
              .select("row", F.coalesce("cuts", F.array().cast("array<int>")).alias("cuts"),
                      lines_of(F.col("row.text")).alias("lines")))

    def between(i: Column) -> Column:
        """The lines between two dropped ones."""
        start = F.when(i == 0, 0).otherwise(F.get("cuts", i - 1) + 1)
        return F.slice("lines", start + 1, F.coalesce(F.get("cuts", i), F.size("lines")) - start)

    kept = F.array_join(F.flatten(F.transform(F.sequence(F.lit(0), F.size("cuts")), between)), "\n")
    return marked.select(
        "row", F.size("lines").cast("long").alias("n_lines"), F.size("cuts").cast("long").alias("n_dropped"),
        F.when(F.size("cuts") == 0, F.coalesce("row.text", F.lit(""))).otherwise(kept).alias("kept_text"))


def without_repeated_lines(docs: DataFrame, **settings: int) -> DataFrame:
    """``docs`` with the columns it had and its repeated lines gone."""
    return unpacked(drop_repeated_lines(docs, **settings), text=F.col("kept_text"))


def repeated_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document: its lines, how many repeat elsewhere and are dropped, and a digest of the rest."""
    return drop_repeated_lines(read(spark, sf_dir, "documents").select("doc_id", "text")).select(
        "row.doc_id", "n_lines", "n_dropped", sha256_hex(F.col("kept_text")).alias("kept_sha256"))
