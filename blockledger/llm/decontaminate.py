"""Benchmark items leaked into training texts: BM25 retrieval, then overlap of question and answer.

The test items are the indexed side and each passage of a text is a query. An
item is retrieved when its BM25 score reaches ``RETRIEVE_FROM`` of the score it
has against itself; postings hold scores in that unit, so one threshold serves
all. Passages and blocks of items whose upper bounds stay below it are skipped
(block-max WAND), which changes no result.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from functools import reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blockledger.llm.tables import packed, plain_words, read, unpacked

K1, B = 1.2, 0.75
RETRIEVE_FROM = 0.6
OVERLAP = 0.8
SHINGLE_WORDS = 5
BLOCK_ITEMS = 4
COMMON_SHARE = 0.5
# Benchmark text in one index; a larger benchmark is split over several, each sent to the executors in turn.
INDEX_BYTES = 16 << 20


def shingles(words: list[bytes]) -> set[tuple[bytes, ...]]:
    return set(zip(*[words[i:] for i in range(SHINGLE_WORDS)]))


def question_and_answer(text: bytes) -> list[list[bytes]]:
    """An item's words before its last sentence or line, and those of it; one part if either is too short for a shingle."""
    parts = [plain_words(p) for p in re.split(rb"(?<=[.?!:])\s+|\n", text)]
    parts = [p for p in parts if p]
    # A last sentence too short for a shingle takes in the one before.
    while len(parts) > 1 and len(parts[-1]) < SHINGLE_WORDS:
        parts[-2:] = [parts[-2] + parts[-1]]
    question = sum(parts[:-1], [])
    return [question, parts[-1]] if len(question) >= SHINGLE_WORDS else [question + parts[-1]]


def share_in_order(part: list[bytes], stretch: list[bytes]) -> float:
    """Share of the part's words in its longest common subsequence with ``stretch``; bit i of ``free`` is word i."""
    places: dict[bytes, int] = {}
    for i, word in enumerate(part):
        places[word] = places.get(word, 0) | 1 << i
    every = free = (1 << len(part)) - 1
    for word in stretch:
        same = free & places.get(word, 0)
        free = (free + same | free - same) & every
    return 1 - free.bit_count() / len(part)


class ItemIndex:
    """Inverted index of test items with the largest score of each block of items."""

    def __init__(self, items: list[tuple[int, bytes]]):
        items = [(item, text) for item, text in items if len(plain_words(text)) >= SHINGLE_WORDS]
        words = [plain_words(text) for _, text in items]
        self.ids = [item for item, _ in items]
        self.parts = [question_and_answer(text) for _, text in items]
        self.longest = max(map(len, words), default=1)
        found = Counter(t for w in words for t in set(w))
        mean = sum(map(len, words)) / max(len(words), 1)
        postings: dict[bytes, list[tuple[int, float]]] = {}
        for at, w in enumerate(words):
            scores = {t: np.log(1 + (len(words) - found[t] + 0.5) / (found[t] + 0.5)) * n * (K1 + 1)
                      / (n + K1 * (1 - B + B * len(w) / mean)) for t, n in Counter(w).items()}
            own = RETRIEVE_FROM * sum(scores.values())
            for t, score in scores.items():
                postings.setdefault(t, []).append((at, score / own))
        self.bound = {t: max(s for _, s in p) for t, p in postings.items()}
        self.postings = {t: (np.array([at for at, _ in p]), np.array([s for _, s in p])) for t, p in postings.items()}
        self.blocks = {}
        for t, (at, score) in self.postings.items():
            block, start = np.unique(at // BLOCK_ITEMS, return_index=True)
            self.blocks[t] = block, np.maximum.reduceat(score, start)
        self._split_terms(len(words))

    def _split_terms(self, n_items: int) -> None:
        """Set frequent terms apart: as many as give no item over COMMON_SHARE together.

        They count in full for every passage; only rare terms are looked up to
        bound the scores of all passages of a text at once.
        """
        common, rare = np.zeros(n_items), set(self.postings)
        for t in sorted(rare, key=lambda t: (-len(self.postings[t][0]), t)):
            at, score = self.postings[t]
            if (common[at] + score).max() > COMMON_SHARE:
                break
            common[at] += score
            rare.remove(t)
        terms = sorted(rare)
        self.rare = {t: i for i, t in enumerate(terms)}
        self.common = np.array([common[at:at + BLOCK_ITEMS].max() for at in range(0, n_items, BLOCK_ITEMS)])
        counts = [len(self.blocks[t][0]) for t in terms]
        self.first = np.concatenate(([0], np.cumsum(counts, dtype=np.int64)))
        self.rare_blocks, self.rare_most = (
            np.concatenate([self.blocks[t][i] for t in terms]) if terms else np.zeros(0, int) for i in (0, 1))

    def likely(self, words: list[bytes]) -> np.ndarray:
        """Numbers of the passages in which a block of items may reach the threshold; passage k starts at k * longest."""
        term = np.fromiter(map(self.rare.get, words, repeat(-1)), np.int64, len(words))
        at = np.flatnonzero(term >= 0)
        first, count = self.first[term[at]], self.first[term[at] + 1] - self.first[term[at]]
        entry = np.arange(count.sum()) + np.repeat(first - np.cumsum(count) + count, count)
        part, blocks, parts = np.repeat(at // self.longest, count), len(self.common), (len(words) - 1) // self.longest + 1
        bound = np.bincount(part * blocks + self.rare_blocks[entry], self.rare_most[entry], parts * blocks).reshape(parts, blocks)
        bound[:-1] += bound[1:].copy()
        return np.flatnonzero((bound + self.common >= 1 - 1e-6).any(1))

    def retrieve(self, terms: list[bytes]) -> list[int]:
        """Items that score at least 1 for the distinct ``terms``; blocks that can't reach it aren't scored."""
        blocks, most = (np.concatenate(x) for x in zip(*[self.blocks[t] for t in terms]))
        open_blocks = np.bincount(blocks, most) >= 1 - 1e-9
        if not open_blocks.any():
            return []
        at, score = (np.concatenate(x) for x in zip(*[self.postings[t] for t in terms]))
        inside = open_blocks[at // BLOCK_ITEMS]
        return np.flatnonzero(np.bincount(at[inside], score[inside]) >= 1 - 1e-9).tolist() if inside.any() else []

    def overlaps(self, at: int, passage: list[bytes], here: dict[tuple[bytes, ...], list[int]]) -> list[float]:
        """How much of each part of an item is in ``passage``, whose shingles start at the places in ``here``.

        A part counts by its shingles. Where OVERLAP of the whole item's
        shingles are there, it also counts by its words in order, as one
        changed word can void all shingles of a short part.
        """
        parts = self.parts[at]
        own = [shingles(part) for part in parts]
        shares = [len(s & here.keys()) / len(s) for s in own]
        words = sum(parts, [])
        whole = list(zip(*[words[i:] for i in range(SHINGLE_WORDS)]))
        if min(shares) >= OVERLAP or len(set(whole) & here.keys()) < OVERLAP * len(set(whole)):
            return shares
        # Where the item would start, by each of its shingles.
        starts = [[place - i for place in here.get(shingle, ())] for i, shingle in enumerate(whole)]
        first = 0
        for i, part in enumerate(parts):
            end, spare = first + len(part), len(part) // SHINGLE_WORDS
            near = sum(starts[max(first - SHINGLE_WORDS, 0):end + 1], []) or sum(starts, [])
            stretch = passage[max(min(near) + first - spare, 0):max(near) + end + spare]
            shares[i] = max(shares[i], share_in_order(part, stretch))
            first = end
        return shares

    def leaks(self, text: bytes | None) -> dict[int, tuple[float, float]]:
        """Items found in ``text`` with the overlap of question and answer, both at least OVERLAP."""
        words, found = plain_words(text), {}
        if not words or not self.ids:
            return found
        # Any stretch as long as the longest item lies within one passage of twice that length.
        for start in (self.likely(words) * self.longest).tolist():
            passage = words[start:start + 2 * self.longest]
            terms = [t for t in set(passage) if t in self.bound]
            if sum(map(self.bound.get, terms)) < 1 - 1e-9:
                continue
            hits = self.retrieve(terms)
            here: dict[tuple[bytes, ...], list[int]] = {}
            for place, shingle in enumerate(zip(*[passage[i:] for i in range(SHINGLE_WORDS)]) if hits else ()):
                here.setdefault(shingle, []).append(place)
            for at in hits:
                shares = self.overlaps(at, passage, here)
                if min(shares) >= OVERLAP and min(shares) > min(found.get(self.ids[at], (0.0,))):
                    found[self.ids[at]] = (shares[0], shares[-1])
        return found


def leaked_items(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """doc_id, item_id, ``question_overlap`` and ``answer_overlap`` for each test item found in a document.

    Null and empty texts match nothing, and neither do items of fewer than
    ``SHINGLE_WORDS`` words. Repeated documents give repeated rows; repeated
    items are indexed once.
    """
    spark = docs.sparkSession
    items = benchmark.select("item_id", F.col("text").cast("binary").alias("text")).where("text is not null").distinct()
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shards = -(-total // INDEX_BYTES) or 1

    def search(shard: int) -> DataFrame:
        rows = items.where(F.pmod(F.xxhash64("text"), F.lit(shards)) == shard).orderBy("item_id", "text").collect()
        index = spark.sparkContext.broadcast(ItemIndex([(r.item_id, bytes(r.text)) for r in rows]))

        def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            find = index.value.leaks
            for batch in batches:
                hits = [(doc.as_py(), item, *shares) for doc, text in zip(batch.column(0), batch.column(1))
                        for item, shares in find(text.as_py()).items()]
                if hits:
                    yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*hits)], names)

        names = ["doc_id", "item_id", "question_overlap", "answer_overlap"]
        return docs.select("doc_id", F.col("text").cast("binary").alias("text")).mapInArrow(
            scan, "doc_id long, item_id long, question_overlap double, answer_overlap double")

    return reduce(DataFrame.union, map(search, range(shards)))


def without_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the documents that hold a test item.

    Rows with the same doc_id go together if one of them holds an item, and rows without one always stay.
    """
    gone = leaked_items(docs, benchmark).select("doc_id").distinct()
    return unpacked(packed(docs).withColumn("doc_id", F.col("row.doc_id")).join(gone, "doc_id", "left_anti"))


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Test items found in the documents, one row per document and item."""
    return leaked_items(read(spark, sf_dir, "documents"), read(spark, sf_dir, "benchmark"))
