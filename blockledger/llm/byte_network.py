"""Text quality by a convolutional network over bytes, in numpy.

Filters read eight bytes every four. Their strongest answers in overlapping
chunks, averaged over all chunks of the text, give one probability. A bounded
sample of labelled rows is enough to learn the filters, so the driver fits them;
scoring covers every byte of every text.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blockledger.llm.tables import read

WIDTH, STRIDE = 8, 4
FILTERS = 24
# Filter places in half a chunk; a chunk is two halves, so chunks overlap by one.
HALF = 32
SEGMENT = HALF * STRIDE * 512
# Labelled rows to learn from for each label, and the bytes of their texts after which no more are taken. Each text is taken whole.
SAMPLE_ROWS = 1500
SAMPLE_BYTES = 16 << 20
PASSES = 12
THRESHOLD = 0.3


def byte_features() -> np.ndarray:
    """What a filter sees of each byte: its bits, and whether it is a capital, small letter, digit, blank or beyond ASCII."""
    value = np.arange(256)
    bits = (value[:, None] >> np.arange(8) & 1) * 2 - 1
    kinds = [(value >= 65) & (value <= 90), (value >= 97) & (value <= 122), (value >= 48) & (value <= 57),
             (value == 32) | (value >= 9) & (value <= 13), value >= 128]
    features = np.hstack([bits * 0.3, np.stack(kinds, 1)]).astype(np.float32)
    features[0] = 0  # also stands for the end of a text
    return features


FEATURES = byte_features()


def windows(text: np.ndarray) -> np.ndarray:
    """The features under a filter at each of its places; the last axis but one of ``text`` is bytes."""
    seen = FEATURES[text]
    views = np.lib.stride_tricks.sliding_window_view(seen, WIDTH, axis=-2)[..., ::STRIDE, :, :]
    return np.ascontiguousarray(views).reshape(*views.shape[:-2], -1)


def padded(text: bytes | None) -> np.ndarray:
    """The bytes of a text, with zeros after them up to a whole number of half chunks, two at least, and a filter's width."""
    text = text or b""
    halves = max(-(-len(text) // (HALF * STRIDE)), 2)
    whole = np.zeros(halves * HALF * STRIDE + WIDTH - STRIDE, np.uint8)
    whole[:len(text)] = np.frombuffer(text, np.uint8)
    return whole


def strongest(text: np.ndarray, filters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each filter's strongest answer in every half chunk of a padded text, and its place. Long texts are read in segments."""
    most, places = [], []
    for at in range(0, len(text) - WIDTH + STRIDE, SEGMENT):
        answers = (windows(text[at:at + SEGMENT + WIDTH - STRIDE]) @ filters).reshape(-1, HALF, filters.shape[1])
        place = answers.argmax(1)
        most.append(np.take_along_axis(answers, place[:, None], 1)[:, 0])
        places.append(place + at // STRIDE + np.arange(len(place))[:, None] * HALF)
    return np.concatenate(most), np.concatenate(places)


@dataclass
class ByteNetwork:
    filters: np.ndarray
    bias: np.ndarray
    weights: np.ndarray
    offset: float

    def score(self, text: bytes | None) -> float:
        """Probability of label 1."""
        most, _ = strongest(padded(text), self.filters)
        pooled = np.maximum(np.maximum(most[:-1], most[1:]) + self.bias, 0).mean(0)
        return float(1 / (1 + np.exp(-np.clip(pooled @ self.weights + self.offset, -30, 30))))


def fit(texts: list[bytes], labels: np.ndarray, share: float, passes: int = PASSES) -> ByteNetwork:
    """Learn from whole ``texts``; ``share`` is that of label 1 among all labelled rows, whatever it is in the sample."""
    own = labels.mean() if len(labels) else 0.5
    if own in (0, 1) or not len(labels):
        share = np.clip(share if len(labels) else 0.5, 0.01, 0.99)
        return ByteNetwork(np.zeros((WIDTH * FEATURES.shape[1], 1), np.float32), np.zeros(1), np.zeros(1), float(np.log(share / (1 - share))))
    random = np.random.default_rng(1)
    whole = [padded(text) for text in texts]
    parts = [random.normal(0, 0.15, (WIDTH * FEATURES.shape[1], FILTERS)), np.zeros(FILTERS), random.normal(0, 0.3, FILTERS), np.zeros(1)]
    parts = [p.astype(np.float32) for p in parts]
    means, squares, turn = [np.zeros_like(p) for p in parts], [np.zeros_like(p) for p in parts], 0
    for done in range(passes):
        order = random.permutation(len(texts))
        for at in range(0, len(order), 32):
            filters, bias, weights, offset = parts
            slopes = [np.zeros_like(p) for p in parts]
            rows = order[at:at + 32]
            for row in rows:
                most, place = strongest(whole[row], filters)
                left = most[:-1] >= most[1:]
                place, most = np.where(left, place[:-1], place[1:]), np.maximum(most[:-1], most[1:]) + bias
                pooled = np.maximum(most, 0).mean(0)
                error = (1 / (1 + np.exp(-np.clip(pooled @ weights + offset, -30, 30))) - labels[row]) / len(rows)
                back = error * weights * (most > 0) / len(most)
                slopes[0] += filter_slopes(whole[row], place, back)
                slopes[1] += back.sum(0)
                slopes[2] += pooled * error
                slopes[3] += error
            slopes[2] += 1e-4 * weights
            turn += 1
            rate = 0.01 * (1 - done / passes)
            for i, slope in enumerate(slopes):
                means[i] = 0.9 * means[i] + 0.1 * slope
                squares[i] = 0.99 * squares[i] + 0.01 * slope ** 2
                parts[i] = (parts[i] - rate * means[i] / (1 - 0.9 ** turn) / (np.sqrt(squares[i] / (1 - 0.99 ** turn)) + 1e-7)).astype(np.float32)
    shift = np.log(share / (1 - share)) - np.log(own / (1 - own))
    return ByteNetwork(parts[0], parts[1], parts[2], float(parts[3][0] + shift))


def filter_slopes(text: np.ndarray, place: np.ndarray, back: np.ndarray) -> np.ndarray:
    """How the error changes with each weight of the filters: sums over the bytes that each filter saw at its strongest.

    Bytes of one value under one weight of a filter count together, so nothing grows with the text but the sums' terms.
    """
    slopes = np.empty((FEATURES.shape[1], WIDTH, back.shape[1]), np.float32)
    for step in range(WIDTH):
        seen = text[place * STRIDE + step] + 256 * np.arange(back.shape[1])
        slopes[:, step] = (np.bincount(seen.ravel(), back.ravel(), 256 * back.shape[1]).reshape(-1, 256) @ FEATURES).T
    return slopes.reshape(-1, back.shape[1])


def held_out(doc_id: Column) -> Column:
    """Whether a row is kept from learning: one in five, by its id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def learn_quality(docs: DataFrame, labels: DataFrame, rows: int = SAMPLE_ROWS, most_bytes: int = SAMPLE_BYTES) -> ByteNetwork:
    """Fit the network on up to ``rows`` labelled documents of each label, chosen by a hash of their ids.

    Their texts are taken whole, in that order, until one label's fill ``most_bytes``.
    Rows that are held out, unlabelled or without a text take no part; repeated
    ones count as often as they are there. Without any, every score is one half; with one label only, its share.
    """
    usable = labels.where(~held_out(F.col("doc_id")) & F.col("quality").isin(0, 1)).select("doc_id", "quality")
    counts = {r.quality: r["count"] for r in usable.groupBy("quality").count().collect()}
    chosen = None
    for label in sorted(counts):
        part = usable.where(F.col("quality") == label).orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
        chosen = part if chosen is None else chosen.union(part)
    if chosen is None:
        return fit([], np.array([]), 0.5)
    texts = docs.select("doc_id", F.col("text").cast("binary").alias("text")).where("text is not null")
    before = F.sum("n_bytes").over(Window.partitionBy("quality").orderBy(F.xxhash64("doc_id"), "doc_id").rowsBetween(Window.unboundedPreceding, -1))
    # The window holds ids and sizes of the bounded sample only.
    fitting = (texts.join(F.broadcast(chosen), "doc_id").select("doc_id", "quality", F.octet_length("text").alias("n_bytes"))
               .withColumn("before", F.coalesce(before, F.lit(0))).where(F.col("before") < most_bytes).select("doc_id", "quality").distinct())
    found = texts.join(F.broadcast(fitting), "doc_id").collect()
    found.sort(key=lambda r: (r.doc_id, r.text))
    return fit([bytes(r.text) for r in found], np.array([r.quality for r in found], float), counts.get(1, 0) / sum(counts.values()))


def scored(docs: DataFrame, network: ByteNetwork) -> DataFrame:
    """doc_id and ``score``, the probability that the whole text is good; null and empty texts get one too."""
    shared = docs.sparkSession.sparkContext.broadcast(network)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array([shared.value.score(t.as_py()) for t in texts], pa.float64())

    return docs.select("doc_id", score(F.col("text").cast("binary")).alias("score"))


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's quality by a network learned from four fifths of the labels."""
    docs = read(spark, sf_dir, "documents")
    return scored(docs, learn_quality(docs, read(spark, sf_dir, "labels"))).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
