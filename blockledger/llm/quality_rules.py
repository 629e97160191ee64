"""Quality filtering by weak supervision.

Rules vote on each text or abstain. Expectation-maximisation over the counts of
vote patterns estimates how often each rule is right and what share of the
texts is good; a text is kept when its posterior probability of being good is
at least ``keep_from``. Patterns number at most 3 to the power of the rules,
whatever the number of texts.
"""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from blockledger.llm.tables import packed, read, unpacked
from blockledger.session import cut_lineage

SYMBOLS = b"#*$%&|<>"
MIN_WORDS = 50
REPEAT_SHARE = 0.5
KEEP_FROM = 0.5
FALSE_ALARMS = 0.01
MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_capitals", "n_marks", "n_lines"]


def measure(text: bytes | None) -> tuple[int, ...]:
    """The counts named in MEASURES, over the whole text.

    A repeated word lies in a three-word window found twice or more; a
    repeated line has a word and equals an earlier line. Capitals are A-Z,
    marks are exclamation and question marks.
    """
    text = text or b""
    words = text.split()
    run = b"".join(words)
    chars = len(run) - len(run.translate(None, bytes(range(0x80, 0xC0)))) if not run.isascii() else 0
    windows = list(zip(words, words[1:], words[2:]))
    counts, repeated, covered = Counter(windows), 0, 0
    if len(counts) < len(windows):
        for at, window in enumerate(windows):
            if counts[window] > 1:
                repeated += at + 3 - max(at, covered)
                covered = at + 3
    lines = [line for line in text.split(b"\n") if line.strip()]
    left = len(run.translate(None, SYMBOLS))
    return (len(words), len(run) - chars, len(run) - left, len(lines) - len(set(lines)), repeated,
            len(run) - len(run.translate(None, bytes(range(65, 91)))), run.count(b"!") + run.count(b"?"), len(lines))


@F.arrow_udf(StructType([StructField(name, LongType()) for name in MEASURES]))
def measures(texts: pa.Array) -> pa.Array:
    rows = np.array([measure(t.as_py()) for t in texts], np.int64).reshape(-1, len(MEASURES))
    return pa.StructArray.from_arrays([pa.array(column) for column in rows.T.copy()], MEASURES)


def votes() -> dict[str, Column]:
    """Each rule's vote from the measures: 1 good, -1 bad, 0 abstains between its two bounds."""

    def low_is_good(part: Column, whole: Column, good: float, bad: float) -> Column:
        share = part / F.greatest(whole, F.lit(1))
        return F.when(share <= good, 1).when(share >= bad, -1).otherwise(0)

    n = {name: F.col(f"m.{name}") for name in MEASURES}
    length = n["word_chars"] / F.greatest(n["n_words"], F.lit(1))
    return {
        "symbols": low_is_good(n["n_symbols"], n["n_words"], 0.1, 0.4),
        "repeats": low_is_good(n["n_repeat_words"], n["n_words"], 0.15, 0.4),
        "lines": low_is_good(n["n_dup_lines"], n["n_lines"], 0.3, 0.7),
        "capitals": low_is_good(n["n_capitals"], n["word_chars"], 0.15, 0.5),
        "marks": low_is_good(n["n_marks"], n["n_words"], 0.1, 0.5),
        "word_length": F.when(length.between(3, 9), 1).when((length < 2) | (length > 15), -1).otherwise(0),
    }


def learn(patterns: np.ndarray, counts: np.ndarray, rounds: int = 200) -> np.ndarray:
    """Posterior probability of being good for each vote pattern.

    Each rule has its own chances of voting good, bad or not at all on good and
    on bad texts, so a rule that sees one fault isn't outvoted by those that
    look for others. The start says that a rule condemns one good text in 200 and
    a third of the bad ones. It stays in every round with the weight of a tenth
    of the texts, and no rule is believed to condemn more than ``FALSE_ALARMS``
    of the good texts, so a fault that many texts share can't pass for good.
    """
    start = np.array([[[0.33, 0.07, 0.60]], [[0.005, 0.045, 0.95]]])  # class, rule, vote
    good, chance = 0.85, np.repeat(start, patterns.shape[1], axis=1)
    cast = np.stack([patterns == v for v in (-1, 0, 1)], axis=2).astype(float)
    weight, total = counts.sum() / 10, counts.sum()
    for _ in range(rounds):
        fit = np.einsum("prv,crv->cp", cast, np.log(chance)) + np.log([[1 - good], [good]])
        posterior = 1 / (1 + np.exp(np.clip(fit[0] - fit[1], -500, 500)))
        share = np.stack([1 - posterior, posterior]) * counts
        chance = np.einsum("cp,prv->crv", share, cast) + weight * np.stack([[0.15], [0.85]])[:, :, None] * start
        chance /= chance.sum(2, keepdims=True)
        false = np.minimum(chance[1, :, :1], FALSE_ALARMS)
        chance[1] = np.hstack([false, chance[1, :, 1:] * (1 - false) / (1 - chance[1, :, :1])])
        good = (share[1].sum() + 0.85 * weight) / (total + weight)
    return posterior


def judged(docs: DataFrame, keep_from: float = KEEP_FROM, reuse: bool = False) -> DataFrame:
    """``row`` (the document), its measures ``m``, ``base_failed``, ``p_good`` and ``kept``.

    Texts under ``MIN_WORDS`` words or with over ``REPEAT_SHARE`` of their words
    repeated fail outright and don't take part in the estimate. Null and empty
    texts have no words and fail. With ``reuse`` the rows are written once
    instead of measured twice; use it for rows without their texts.
    """
    n_words = F.col("m.n_words")
    failed = (n_words < MIN_WORDS) | (F.col("m.n_repeat_words") > REPEAT_SHARE * n_words)
    measured = packed(docs).withColumn("m", measures(F.col("row.text").cast("binary")))
    if reuse:
        measured = cut_lineage(measured.withColumn("row", F.col("row").dropFields("text")))
    measured = measured.withColumn("base_failed", failed).withColumn("votes", F.array(*votes().values()))
    seen = measured.where("not base_failed").groupBy("votes").count().orderBy("votes").collect()
    if not seen:
        return measured.withColumns({"p_good": F.lit(0.0), "kept": F.lit(False)})
    posterior = learn(np.array([r.votes for r in seen], float), np.array([r["count"] for r in seen], float))
    table = docs.sparkSession.createDataFrame(
        [(r.votes, float(p)) for r, p in zip(seen, posterior)], "votes array<int>, p_good double")
    return (measured.join(F.broadcast(table), "votes", "left")
            .withColumn("p_good", F.when(F.col("base_failed"), 0.0).otherwise(F.col("p_good")))
            .withColumn("kept", F.col("p_good") >= keep_from))


def good_documents(docs: DataFrame, keep_from: float = KEEP_FROM) -> DataFrame:
    """The rows of ``docs`` worth keeping, as they were."""
    return unpacked(judged(docs, keep_from).where("kept"))


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's measures, the outright failures, and the verdict of the weighted rules."""
    docs = read(spark, sf_dir, "documents").select("doc_id", "text")
    return judged(docs, reuse=True).select(
        "row.doc_id", *[f"m.{name}" for name in MEASURES[:5]], "base_failed", "kept", "p_good")
