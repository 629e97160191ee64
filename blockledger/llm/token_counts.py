"""Tokens per document, from a trie of the distinct words with one forward score for each shared prefix."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blockledger.llm.pieces import Pieces, default_model, marked_words, shared_length
from blockledger.llm.tables import grouped, read

# Texts counted together, in characters, and words remembered between such groups: they bound a worker's memory.
GROUP_CHARS = 4 << 20
REMEMBERED = 1_000_000


def count_words(words: Iterable[str], pieces: Pieces) -> dict[str, int]:
    """The number of tokens on the best path of each word.

    Words go into the trie in sorted order, so it is built depth first and only
    the nodes on the way to the latest word can still get children. Those are
    kept: a forward score and a token count for each. The counts of terminal
    nodes are the result.
    """
    scores, tokens, latest, counts = [0.0], [0], "", {}
    for word in sorted(words):
        shared = shared_length(word, latest)
        del scores[shared + 1:], tokens[shared + 1:]
        for end in range(shared + 1, len(word) + 1):
            score, start = pieces.best_last(word, end, scores)
            scores.append(score)
            spelt = end - start == 1 and word[start] not in pieces.id
            tokens.append(tokens[start] + (len(word[start].encode()) if spelt else 1))
        counts[word] = tokens[-1]
        latest = word
    return counts


def token_counts(docs: DataFrame, model_file: str | None = None) -> DataFrame:
    """doc_id and ``n_tokens``; a null or empty text has none."""
    pieces = docs.sparkSession.sparkContext.broadcast(Pieces(model_file or default_model()))

    @F.arrow_udf("long")
    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        known: dict[str, int] = {}
        for texts in batches:
            totals = []
            for group in grouped(texts, GROUP_CHARS):
                words = [marked_words(t or "") for t in group]
                known.update(count_words((w for w in set().union(*words) if w not in known), pieces.value))
                totals += [sum(map(known.__getitem__, own)) for own in words]
                if len(known) > REMEMBERED:
                    known = {}
            yield pa.array(totals, pa.int64())

    return docs.select("doc_id", count("text").alias("n_tokens"))


def document_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The number of tokens of every document."""
    return token_counts(read(spark, sf_dir, "documents"))
