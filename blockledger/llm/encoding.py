"""Sentence-piece encoding and decoding by a Viterbi search that distinct words share.

The distinct words of a batch are sorted, which is a depth-first walk of their
trie: each word goes on from the forward scores of the prefix it shares with
the word before it.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blockledger.llm.pieces import Pieces, default_model, marked_words, shared_length
from blockledger.llm.tables import grouped, read

# Texts encoded together, in characters, and words remembered between such groups: they bound a worker's memory.
GROUP_CHARS = 4 << 20
REMEMBERED = 500_000


def encode_words(words: Iterable[str], pieces: Pieces) -> dict[str, tuple[int, ...]]:
    """The ids of each word's most probable pieces."""
    forward, starts, previous, ids = [0.0], [0], "", {}
    for word in sorted(words):
        shared = shared_length(word, previous)
        del forward[shared + 1:], starts[shared + 1:]
        for end in range(shared + 1, len(word) + 1):
            score, start = pieces.best_last(word, end, forward)
            forward.append(score)
            starts.append(start)
        found, end = [], len(word)
        while end:
            found.append(pieces.spell(word[starts[end]:end]))
            end = starts[end]
        ids[word] = tuple(chain.from_iterable(reversed(found)))
        previous = word
    return ids


def decode(ids: Iterable[int], pieces: Pieces) -> str:
    """The text that was encoded as ``ids``."""
    return b"".join(map(pieces.bytes.__getitem__, ids)).decode(errors="replace")[1:]


def encoder(spark: SparkSession, model_file: str | None = None):
    """A column function from texts to token ids; null stays null, an empty text has no ids."""
    pieces = spark.sparkContext.broadcast(Pieces(model_file or default_model()))

    @F.arrow_udf("array<int>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        known: dict[str, tuple[int, ...]] = {}
        for texts in batches:
            ids, ends = array("i"), [0]
            for group in grouped(texts, GROUP_CHARS):
                words = [marked_words(t or "") for t in group]
                known.update(encode_words((w for w in set().union(*words) if w not in known), pieces.value))
                for own in words:
                    ids.extend(chain.from_iterable(map(known.__getitem__, own)))
                    ends.append(len(ids))
                if len(known) > REMEMBERED:
                    known = {}
            yield pa.ListArray.from_arrays(
                pa.array(ends, pa.int32()), pa.array(np.frombuffer(ids, np.int32) if ids else [], pa.int32()),
                mask=texts.is_null())

    return encode


def decoder(spark: SparkSession, model_file: str | None = None):
    """A column function from token ids back to the text; null stays null."""
    pieces = spark.sparkContext.broadcast(Pieces(model_file or default_model()))

    @F.arrow_udf("string")
    def text_of(ids: pa.Array) -> pa.Array:
        # One list at a time, so that long batches don't become Python integers at once.
        return pa.array([decode(own.values.to_numpy().tolist(), pieces.value) if own.is_valid else None for own in ids], pa.string())

    return text_of


def encode_documents(docs: DataFrame, model_file: str | None = None) -> DataFrame:
    """doc_id, ``token_ids``, ``n_tokens`` and the ``text`` decoded from the ids, which equals the text given.

    A null text stays null throughout; an empty one has no ids.
    """
    spark = docs.sparkSession
    return (docs.select("doc_id", encoder(spark, model_file)("text").alias("token_ids"))
            .select("doc_id", "token_ids", F.size("token_ids").alias("n_tokens"),
                    decoder(spark, model_file)("token_ids").alias("text")))


def token_ids(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document as token ids, with the text decoded from them."""
    return encode_documents(read(spark, sf_dir, "documents"))
