"""Packing documents into training sequences by power-of-two decomposition.

A document's token ids are cut into pieces whose lengths are powers of two:
as many of the longest length as fit, then one for each binary digit of the
rest. Each piece is a sequence of its own. Sequences of one length go together
in a batch, so none needs padding and none crosses documents.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterable, Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from blockledger.llm.tables import read
from blockledger.session import ROW_GROUP_BYTES, new_work_dir

MAX_LENGTH = 2048
END_OF_DOCUMENT = 1
ID_BYTES = 4
# Bytes of text that are split into words at once, and parts of words given to the tokenizer at once: they bound a worker's memory.
GROUP_BYTES = 12 << 20
PARTS_AT_ONCE = 10_000
# The end of the Latin letters, which all versions of Unicode agree on.
LATIN_END = "\u0250"
BLANK = re.compile(rb"[ \t\n\r\x0b\f]")


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def _as_binary(ids: Iterable[list[int]]) -> pa.Array:
    """Each list of ids as one binary value, four bytes an id."""
    flat, ends = array("I"), array("i", [0])
    for own in ids:
        flat.extend(own)
        ends.append(ID_BYTES * len(flat))
    return pa.Array.from_buffers(pa.binary(), len(ends) - 1, [None, pa.py_buffer(ends), pa.py_buffer(flat)])


def _encoded(parts: list[str], tokenizer: Tokenizer) -> Iterator[list[int]]:
    for few in batched(parts, PARTS_AT_ONCE):
        yield from (e.ids for e in tokenizer.encode_batch_fast(few, add_special_tokens=False))


def _part_ids(parts: pa.Array, tokenizer: Tokenizer) -> pa.Array:
    """The ids of each part of a word."""
    plain = pc.and_(pc.string_is_ascii(parts), pc.utf8_is_alpha(parts))
    # ASCII letters alone are one run for the model and need no normalising but lower case.
    letters = _as_binary([t.id for t in tokenizer.model.tokenize(part)] for part in pc.ascii_lower(parts.filter(plain)).to_pylist())
    others = _as_binary(_encoded(parts.filter(pc.invert(plain)).to_pylist(), tokenizer))
    return pc.replace_with_mask(pc.replace_with_mask(pa.nulls(len(parts), pa.binary()), plain, letters), pc.invert(plain), others)


def _word_ids(words: pa.Array, tokenizer: Tokenizer) -> pa.Array:
    """The ids of distinct words. Points and commas after a last letter have tokens of their own, so words share the rest."""
    begins = pc.utf8_rtrim(words, ".,")
    last = pc.utf8_slice_codeunits(begins, -1)
    apart = pc.and_(pc.utf8_is_alpha(last), pc.less(last, LATIN_END))
    begins = pc.if_else(apart, begins, words)
    ends = pc.if_else(apart, pc.replace_substring_regex(words, "^.*[^.,]", ""), "")
    parts = pa.chunked_array([begins, ends]).dictionary_encode().unify_dictionaries()
    ids = _part_ids(parts.chunk(0).dictionary, tokenizer)
    return pc.binary_join_element_wise(*[ids.take(chunk.indices) for chunk in parts.chunks], b"")


def ids_of(texts: list[bytes], tokenizer: Tokenizer) -> list[bytes]:
    """The ids of each text, four bytes each, the lowest first. This tokenizer's tokens never cross white space."""
    words = pc.ascii_split_whitespace(pa.array(texts, pa.string()))
    flat = words.flatten().dictionary_encode()
    ids = _word_ids(flat.dictionary, tokenizer).take(flat.indices)
    if not len(ids):
        return [b""] * len(texts)
    # The ids of all words lie behind each other, so a text's are one stretch.
    ends = np.frombuffer(ids.buffers()[1], np.int32)[words.offsets.to_numpy()]
    data = memoryview(ids.buffers()[2] or b"")
    return [bytes(data[start:end]) for start, end in zip(ends, ends[1:])]


def _groups(texts: pa.Array) -> Iterator[list[tuple[bytes, bool]]]:
    """The texts in order, long ones cut at blanks, in lists of about ``GROUP_BYTES``; each with whether a text ends there."""
    group, size = [], 0
    for text in texts:
        text, start = (text.as_py() or "").encode(), 0
        while start is not None:
            blank = BLANK.search(text, start + GROUP_BYTES)
            end = blank.start() if blank else None
            group.append((text[start:end], end is None))
            size, start = size + len(group[-1][0]), end
            if size > GROUP_BYTES:
                yield group
                group, size = [], 0
    yield group


def document_ids(tokenizer_file: str | None = None):
    """A column function from texts to their token ids, four bytes each, and the id that ends a document."""
    path = tokenizer_file or default_tokenizer()

    @F.arrow_udf("binary")
    def ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        tokenizer = Tokenizer.from_file(path)
        for texts in batches:
            yield pa.array(text_ids(texts, tokenizer), pa.binary())

    return ids


def text_ids(texts: pa.Array, tokenizer: Tokenizer) -> Iterator[bytes]:
    parts = []
    for group in _groups(texts):
        for ids, (_, ended) in zip(ids_of([part for part, _ in group], tokenizer), group):
            parts.append(ids)
            if ended:
                yield b"".join([*parts, END_OF_DOCUMENT.to_bytes(ID_BYTES, "little")])
                parts = []


def sequences(docs: DataFrame, max_length: int = MAX_LENGTH, tokenizer_file: str | None = None) -> DataFrame:
    """One row per piece: doc_id, ``start`` in the document's ids, ``length``, its ``ids`` and the document's ``doc_tokens``.

    ``max_length`` is a power of two. A null or empty text has only the id that
    ends a document. Repeated rows and rows without a doc_id are documents of
    their own.
    """
    tokens, full = F.expr(f"octet_length(ids) div {ID_BYTES}"), F.expr(f"doc_tokens div {max_length}")
    # The lowest binary digits of the length, below and including a piece's own, are what is left where it starts.
    pieces = F.concat(
        F.transform(F.filter(F.sequence(F.lit(0).cast("long"), full), lambda i: i < full), lambda i: F.struct(
            (i * max_length).alias("start"), F.lit(max_length).cast("long").alias("length"))),
        F.transform(F.filter(F.array(*[F.lit(1 << k).cast("long") for k in reversed(range(max_length.bit_length() - 1))]),
                             lambda bit: F.col("doc_tokens").bitwiseAND(bit) > 0),
                    lambda bit: F.struct((F.col("doc_tokens") - F.col("doc_tokens").bitwiseAND(2 * bit - 1)).alias("start"),
                                         bit.alias("length"))))
    cut = F.transform("pieces", lambda p: F.struct(p.start.alias("start"), p.length.alias("length"), F.substring(
        F.col("ids"), (p.start * ID_BYTES + 1).cast("int"), (p.length * ID_BYTES).cast("int")).alias("ids")))
    return (docs.select("doc_id", document_ids(tokenizer_file)("text").alias("ids"))
            .select("doc_id", "ids", tokens.cast("long").alias("doc_tokens"))
            .select("doc_id", "ids", "doc_tokens", pieces.alias("pieces"))
            .select("doc_id", "doc_tokens", F.explode(cut).alias("piece"))
            .select("doc_id", "piece.*", "doc_tokens"))


def write_sequences(found: DataFrame, path: str) -> DataFrame:
    """Write sequences with a ``sequence_id`` to a new folder; the rows read back.

    Those of one length lie together in each file, so that a reader of one
    length skips the row groups of the others.
    """
    (found.withColumn("sequence_id", F.monotonically_increasing_id()).sortWithinPartitions("length")
     .write.option("parquet.block.size", ROW_GROUP_BYTES).parquet(path))
    return found.sparkSession.read.parquet(path)


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document packed into sequences on disk; where each piece went, and a checksum of its ids."""
    written = write_sequences(sequences(read(spark, sf_dir, "documents")), new_work_dir(spark, "sequences"))
    return written.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id",
                          F.lit(0).cast("long").alias("offset"))
