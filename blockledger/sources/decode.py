"""Distributed decoding of the raw sources into nested block rows.

Both decoders are ``mapInArrow`` jobs: each task reads Arrow batches of raw
rows (a slice of a node block file, or one landed node response, per row), parses them
with the per-row wire helpers and emits small Arrow batches of nested rows.
Everything after decoding is plain DataFrame work.
"""

from __future__ import annotations

from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from blockledger import schema as S
from blockledger.functions.wire import (
    HEADER_SIZE,
    DecodeError,
    nested_transaction,
    parse_block,
    parse_transaction,
    sliced_records,
)

# Serialized bytes of the blocks in one emitted Arrow batch; a single larger block is
# a batch of its own. As Python objects, transactions take many times their size.
BATCH_BYTES = 1 << 20
# Bytes of a file that reach a Python worker in one row; a node's own files have 128 MB.
SLICE_BYTES = 2 << 20


def _arrow(spark_schema):
    return to_arrow_schema(spark_schema)


def _small_batches(rows, schema):
    """Arrow batches of ``(row, size)`` pairs, each of about ``BATCH_BYTES``."""
    held, total = [], 0
    for row, size in rows:
        held.append(row)
        total += size
        if total >= BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(held, schema=schema)
            held, total = [], 0
    if held:
        yield pa.RecordBatch.from_pylist(held, schema=schema)


def _sliced(files: DataFrame) -> DataFrame:
    """Whole files as rows of ``SLICE_BYTES`` at most, in order, with the number ``file`` and the ``size`` of their file."""
    size = F.coalesce(F.length("content"), F.lit(0))
    starts = F.sequence(F.lit(0), F.greatest(size - 1, F.lit(0)), F.lit(SLICE_BYTES))
    return (files.select("path", F.monotonically_increasing_id().alias("file"), size.alias("size"), "content")
            .select("path", "file", "size", F.explode(starts).alias("start"), "content")
            .select("path", "file", "size", F.substring("content", F.col("start") + 1, F.lit(SLICE_BYTES)).alias("content")))


def _slices(batches):
    """``((path, size, file), bytes)`` of each row: a slice of a file or, without ``file``, a whole one."""
    for number, batch in enumerate(batches):
        for at, (path, content) in enumerate(zip(batch.column("path"), batch.column("content"))):
            piece = content.as_buffer() or b""
            if "file" in batch.schema.names:
                yield (path.as_py(), batch.column("size")[at].as_py(), batch.column("file")[at].as_py()), piece
            else:
                yield (path.as_py(), len(piece), (number, at)), piece


def _framed_records(batches):
    """``(path, offset, block)`` of every record of files, whose slices follow each other."""
    for (path, size, _), slices in groupby(_slices(batches), itemgetter(0)):
        offset = 0
        try:
            for offset, raw in sliced_records(map(itemgetter(1), slices), size):
                yield path, offset, raw
        except DecodeError as err:
            raise _malformed(path, offset if err.offset is None else err.offset, err) from err


def _single_records(batches):
    """``(path, offset, block)`` of records that are rows already."""
    for batch in batches:
        for row in zip(*(batch.column(c) for c in ("path", "offset", "block"))):
            yield tuple(value.as_py() for value in row)


def _malformed(path, offset, err):
    return DecodeError(f"malformed block record in {path} at byte {offset}: {err}")


def _parsed_records(records):
    for path, offset, raw in records:
        try:
            block_hash, prev_hash, txs = parse_block(raw)
            for at, tx in enumerate(txs):  # in place, so that no block is held in both shapes
                txs[at] = nested_transaction(tx)
            row = {
                "path": path,
                "offset": offset,
                "hash": block_hash,
                "prev_hash": prev_hash,
                "size": len(raw),
                "txs": txs,
            }
        except (DecodeError, KeyError, ValueError) as err:
            raise _malformed(path, offset, err) from err
        yield row, len(raw)


def _decoded(records):
    return _small_batches(_parsed_records(records), _arrow(S.DECODED_FILE_BLOCK))


def _checked(records):
    """Headers, and the transaction ids in block order if the transactions parse."""
    for path, offset, raw in records:
        try:
            txids = [tx["txid"][::-1] for tx in parse_block(raw)[2]]
        except (DecodeError, KeyError, ValueError):
            txids = None
        yield pa.RecordBatch.from_pylist([{"path": path, "offset": offset, "header": raw[:HEADER_SIZE], "txids": txids}], schema=_arrow(S.BLOCK_HEADER))


def _headers(records):
    for path, offset, raw in records:
        yield pa.RecordBatch.from_pylist([{"path": path, "offset": offset, "header": raw[:HEADER_SIZE], "txids": None}], schema=_arrow(S.BLOCK_HEADER))


def _per_record(blocks: DataFrame, decode, schema) -> DataFrame:
    """Applies ``decode`` to the records of block files: rows of whole files, or of single records."""
    if "block" in blocks.columns:
        return blocks.select("path", "offset", "block").mapInArrow(lambda batches: decode(_single_records(batches)), schema)
    return _sliced(blocks).mapInArrow(lambda batches: decode(_framed_records(batches)), schema)


def record_headers(blocks: DataFrame, with_txids: bool = False) -> DataFrame:
    """``path``, ``offset`` and the 80-byte ``header`` of every block record.

    ``with_txids`` adds the ids of its transactions in block order, each in wire order, null if they don't parse.
    """
    return _per_record(blocks, _checked if with_txids else _headers, S.BLOCK_HEADER)


def decode_block_files(block_files: DataFrame) -> DataFrame:
    """One row per framed block record of every file: ``DECODED_FILE_BLOCK``.

    ``block_files`` has whole files as ``content``, each decoded by one task, or
    single records as ``block``. A malformed record fails the job and names the
    file and the byte offset of the record.
    """
    return _per_record(block_files, _decoded, S.DECODED_FILE_BLOCK)


def _unhex(text):
    return None if text is None else bytes.fromhex(text)


def _parsed_responses(batches):
    for batch in batches:
        # One response at a time becomes Python objects, however many a batch holds.
        for at in range(batch.num_rows):
            row = batch.slice(at, 1).to_pylist()[0]
            txs = []
            for pos, tx in enumerate(row["tx"] or []):
                try:
                    raw = bytes.fromhex(tx["hex"])
                    parsed, end = parse_transaction(memoryview(raw), 0)
                    if end != len(raw):
                        raise DecodeError("bytes left after the transaction")
                except (DecodeError, KeyError, ValueError, TypeError) as err:
                    raise DecodeError(
                        f"transaction {pos} of the response for height {row['height']} does not parse: {err}"
                    ) from err
                nested = nested_transaction(parsed)
                nested["computed_txid"] = nested["txid"]
                nested["txid"] = _unhex(tx["txid"])
                nested["size"] = len(tx["hex"]) // 2
                txs.append(nested)
            yield {
                "height": row["height"],
                "hash": _unhex(row["hash"]),
                "prev_hash": _unhex(row["previousblockhash"]),
                "size": row["size"],
                "received_at": row["received_at"],
                "txs": txs,
                "given_hash": row["hash"],
            }, sum(tx["size"] for tx in txs)


def _feed_batches(batches):
    return _small_batches(_parsed_responses(batches), _arrow(S.DECODED_FEED_BLOCK))


def decode_block_feed(feed: DataFrame) -> DataFrame:
    """One row per landed node response: ``DECODED_FEED_BLOCK``.

    Hashes keep the display order of the response's hex; each transaction is
    parsed from its hex, and a transaction that does not parse fails the job.
    """
    cols = [f.name for f in S.BLOCK_FEED.fields]
    return feed.select(*cols).mapInArrow(_feed_batches, S.DECODED_FEED_BLOCK)


def public_txs(txs_col):
    """Drop the internal fields (``kind``, ``computed_txid``) from a nested txs array."""
    return F.transform(txs_col, lambda t: F.struct(
        t["txid"].alias("txid"),
        t["size"].alias("size"),
        t["inputs"].alias("inputs"),
        F.transform(t["outputs"], lambda o: F.struct(
            o["value"].alias("value"), o["addresses"].alias("addresses"))).alias("outputs"),
    ))


def canonical_txs(txs_col):
    """Nested txs in the canonical ``NESTED_TX`` shape (``kind`` kept)."""
    return F.transform(txs_col, lambda t: F.struct(
        t["txid"].alias("txid"),
        t["size"].alias("size"),
        t["inputs"].alias("inputs"),
        t["outputs"].alias("outputs"),
    ))
