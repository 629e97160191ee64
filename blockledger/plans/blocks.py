"""Nested block rows from the raw sources, ready for flattening.

Node block files: decode once (written to working files, since decoding is the
only Python work), resolve heights against the stored blocks, and keep one
record of each active-chain block. Node responses: keep one response per height
(earliest received, ties: smaller hash) before decoding, so repeats are never
decoded.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blockledger import schema as S
from blockledger.operators.chain import ChainResolution, block_headers, resolve_chain
from blockledger.session import cut_lineage, written
from blockledger.sources.decode import canonical_txs, decode_block_feed, decode_block_files


@dataclass
class FileChain:
    decoded: DataFrame
    resolution: ChainResolution

    @property
    def nested(self) -> DataFrame:
        """One canonical nested row per active-chain block."""
        return on_chain(self.decoded, self.resolution.active)


def decoded_block_files(block_files: DataFrame) -> DataFrame:
    """Decoded records of the node block files with their number of transactions, written once."""
    return written(decode_block_files(block_files).withColumn("n_tx", F.size("txs")), "decoded")


def file_chain(block_files: DataFrame, stored_blocks: DataFrame, from_genesis: bool = False) -> FileChain:
    """The files' blocks and their active chain; ``from_genesis`` as in ``resolve_chain``."""
    decoded = decoded_block_files(block_files)
    return FileChain(decoded, resolve_chain(block_headers(decoded), stored_blocks, from_genesis))


def first_chain(block_files: DataFrame, feed: DataFrame) -> FileChain:
    """The files' blocks and their active chain for an empty store.

    Heights count from the block without a parent. Where the files don't reach
    back to it, the node responses tell the height of the files' oldest parents.
    """
    decoded = decoded_block_files(block_files)
    headers = block_headers(decoded)
    parents = (feed.groupBy(F.unhex("hash").alias("hash")).agg(F.min("height").alias("id"))
               .join(headers.select("hash"), "hash", "left_anti"))
    return FileChain(decoded, resolve_chain(headers, parents, from_genesis=True))


# Measured size up to which rows are broadcast to what they are joined with; above it the join shuffles both sides.
BROADCAST_BYTES = 64 << 20


def total_bytes(df: DataFrame) -> Column:
    """About what the rows of ``df`` take in memory: eight bytes a column, and the lengths of texts and binaries."""
    long = [F.coalesce(F.octet_length(f.name), F.lit(0)) for f in df.schema if f.dataType.typeName() in ("string", "binary")]
    return F.coalesce(F.sum(sum(long, F.lit(8 * len(df.columns)))), F.lit(0)).cast("bigint")


def sent_if_small(rows: DataFrame, max_bytes: int = BROADCAST_BYTES) -> DataFrame:
    """``rows``, materialised and marked for broadcast if their measured size allows it."""
    rows = cut_lineage(rows)
    return F.broadcast(rows) if rows.agg(total_bytes(rows)).first()[0] <= max_bytes else rows


def on_chain(decoded: DataFrame, active: DataFrame) -> DataFrame:
    """Canonical nested rows of the ``active`` blocks, one record per block.

    The first record ``(path, offset)`` of each block is chosen from the
    headers alone; if these keys are small they are broadcast, so the decoded
    block bodies are filtered where they lie instead of being shuffled.
    """
    first = sent_if_small(
        decoded.select("hash", F.struct("path", "offset").alias("_rec"))
        .groupBy("hash").agg(F.min("_rec").alias("_rec"))
        .join(active.select("hash", "height"), "hash")
        .select(F.col("_rec.path").alias("path"), F.col("_rec.offset").alias("offset"), "height"))
    return (decoded.join(first, ["path", "offset"])
            .select("height", "hash", "prev_hash", "size", canonical_txs("txs").alias("txs")))


def earliest_responses(feed: DataFrame) -> DataFrame:
    """One node response per height: earliest ``received_at``, ties smaller hash.

    ``feed`` has the columns ``file`` and ``row`` of ``tables.with_place``. The
    choice reads no transactions; those of the chosen responses are fetched by
    their place. Partial aggregation keeps only one candidate per height per
    task, so repeated heights never pile up in one task.
    """
    return feed.join(sent_if_small(first_places(feed).select("file", "row")), ["file", "row"], "left_semi").select(*S.BLOCK_FEED.names)


def first_places(feed: DataFrame) -> DataFrame:
    """``height``, ``hash``, ``file`` and ``row`` of each height's earliest response."""
    best = F.min(F.struct("received_at", F.lower("hash").alias("lower"), "hash", "file", "row")).alias("r")
    return feed.filter(F.col("height").isNotNull()).groupBy("height").agg(best).select("height", "r.hash", "r.file", "r.row")


def feed_nested(responses: DataFrame) -> DataFrame:
    """Canonical nested rows decoded from node responses."""
    return (decode_block_feed(responses)
            .select("height", "hash", "prev_hash", "size", canonical_txs("txs").alias("txs")))
