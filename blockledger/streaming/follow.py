"""Follow the node: load landed responses as a stream, one attempt per micro-batch.

The landed responses are read with ``readStream`` and a fixed schema; each
micro-batch runs in ``foreachBatch``:

1. keep the earliest response per height (ties: smaller hash);
2. drop heights the store already holds — a loaded height is final, so
   repeats, late duplicates and replays of a batch after a restart are
   skipped by this anti join;
3. decode and append through the same all-or-nothing load as the bulk path,
   which resolves spends and maintains the per-address balance deltas.

The store keeps what is unspent or waiting while it follows, so a micro-batch
joins its rows with that instead of all history.

The streaming checkpoint records which input files each batch consumed, so a
restart neither loses nor repeats a batch; a batch cut short before its
blocks landed is invisible and is loaded again. No watermark is used: a late
block is just a missing height and is always accepted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blockledger import schema as S
from blockledger.plans.blocks import feed_nested, first_places, sent_if_small
from blockledger.plans.load import load_attempt
from blockledger.plans.store import Store
from blockledger.sources.tables import with_place

# Micro-batches after which the changes to what is open are merged into a new snapshot.
SNAPSHOT_EVERY = 100


def load_feed_batch(store: Store, batch: DataFrame, batch_id: int) -> str | None:
    """Load one micro-batch of landed responses; return the load id, if any."""
    stored = store.table("blocks").select(F.col("id").alias("height"))
    fresh = sent_if_small(first_places(batch).join(stored, "height", "left_anti").select("file", "row"))
    if fresh.isEmpty():
        return None
    return load_attempt(store, feed_nested(batch.join(fresh, ["file", "row"], "left_semi")), f"feed-{batch_id}")


def feed_stream(spark: SparkSession, folder: str, file_glob: str | None = None,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Landed node responses as a stream: Parquet files in ``folder``.

    ``file_glob`` keeps only matching file names, for a folder shared with
    other tables.
    """
    reader = spark.readStream.schema(S.BLOCK_FEED)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return with_place(reader.parquet(folder))


def follow(store: Store, stream: DataFrame, checkpoint_location: str, available_now: bool = True,
           processing_time: str = "15 seconds"):
    """Start following; with ``available_now`` run until the landed input is consumed.

    The store's views are registered at the end, or after each micro-batch of a stream that goes on.
    """
    if store.snapshot is None:
        store.track_open()

    def load(batch: DataFrame, batch_id: int) -> None:
        if batch_id % SNAPSHOT_EVERY == SNAPSHOT_EVERY - 1:
            store.track_open()
        load_feed_batch(store, batch, batch_id)
        if not available_now:
            store.register_views()

    writer = (stream.writeStream
              .foreachBatch(load)
              .option("checkpointLocation", checkpoint_location))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    query = writer.start()
    if available_now:
        query.awaitTermination()
        store.register_views()
    return query
