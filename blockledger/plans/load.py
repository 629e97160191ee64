"""Loads: append decoded blocks to the store, all or nothing per attempt.

One attempt: flatten the nested blocks (default rules), check the new rows
against the store rules (nothing is written on a violation), append ``trxs``,
``outputs`` and ``inputs``, then only the spent rows the new rows create
(new inputs against all outputs, old inputs against new outputs), the
per-address balance deltas, and ``blocks`` last.

The bulk load resumes after the highest stored height and commits height
batches in order, so any number of stops and reruns give the tables of one
uninterrupted load. The gap backfill loads missing heights below the source
tip, ten lowest first per cycle, from the block files or, failing that, the
node responses.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blockledger.operators import coverage, flatten, ledger, unspent, validate
from blockledger.plans.blocks import (
    BROADCAST_BYTES, FileChain, feed_nested, first_places, on_chain, sent_if_small, total_bytes)
from blockledger.plans.store import Store, balance_deltas
from blockledger.session import cut_lineage, written

# Called with a stage name ("children_written") during an attempt; raising
# from it stops the attempt there, as a crash would.
Interrupt = Callable[[str], None]


def load_attempt(store: Store, nested: DataFrame, label: str, interrupt: Interrupt | None = None,
                 broadcast_bytes: int = BROADCAST_BYTES) -> str:
    """Append canonical nested blocks, all or nothing; return the load id."""
    return load_batches(store, nested.withColumn("batch", F.lit(0)), [0], label, interrupt, broadcast_bytes)[0]


def load_batches(store: Store, nested: DataFrame, batches: list[int], label: str, interrupt: Interrupt | None = None,
                 broadcast_bytes: int = BROADCAST_BYTES) -> list[str]:
    """Append canonical nested blocks, one load for each value of their column ``batch``; return the load ids.

    The rows of all batches are checked and written in one pass, and spends are
    matched once, so the history is scanned as often for many batches as for
    one. Then the batches are committed in ascending order of ``batches``;
    the tables are exact after each.
    """
    prefix = store.new_load_id(label)
    load_ids = {batch: f"{prefix}-{batch:012d}" for batch in sorted(batches)}
    nested = written(nested.withColumn(
        "load_id", F.concat(F.lit(f"{prefix}-"), F.lpad(F.col("batch").cast("string"), 12, "0"))), "nested")
    own = ["load_id"]
    new_blocks = cut_lineage(flatten.blocks_rows(nested, keep=own))
    new = {"trxs": flatten.trxs_rows(nested, keep=own), "outputs": flatten.outputs_rows(nested, keep=own),
           "inputs": flatten.inputs_rows(nested, keep=own)}
    # The sizes that decide how spends are joined come from the job that checks the rows.
    sizes = [new[name].agg(total_bytes(new[name]).alias("violations"))
             .select(F.lit(name).alias("table_name"), F.lit("bytes").alias("rule"), "violations")
             for name in ("outputs", "inputs")]
    checked = validate.violations(new_blocks, *new.values()).unionByName(sizes[0]).unionByName(sizes[1]).collect()
    validate.raise_on_violations([r for r in checked if r.rule != "bytes"])
    new_bytes = max(r.violations for r in checked if r.rule == "bytes")

    def write(table: str, rows: DataFrame) -> DataFrame:
        # Rows of one batch are brought together, or every task would write a file for each batch.
        store.write_child(table, rows.repartitionByRange("load_id", rows.columns[0]) if len(load_ids) > 1 else rows)
        return store.read_attempt(table, prefix)

    # The new rows are not visible yet, so the store's tables exclude them.
    small = new_bytes <= broadcast_bytes
    _, outputs, inputs = [write(table, rows) for table, rows in new.items()]
    if store.snapshot is None:
        old_outputs, old_inputs = store.table("outputs"), store.table("inputs")
    else:
        old_outputs, old_inputs = touched_rows(store, outputs, inputs, new_blocks, small)
        old = F.lit("").alias("load_id")
        write("open", unspent.open_changes(old_outputs.select("*", old).unionByName(outputs), old_inputs.select("*", old).unionByName(inputs)))
    spent = write("spent", ledger.spent_delta(old_outputs, old_inputs, outputs, inputs, small))
    write("balances", balance_deltas(outputs, spent, *own))
    for load_id in load_ids.values():
        if interrupt is not None:
            interrupt("children_written")
        store.commit_blocks(new_blocks.filter(F.col("load_id") == load_id), load_id)
    return list(load_ids.values())


def import_tables(store: Store, tables: dict[str, DataFrame]) -> str:
    """Fill an empty store with the rows of another ledger's tables, all or nothing; return the load id.

    All rows are kept, repeated ones too, but those of ``spent``. These are only
    read to check them, and matched anew, as other loaders append them again on each run.
    """
    if not store.table("blocks").isEmpty():
        raise ValueError("tables can be imported into an empty store only")
    load_id = store.new_load_id("import")

    def write(table: str, rows: DataFrame) -> DataFrame:
        store.write_child(table, rows.withColumn("load_id", F.lit(load_id)))
        return store.read_attempt(table, load_id)

    tables["spent"].write.format("noop").mode("overwrite").save()
    write("trxs", tables["trxs"])
    outputs, inputs = write("outputs", tables["outputs"]), write("inputs", tables["inputs"])
    spent = write("spent", ledger.spent_outputs(outputs, inputs))
    write("balances", balance_deltas(outputs, spent))
    if store.snapshot is not None:
        write("open", unspent.open_changes(outputs, inputs))
    store.commit_blocks(tables["blocks"], load_id)
    return load_id


def touched_rows(store: Store, outputs: DataFrame, inputs: DataFrame, blocks: DataFrame, small: bool) -> tuple[DataFrame, DataFrame]:
    """The stored output rows and inputs at the outpoints that new rows create or spend.

    They come from what the store keeps open. All history is searched only for
    inputs whose outpoint is neither open nor new. If a new transaction is a
    stored one repeated, its outputs may be spent already, so they are searched too.
    """
    sent = F.broadcast if small else lambda df: df
    created = outputs.select(*unspent.OUTPOINT).distinct()
    spends = inputs.select(F.col("in_hash").alias("tx_hash"), F.col("in_index").alias("index")).distinct()
    points = created.union(spends).distinct()
    opened = cut_lineage(store.open_rows(sent(points)))
    open_outputs, open_inputs = unspent.stored_rows(opened)

    def searched(unknown: DataFrame) -> tuple[DataFrame, DataFrame]:
        unknown = cut_lineage(unknown.join(opened, unspent.OUTPOINT, "left_anti"))
        if unknown.isEmpty():
            return open_outputs, open_inputs
        return (open_outputs.unionByName(cut_lineage(store.table("outputs").join(sent(unknown), unspent.OUTPOINT, "left_semi"))),
                open_inputs.unionByName(cut_lineage(store.table("inputs").join(
                    sent(unknown.toDF("in_hash", "in_index")), ["in_hash", "in_index"], "left_semi"))))

    old_outputs, old_inputs = searched(spends.join(created, unspent.OUTPOINT, "left_anti"))
    # The first of several repeated transactions shows by its inputs, which are stored too, or is a coinbase.
    again = (old_inputs.select("tx_hash").join(inputs.select("tx_hash"), "tx_hash", "left_semi")
             .union(store.table("blocks").select("coinbase").join(F.broadcast(blocks.select("coinbase")), "coinbase", "left_semi")))
    return (old_outputs, old_inputs) if again.isEmpty() else searched(points)


def _max_height(df: DataFrame, col: str = "height"):
    row = df.agg(F.max(col)).first()
    return None if row is None else row[0]


def bulk_load(store: Store, chain: FileChain, start: int | None = None, end: int | None = None,
              batch_blocks: int | None = None, interrupt: Interrupt | None = None,
              collect_statistics: bool = True) -> list[str]:
    """Load the active-chain heights in ``[start, end)`` that the store lacks.

    ``start`` defaults to one past the highest stored height (holes below it
    stay missing), ``end`` to one past the highest derived height. Batches
    of ``batch_blocks`` heights commit in ascending order. Afterwards the
    table statistics are collected and the tables and ``accounts`` view
    registered.
    """
    blocks = store.table("blocks")
    if start is None:
        start = coverage.resume_height(blocks).first()[0]
    if end is None:
        top = _max_height(chain.resolution.active)
        end = start if top is None else max(start, top + 1)
    if start is not None and end is not None and start > end:
        raise ValueError(f"start {start} is after end {end}")
    wanted = (chain.resolution.active
              .filter((F.col("height") >= F.lit(start)) & (F.col("height") < F.lit(end)))
              .join(blocks.select(F.col("id").alias("height")), "height", "left_anti"))
    wanted = cut_lineage(wanted)
    step = batch_blocks or max(end - start, 1)
    # Batch numbers that hold a height: at most (end - start) / step small rows.
    batch = F.floor((F.col("height") - start) / step)
    batches = [r[0] for r in wanted.select(batch).distinct().collect()]
    loads = []
    if batches:
        nested = on_chain(chain.decoded, wanted).withColumn("batch", batch)
        loads = load_batches(store, nested, batches, f"bulk-{start}", interrupt)
    if collect_statistics and loads:
        store.collect_statistics()
    store.register_views()
    return loads


@dataclass
class Backfill:
    """Heights loaded per cycle, and missing heights no source holds."""

    loaded: DataFrame
    unavailable: DataFrame


def gap_sources(blocks: DataFrame, chain: FileChain, feed: DataFrame):
    """Missing heights below the source tip and where each can be loaded from.

    Returns the missing heights (materialised) and the available ones with
    ``hash`` and ``source``: 'files' when on the active chain of the block
    files, else 'feed' for the earliest node response, whose place in the
    landed files is in ``file`` and ``row``. No transactions are read.
    """
    tip = coverage.tip_of(feed)
    missing = cut_lineage(coverage.missing_heights(blocks, tip).withColumnRenamed("id", "height"))
    from_files = chain.resolution.active.select("height", "hash", F.lit("files").alias("source"))
    from_feed = (first_places(feed).join(from_files.select("height"), "height", "left_anti")
                 .select("height", F.unhex("hash").alias("hash"), F.lit("feed").alias("source"), "file", "row"))
    available = from_files.unionByName(from_feed, allowMissingColumns=True).join(missing, "height", "left_semi")
    return missing, available


def unavailable_heights(blocks: DataFrame, chain: FileChain, feed: DataFrame) -> DataFrame:
    """Missing heights below the source tip that no source holds."""
    missing, available = gap_sources(blocks, chain, feed)
    return missing.join(available, "height", "left_anti").select(F.col("height").alias("id"))


def backfill(store: Store, chain: FileChain, feed: DataFrame, per_cycle: int = 10) -> Backfill:
    """Fill the heights missing below the source tip, ``per_cycle`` lowest first.

    A height is available from the active chain of the block files or, when
    the files lack it, from the earliest node response. Each cycle is committed
    by itself; an unavailable height never stops later cycles.
    """
    missing, available = gap_sources(store.table("blocks"), chain, feed)
    plan = cut_lineage(coverage.with_ordinal(available, "height")
                       .withColumn("cycle", (F.floor(F.col("ordinal") / per_cycle) + 1).cast("int")))
    unavailable = missing.join(available, "height", "left_anti").select(F.col("height").alias("id"))

    places = sent_if_small(plan.filter(F.col("source") == "feed").select("file", "row"))
    feed_blocks = feed_nested(feed.join(places, ["file", "row"], "left_semi"))
    file_blocks = on_chain(chain.decoded, plan.filter(F.col("source") == "files").select("hash", "height"))
    cycles = sent_if_small(plan.select("height", F.col("cycle").alias("batch")))
    batches = [r.batch for r in cycles.select("batch").distinct().collect()]
    if batches:
        load_batches(store, file_blocks.unionByName(feed_blocks).join(cycles, "height"), batches, "backfill")
    store.register_views()
    loaded = plan.select(F.col("height").alias("id"), "cycle", "hash", "source")
    return Backfill(loaded=loaded, unavailable=unavailable)
