"""Replacing loaded blocks that the chain later abandoned.

A followed height is loaded from the first response for it. If the chain goes on
from another block, later responses tell: their parent isn't the loaded block.
The abandoned blocks' rows are then withdrawn and those of the kept blocks take
their place in all tables at once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blockledger import schema as S
from blockledger.operators import flatten, ledger
from blockledger.operators.chain import kept_blocks, longest_lines
from blockledger.plans.blocks import BROADCAST_BYTES, feed_nested, sent_if_small, total_bytes
from blockledger.plans.store import Store, balance_deltas
from blockledger.session import cut_lineage, written


def abandoned_blocks(loaded: DataFrame, feed: DataFrame) -> DataFrame:
    """Heights whose ``loaded`` block (``id``, ``hash``) isn't the one that the responses' longest line goes through.

    Each height keeps the hash with the longest line of successors, the earliest
    received and then the smallest first; the successors of the others are out.
    One row per height that changes: ``id``, ``old_hash``, ``new_hash``.
    """
    hashes = cut_lineage(
        feed.join(loaded.select(F.col("id").alias("height")), "height", "left_semi")
        .groupBy("height", F.unhex("hash").alias("hash"))
        .agg(F.min("received_at").alias("received_at"), F.first(F.unhex("previousblockhash"), True).alias("prev_hash")))
    below = hashes.select(F.col("hash").alias("prev_hash"), (F.col("height") + 1).alias("height"), F.col("hash").alias("parent"))
    linked = cut_lineage(hashes.join(below, ["prev_hash", "height"], "left"))
    lines = longest_lines(linked.select("hash", F.coalesce("parent", F.lit(b"")).alias("prev_hash")))
    kept = kept_blocks(linked.join(lines, "hash"), F.desc("run"), F.asc("received_at"), F.asc("hash"))
    return (hashes.join(kept, "hash").select(F.col("height").alias("id"), F.col("hash").alias("new_hash"))
            .join(loaded.select("id", F.col("hash").alias("old_hash")), "id")
            .join(hashes.select(F.col("hash").alias("old_hash"), F.col("height").alias("id")), ["id", "old_hash"], "left_semi")
            .where("old_hash != new_hash").select("id", "old_hash", "new_hash"))


def _nested(feed: DataFrame, wanted: DataFrame) -> DataFrame:
    """The blocks ``wanted`` (``height``, ``hash``), decoded from one response each and written once."""
    places = (feed.select("height", F.unhex("hash").alias("hash"), "file", "row").join(F.broadcast(wanted), ["height", "hash"], "left_semi")
              .groupBy("height").agg(F.min(F.struct("file", "row")).alias("place")).select("place.*"))
    return written(feed_nested(feed.join(sent_if_small(places), ["file", "row"], "left_semi")), "reorg")


def _without(rows: DataFrame, gone: DataFrame) -> DataFrame:
    """``rows`` less those of ``gone``, each as often as it is there."""
    return rows.exceptAll(gone.select(*rows.columns))


def repair_reorgs(store: Store, feed: DataFrame) -> DataFrame:
    """Replace abandoned blocks loaded since the store's last compaction; the heights replaced.

    ``feed`` has the columns of ``tables.with_place``. Afterwards all tables hold
    what loading only the kept blocks would have given, and a second run replaces
    nothing. A load that shares coins with an abandoned block is written anew with the block's own.
    """
    changed = cut_lineage(abandoned_blocks(store.appended("blocks"), feed))
    if changed.isEmpty():
        return changed
    sides = {name: _nested(feed, changed.select(F.col("id").alias("height"), F.col(f"{name}_hash").alias("hash"))) for name in ("old", "new")}
    out = {name: flatten.outputs_rows(nested) for name, nested in sides.items()}
    ins = {name: flatten.inputs_rows(nested) for name, nested in sides.items()}
    small = max(rows.agg(total_bytes(rows)).first()[0] for rows in [*out.values(), *ins.values()]) <= BROADCAST_BYTES

    points = out["old"].select("tx_hash", "index").union(ins["old"].select("in_hash", "in_index"))
    ids = F.broadcast(changed.select("id"))
    loads = sorted(r.load_id for r in store.appended("blocks").join(ids, "id", "left_semi").select("load_id").union(
        store.appended("spent").join(points, ["tx_hash", "index"], "left_semi").select("load_id")).distinct().collect())
    own = {table: store.appended(table).where(F.col("load_id").isin(loads)).drop("load_id") for table in S.STORE_SCHEMAS}

    # What stays: all rows but the abandoned blocks'. Adding these would add their spent rows, so withdrawing takes the same away.
    stays = {"outputs": cut_lineage(_without(own["outputs"], out["old"])), "inputs": cut_lineage(_without(own["inputs"], ins["old"]))}
    rest = {table: store.table(table, without=loads).unionByName(rows) for table, rows in stays.items()}
    marked = F.lit("new").alias("load_id")
    delta = {name: cut_lineage(ledger.spent_delta(rest["outputs"], rest["inputs"], out[name].select("*", marked), ins[name].select("*", marked), small)
                               .drop("load_id")) for name in sides}
    block = F.broadcast(changed.select(F.col("id").alias("block_id")))
    rows = {
        "blocks": own["blocks"].join(ids, "id", "left_anti").unionByName(flatten.blocks_rows(sides["new"])),
        "trxs": own["trxs"].join(block, "block_id", "left_anti").unionByName(flatten.trxs_rows(sides["new"])),
        "outputs": stays["outputs"].unionByName(out["new"]),
        "inputs": stays["inputs"].unionByName(ins["new"]),
        "spent": cut_lineage(_without(own["spent"], delta["old"]).unionByName(delta["new"])),
    }
    store.replace_loads(loads, {**rows, "balances": balance_deltas(rows["outputs"], rows["spent"])})
    return changed
