"""Heights and the active chain for blocks found in node files.

Block files carry no heights: a block's height follows from its parent hash,
back to a stored block. Parent links are resolved by pointer jumping — every
round each block jumps to its pointer's pointer — so a chain of ``D`` blocks
needs ``log2(D)`` self-joins of the header table instead of ``D`` rounds. The
jump tables of every round are kept and reused:

* heights: a block whose parent is stored has the stored height + 1; every round
  a block without a height takes that of its jump target plus the distance,
  so stored blocks that are in the files too don't get in the way;
* run of descendants: carried in the same rounds — each block offers its
  run plus its jump distance to its jump target, the maximum winning;
* active chain: at each height the block with the longest run wins (ties: the
  smaller hash); a block is active when it and all its ancestors won. Only
  when two blocks tie on the longest run at some height can a winner have a
  losing ancestor; then an AND is pushed along the kept jump tables.

``kept_blocks`` follows a chain from its lowest height up instead, for rules that
choose among the children of the block chosen before.

Every round is written to files, so plans stay short and Spark knows the size of
what it joins next. A checkpoint keeps the estimate for its join instead, the
product of both sides: squared every round, that number alone fills the memory
where plans are made. Only headers (two hashes per block) take part; block
bodies are joined back at the end.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blockledger.operators.coverage import with_ordinal
from blockledger.session import cut_lineage, few_rows, written

# The parent hash of a chain's first block.
NO_PARENT = bytes(32)


@dataclass
class ChainResolution:
    """Headers with ``height`` (null when unanchored) and the ``active`` flag."""

    headers: DataFrame

    @property
    def active(self) -> DataFrame:
        """One row per active-chain block: ``hash``, ``height``."""
        return self.headers.filter(F.col("active")).select("hash", "height")

    def stale(self, stored_blocks: DataFrame) -> DataFrame:
        """Blocks off the active chain, with the height they would have had.

        The height is the parent's height + 1 when the parent has a height
        (a stored block or an active candidate), else null.
        """
        placed = (self.active.select(F.col("hash").alias("prev_hash"), F.col("height").alias("_ph"))
                  .unionByName(stored_blocks.select(F.col("hash").alias("prev_hash"), F.col("id").alias("_ph")))
                  .groupBy("prev_hash").agg(F.min("_ph").alias("_ph")))
        return (self.headers.filter(~F.col("active"))
                .join(placed, "prev_hash", "left")
                .select("hash", (F.col("_ph") + 1).alias("height"), "n_tx"))


def block_headers(decoded_blocks: DataFrame) -> DataFrame:
    """Distinct headers ``(hash, prev_hash, n_tx)``; repeated records collapse."""
    n_tx = F.col("n_tx") if "n_tx" in decoded_blocks.columns else F.size("txs")
    return (decoded_blocks.select("hash", "prev_hash", n_tx.alias("n_tx"))
            .groupBy("hash").agg(F.first("prev_hash").alias("prev_hash"), F.max("n_tx").alias("n_tx")))


def _jump_tables(headers: DataFrame, stored_blocks: DataFrame, from_genesis: bool) -> list[DataFrame]:
    """Pointer jumping that also carries each block's height and run of descendants.

    Table ``k`` maps each block to its ancestor ``2**k`` up (``cur``, at
    distance ``dist``); a jump that would pass the oldest candidate stops at
    the first non-candidate hash (a stored block or an unknown parent).

    ``run`` is the longest chain of descendants below a block: the largest
    generation distance to a leaf. Leaves start at 0, and every round each
    block with a known run offers ``run + dist`` to its current jump target,
    the maximum winning. Using the round's own jump table, the offers cover
    distances below ``2**k`` after ``k`` rounds, so the run is complete by the
    time every jump has reached a non-candidate (the last table).
    """
    has_child = headers.select(F.col("prev_hash").alias("hash"), F.lit(True).alias("_has_child")).distinct()
    anchors = (stored_blocks.select(F.col("hash").alias("prev_hash"), F.col("id").alias("_base"))
               .groupBy("prev_hash").agg(F.min("_base").alias("_base")))
    weight = F.col("weight") if "weight" in headers.columns else F.lit(1).cast("bigint")
    base = F.col("_base")
    if from_genesis:
        base = F.coalesce(base, F.when(F.col("prev_hash") == F.lit(NO_PARENT), F.lit(-1)))
    state = written(
        headers.join(has_child, "hash", "left").join(anchors, "prev_hash", "left")
        .select("hash", F.col("prev_hash").alias("cur"), F.lit(1).cast("bigint").alias("dist"), weight.alias("gain"),
                (base + 1).cast("bigint").alias("height"),
                F.when(F.col("_has_child").isNull(), weight - weight).alias("run")), "jumps")
    tables = [state]
    while True:
        parent = state.select(F.col("hash").alias("_p"), F.col("cur").alias("_pcur"), F.col("dist").alias("_pd"),
                              F.col("gain").alias("_pg"), F.col("height").alias("_ph"))
        offers = (state.filter(F.col("run").isNotNull())
                  .groupBy(F.col("cur").alias("_to")).agg(F.max(F.col("run") + F.col("gain")).alias("_offer")))
        step = (state.join(parent, state["cur"] == parent["_p"], "left")
                .join(offers, F.col("hash") == F.col("_to"), "left")
                .select("hash",
                        F.coalesce("_pcur", "cur").alias("cur"),
                        (F.col("dist") + F.coalesce("_pd", F.lit(0))).alias("dist"),
                        (F.col("gain") + F.coalesce("_pg", F.lit(0))).alias("gain"),
                        F.coalesce("height", F.col("_ph") + F.col("dist")).alias("height"),
                        F.greatest("run", "_offer").alias("run"),
                        F.col("_p").isNotNull().alias("_moved")))
        step = written(step, "jumps")
        if step.filter(F.col("_moved")).isEmpty():
            tables.append(step.drop("_moved"))
            return tables
        state = step.drop("_moved")
        tables.append(state)


def _all_ancestors_ok(flags: DataFrame, tables: list[DataFrame]) -> DataFrame:
    """AND of ``ok`` over each block and all its candidate ancestors."""
    for table in tables:
        anc = flags.select(F.col("hash").alias("_anc"), F.col("ok").alias("_anc_ok"))
        flags = written(
            flags.join(table.select("hash", F.col("cur").alias("_anc")), "hash")
            .join(anc, "_anc", "left")
            .select("hash", (F.col("ok") & F.coalesce("_anc_ok", F.lit(True))).alias("ok")), "ancestors")
    return flags


def resolve_chain(headers: DataFrame, stored_blocks: DataFrame, from_genesis: bool = False) -> ChainResolution:
    """Heights and the active chain for candidate ``headers`` over stored blocks.

    ``from_genesis`` gives height 0 to a block whose parent is 32 zero bytes,
    which lets an empty store load a chain from its first block.
    """
    headers = cut_lineage(headers.select("hash", "prev_hash", "n_tx"))
    tables = _jump_tables(headers, stored_blocks, from_genesis)
    heights = cut_lineage(tables[-1].select("hash", "height", "run").join(headers, "hash"))
    ranked = heights.filter(F.col("height").isNotNull())
    by_height = Window.partitionBy("height")
    order = by_height.orderBy(F.col("run").desc(), F.col("hash").asc())
    chosen = cut_lineage(ranked.select(
        "hash", (F.row_number().over(order) == 1).alias("ok"),
        (F.col("run") == F.max("run").over(by_height)).alias("_longest")))
    # Without two blocks of equal longest run at any height, a winner's parent
    # always won too (its rival's deeper child would beat the winner), so the
    # ancestor pass is only needed when such a tie exists.
    tied = chosen.groupBy().agg(F.max(F.col("_longest").cast("int") - F.col("ok").cast("int"))).first()[0]
    chosen = chosen.drop("_longest")
    active = _all_ancestors_ok(chosen, tables[:-2]) if tied else chosen

    result = (heights.drop("run").join(active, "hash", "left")
              .select("hash", "prev_hash", "height", "n_tx",
                      (F.col("height").isNotNull() & F.coalesce("ok", F.lit(False))).alias("active")))
    return ChainResolution(cut_lineage(result))


def longest_lines(headers: DataFrame) -> DataFrame:
    """``hash`` and ``run``, the length of the longest line of descendants, for each of ``headers`` (``hash``, ``prev_hash``)."""
    no_blocks = few_rows(headers.sparkSession, [], "hash binary, id long")
    return _jump_tables(headers, no_blocks, False)[-1].select("hash", F.coalesce("run", F.lit(0)).alias("run"))


def _nothing_at(step: Column) -> Column:
    """Stands for a height, by its rank, that keeps no block; shorter than any hash."""
    return F.unhex(F.lpad(F.hex(step), 16, "0"))


def kept_blocks(candidates: DataFrame, *order: Column) -> DataFrame:
    """The hashes of the blocks that each height keeps, from the lowest height up.

    A height keeps the first in ``order`` of the children of the block that the
    height below keeps and of the blocks whose parent is no candidate.
    ``candidates`` has ``hash``, ``height`` and ``parent``, null if that is no candidate.

    Which block follows is looked up once for every block, kept or not. The kept
    ones are then reached by jumps of doubling length from below the lowest height.
    Heights without a candidate are left out of the count: the one above a gap holds only blocks without a parent here.
    """
    ranked = cut_lineage(candidates.withColumn("rank", F.row_number().over(Window.partitionBy("height").orderBy(*order)))
                         .select("hash", "height", "parent", "rank"))
    steps = with_ordinal(ranked.select("height").distinct(), "height", "step")
    ranked = written(ranked.join(steps, "height").drop("height"), "ranked")
    high = ranked.agg(F.max("step")).first()[0]
    if high is None:
        return ranked.select("hash")
    best = F.min(F.struct("rank", "hash"))
    children = ranked.where("parent is not null").groupBy(F.col("parent").alias("node")).agg(best.alias("child"))
    first = ranked.where("parent is null").groupBy((F.col("step") - 1).alias("step")).agg(best.alias("root"))
    empty = ranked.sparkSession.range(-1, high).select(_nothing_at(F.col("id")).alias("node"), F.col("id").alias("step"))
    jumps = written(empty.union(ranked.select("hash", "step")).join(children, "node", "left").join(first, "step", "left").select(
        "node", F.coalesce(F.least("child", "root")["hash"], _nothing_at(F.col("step") + 1)).alias("to")), "jumps")
    kept = jumps.where(F.col("node") == _nothing_at(F.lit(-1).cast("long"))).select("node")
    for _ in range((high + 2).bit_length()):
        kept = written(kept.union(kept.join(jumps, "node").select("to")), "kept")
        jumps = written(jumps.join(jumps.toDF("to", "further"), "to").select("node", F.col("further").alias("to")), "jumps")
    return kept.where(F.length("node") > 8).select(F.col("node").alias("hash"))


def most_work_chain(headers: DataFrame, stored_blocks: DataFrame) -> DataFrame:
    """The chain that holds the most work, as nodes choose it; a shorter one may hold more.

    ``headers`` has ``hash``, ``prev_hash`` and ``work``, repeated or not. One row
    per block that a path of parents links to a stored one: ``height``, ``work``,
    ``line_work``, the most work of any line of blocks from this one on, and
    whether the block is ``active``. Each height chooses the most ``line_work``, then the smaller
    hash, among the children of active and of stored blocks.
    """
    headers = cut_lineage(headers.groupBy("hash").agg(F.first("prev_hash").alias("prev_hash"), F.first("work").alias("weight")))
    found = _jump_tables(headers, stored_blocks, False)[-1].where("height is not null").select("hash", "height", "run")
    work = F.col("weight").cast("decimal(38,0)")
    blocks = cut_lineage(found.join(headers, "hash").select(
        "hash", "prev_hash", "height", work.alias("work"), (work + F.coalesce("run", F.lit(0))).cast("decimal(38,0)").alias("line_work")))
    parents = (blocks.select(F.col("hash").alias("prev_hash"), F.col("hash").alias("parent"))
               .join(stored_blocks.select(F.col("hash").alias("prev_hash")), "prev_hash", "left_anti"))
    kept = kept_blocks(blocks.join(parents, "prev_hash", "left"), F.desc("line_work"), F.asc("hash"))
    return (blocks.join(kept.withColumn("kept", F.lit(True)), "hash", "left")
            .select("hash", "height", "work", "line_work", F.coalesce("kept", F.lit(False)).alias("active")))
