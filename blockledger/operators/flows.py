"""How coins move: who spends together, where coins go, what a balance was, what miners earn, which coin paid what."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blockledger import schema as S
from blockledger.operators.components import components
from blockledger.operators.flatten import signed_index
from blockledger.operators.layout import bucket_count, write_bucketed
from blockledger.session import cut_lineage, new_work_dir


def _zero() -> Column:
    return F.lit(0).cast(S.AMOUNT_SUM)


def _payments(outputs: DataFrame, inputs: DataFrame) -> DataFrame:
    """Spent output rows with ``spender``, the transaction that spends them."""
    spends = inputs.select(F.col("in_hash").alias("tx_hash"), F.col("in_index").alias("index"),
                           F.col("tx_hash").alias("spender"))
    return outputs.join(spends, ["tx_hash", "index"])


# ---------------------------------------------------------------- owners

def address_clusters(outputs: DataFrame, inputs: DataFrame) -> DataFrame:
    """Addresses whose coins were spent together, at any remove: probably one owner's.

    One row per address with its ``cluster``, the smallest address of the group,
    and the group's number of addresses. Each transaction links its addresses to
    the smallest of them, so links grow with the inputs, not with their pairs.
    """
    together = cut_lineage(_payments(outputs, inputs).select("spender", "address").distinct())
    lowest = together.groupBy("spender").agg(F.min("address").alias("low"), F.count("*").alias("n")).where("n > 1")
    linked = cut_lineage(components(together.join(lowest, "spender").select("address", "low")))
    # Written first, so that Spark may split the join's rows of a very large group.
    sizes = cut_lineage(linked.groupBy(F.col("component").alias("cluster")).agg((F.count("*") + 1).alias("n")))
    return (outputs.select("address").distinct()
            .join(linked.withColumnRenamed("node", "address"), "address", "left")
            .select("address", F.coalesce("component", "address").alias("cluster"))
            .join(sizes, "cluster", "left")
            .select("address", "cluster", F.coalesce("n", F.lit(1)).cast("bigint").alias("n_addresses")))


def owner_payments(outputs: DataFrame, inputs: DataFrame, clusters: DataFrame) -> DataFrame:
    """What each owner of ``clusters`` paid to each other one, and back to itself as change.

    The payer owns the coins that a transaction spends; transactions whose coins
    are unknown are left out. An output of several owners counts for the one with
    the smallest name. Amounts are summed per transaction before owners are
    paired, so a busy owner's rows are added up where they lie.
    """
    owners = cut_lineage(clusters.select("address", "cluster"))
    # Written first, so that Spark may split the rows of a very busy address in the joins.
    payers = cut_lineage(_payments(outputs, inputs).groupBy("spender").agg(F.min("address").alias("address")))
    payers = payers.join(owners, "address").select(F.col("spender").alias("tx_hash"), F.col("cluster").alias("payer"))
    paid = cut_lineage(outputs.select("tx_hash", "index", "address", "value"))
    received = (paid.join(owners, "address").groupBy("tx_hash", "index")
                .agg(F.min("cluster").alias("receiver"), F.max("value").alias("value"))
                .groupBy("tx_hash", "receiver").agg(F.count("*").alias("n"), F.sum("value").alias("value")))
    return (received.join(payers, "tx_hash").groupBy("payer", "receiver")
            .agg(F.count("*").alias("n_trxs"), F.sum("n").alias("n_payments"), F.sum("value").cast(S.AMOUNT_SUM).alias("value")))


# ---------------------------------------------------------------- tracing

def trace_funds(outputs: DataFrame, inputs: DataFrame, address: DataFrame) -> DataFrame:
    """Addresses that coins of the one-row ``address`` frame reached, with the fewest hops and the sum received there.

    A transaction that spends the address's coins is one hop away; one that
    spends from a transaction ``k`` hops away, whichever output, is ``k + 1``
    away unless it is nearer. Every hop joins only the transactions found by the last one.

    What is reached is written after every hop and read back, so the plan doesn't
    grow with the hops. The links lie in buckets of the transaction they spend from, so a hop doesn't shuffle them.
    """
    spark, folder, links_name = outputs.sparkSession, new_work_dir(outputs.sparkSession, "traced"), f"links_{uuid.uuid4().hex}"
    links = write_bucketed(inputs.select("in_hash", "tx_hash"), links_name, f"{folder}/links", "in_hash", bucket_count(inputs.count()))
    own = outputs.join(F.broadcast(address), "address", "left_semi")
    found, hops = _payments(own, inputs).select(F.col("spender").alias("tx_hash")).distinct(), 1
    while True:
        found.write.parquet(f"{folder}/reached/hops={hops}")
        last = spark.read.schema("tx_hash BINARY").parquet(f"{folder}/reached/hops={hops}")
        reached = spark.read.schema("tx_hash BINARY, hops INT").parquet(f"{folder}/reached")
        if last.isEmpty():
            break
        found = (links.join(last.withColumnRenamed("tx_hash", "in_hash"), "in_hash", "left_semi").select("tx_hash").distinct()
                 .join(reached, "tx_hash", "left_anti"))
        hops += 1
    spark.sql(f"DROP TABLE {links_name}")
    return (outputs.join(reached, "tx_hash").groupBy("address")
            .agg(F.min("hops").alias("hops"), F.sum("value").cast(S.AMOUNT_SUM).alias("received")))


# ---------------------------------------------------------------- history

def _first_heights(trxs: DataFrame) -> DataFrame:
    return trxs.groupBy(F.col("hash").alias("tx_hash")).agg(F.min("block_id").alias("height"))


def balance_history(trxs: DataFrame, outputs: DataFrame, inputs: DataFrame) -> DataFrame:
    """What each address received, was debited and held after every height that touched it.

    A transaction counts at the lowest height that holds it; rows of unknown
    transactions are left out. Amounts are summed per address and height before
    the running sum, so a busy address has at most one row per block there.
    """
    heights = _first_heights(trxs)
    credits = outputs.select("tx_hash", "address", F.col("value").alias("received"), F.lit(0).cast(S.AMOUNT).alias("debited"))
    debits = _payments(outputs, inputs).select(
        F.col("spender").alias("tx_hash"), "address", F.lit(0).cast(S.AMOUNT).alias("received"), F.col("value").alias("debited"))
    moved = (credits.unionByName(debits).join(heights, "tx_hash").groupBy("address", "height")
             .agg(F.sum("received").cast(S.AMOUNT_SUM).alias("received"), F.sum("debited").cast(S.AMOUNT_SUM).alias("debited")))
    so_far = Window.partitionBy("address").orderBy("height").rowsBetween(Window.unboundedPreceding, 0)
    return moved.withColumn("balance", F.sum(F.col("received") - F.col("debited")).over(so_far).cast(S.BALANCE))


BALANCE_HISTORY_SQL = """
WITH heights AS (SELECT hash, min(block_id) AS height FROM trxs GROUP BY hash),
moved AS (
  SELECT address, height, value AS received, 0 AS debited FROM txouts JOIN heights ON tx_hash = hash
  UNION ALL
  SELECT o.address, h.height, 0, o.value
  FROM txouts o JOIN txins i ON o.tx_hash = i.in_hash AND o."index" = i.in_index JOIN heights h ON i.tx_hash = h.hash
),
sums AS (SELECT address, height, sum(received) AS received, sum(debited) AS debited FROM moved GROUP BY ALL)
SELECT address, height, received, debited,
       sum(received - debited) OVER (PARTITION BY address ORDER BY height) AS balance
FROM sums
"""


def _with_bands(rows: DataFrame, age: str) -> DataFrame:
    """Each row once for every ``band`` of ages up to ``age``: 0, 1, 2, 4 and so on; ``next`` is where the band ends."""
    powers = rows.withColumn("k", F.explode(F.sequence(F.lit(0), F.length(F.bin(age)))))
    return (powers.withColumn("band", F.pow(F.lit(2), F.col("k") - 1).cast("bigint"))
            .withColumn("next", F.pow(F.lit(2), "k").cast("bigint")).where(F.col("band") <= F.col(age)).drop("k"))


def coin_age_history(blocks: DataFrame, trxs: DataFrame, outputs: DataFrame, inputs: DataFrame,
                     stretch: int = 10_000) -> DataFrame:
    """How many unspent outputs, and of what value, had lain still for how long at each stored height.

    Ages are counted in blocks and grouped into bands that start at 0, 1, 2, 4
    and so on. A transaction counts at the lowest height that holds it; outputs
    and spends of unknown transactions are left out.

    An output enters a band at one height and leaves it at another, so it adds
    two changes a band, however long it lies. Outputs of equal life are added up first.
    Running sums are taken within each ``stretch`` of heights and then over the stretches.
    """
    tip = blocks.agg(F.max("id")).first()[0] or 0
    heights = _first_heights(trxs)
    made = outputs.groupBy("tx_hash", "index").agg(F.max("value").alias("value")).join(heights, "tx_hash")
    ended = (inputs.join(heights, "tx_hash").groupBy(F.col("in_hash").alias("tx_hash"), F.col("in_index").alias("index"))
             .agg(F.min("height").alias("end")))
    lives = (made.join(ended, ["tx_hash", "index"], "left")
             .select("height", F.least("end", F.lit(tip + 1)).alias("end"), "value").where("end > height")
             .groupBy("height", "end").agg(F.count("*").alias("n"), F.sum("value").cast(S.AMOUNT_SUM).alias("value")))
    stays = _with_bands(lives.withColumn("oldest", F.col("end") - F.col("height") - 1), "oldest")
    enters = F.struct((F.col("height") + F.col("band")).alias("height"), "n", "value")
    leaves = F.struct(F.least("end", F.col("height") + F.col("next")).alias("height"), (-F.col("n")).alias("n"), (-F.col("value")).alias("value"))
    stored = _with_bands(blocks.select("id").distinct(), "id").select(
        "band", F.col("id").alias("height"), F.lit(0).alias("n"), _zero().alias("value"), F.lit(True).alias("stored"))
    changes = (stays.select("band", F.explode(F.array(enters, leaves)).alias("c")).select("band", "c.*", F.lit(False).alias("stored")).unionByName(stored)
               .groupBy("band", "height").agg(F.sum("n").alias("n"), F.sum("value").alias("value"), F.max("stored").alias("stored"))
               .withColumn("stretch", F.floor(F.col("height") / stretch)))
    earlier = Window.partitionBy("band").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    before = (changes.groupBy("band", "stretch").agg(F.sum("n").alias("n"), F.sum("value").alias("value"))
              .select("band", "stretch", F.sum("n").over(earlier).alias("n_before"), F.sum("value").over(earlier).alias("value_before")))
    so_far = Window.partitionBy("band", "stretch").orderBy("height").rowsBetween(Window.unboundedPreceding, 0)
    return (changes.withColumn("n", F.sum("n").over(so_far)).withColumn("value", F.sum("value").over(so_far)).where("stored")
            .join(before, ["band", "stretch"])
            .select("height", "band", (F.col("n") + F.coalesce("n_before", F.lit(0))).alias("n_outputs"),
                    (F.col("value") + F.coalesce("value_before", _zero())).cast(S.AMOUNT_SUM).alias("value"))
            .where("n_outputs > 0"))


COIN_AGE_HISTORY_SQL = """
WITH heights AS (SELECT hash, min(block_id) AS height FROM trxs GROUP BY hash),
made AS (
  SELECT tx_hash, "index", height, max(value) AS value FROM txouts JOIN heights ON tx_hash = hash GROUP BY ALL
),
ended AS (SELECT in_hash, in_index, min(height) AS height FROM txins JOIN heights ON tx_hash = hash GROUP BY ALL),
ages AS (
  SELECT b.id AS height, b.id - m.height AS age, m.value
  FROM made m LEFT JOIN ended e ON m.tx_hash = e.in_hash AND m."index" = e.in_index
  JOIN (SELECT DISTINCT id FROM blocks) b ON b.id >= m.height AND (e.height IS NULL OR b.id < e.height)
)
SELECT height, CASE WHEN age = 0 THEN 0 ELSE 1 << (length(bin(age)) - 1) END AS band, count(*) AS n_outputs, sum(value) AS value
FROM ages GROUP BY ALL
"""


# ---------------------------------------------------------------- miners

def _paid_out(txs_outputs: Column) -> Column:
    """Sum of a transaction's output values, whether or not they have an address."""
    return F.aggregate(txs_outputs, _zero(), lambda total, o: (total + o["value"]).cast(S.AMOUNT_SUM))


def _outpoint_values(spends: DataFrame, decoded: DataFrame, outputs: DataFrame) -> DataFrame:
    """The ``value`` of each outpoint in ``spends`` that any ``decoded`` block or else the stored ``outputs`` tell."""
    created = (decoded.select(F.explode("txs").alias("tx"))
               .select(F.col("tx.txid").alias("tx_hash"), F.posexplode("tx.outputs").alias("index", "o"))
               .select("tx_hash", F.col("index").cast("bigint").alias("index"), F.lit(0).alias("rank"),
                       F.col("o.value").cast(S.AMOUNT).alias("value")))
    stored = outputs.select("tx_hash", F.col("index").cast("bigint").alias("index"), F.lit(1).alias("rank"), "value")
    return (created.unionByName(stored).join(spends.select("tx_hash", "index"), ["tx_hash", "index"], "left_semi")
            .groupBy("tx_hash", "index").agg(F.min(F.struct("rank", "value"))["value"].alias("value")))


def block_fees(active: DataFrame, decoded: DataFrame, outputs: DataFrame) -> DataFrame:
    """Reward and transaction fees of each ``active`` nested block.

    An input is worth the output that it spends, found in any ``decoded`` block,
    else in the stored ``outputs``. Transactions with an input of unknown value
    are counted in ``n_unknown`` and left out of the fees.
    """
    txs = active.select("height", "hash", F.posexplode("txs").alias("pos", "tx")).select(
        "height", "hash", "pos", _paid_out(F.col("tx.outputs")).alias("paid"), "tx.inputs")
    spends = txs.where("pos > 0").select("height", "pos", F.explode("inputs").alias("i")).select(
        "height", "pos", F.col("i.prev_txid").alias("tx_hash"), F.col("i.prev_index").cast("bigint").alias("index"))
    worth = _outpoint_values(spends, decoded, outputs)
    spent = (spends.join(worth, ["tx_hash", "index"], "left").groupBy("height", "pos")
             .agg(F.sum("value").alias("spent"), F.count_if(F.col("value").isNull()).alias("unknown")))
    fee = F.when(F.coalesce("unknown", F.lit(0)) == 0, F.coalesce("spent", _zero()) - F.col("paid"))
    return (txs.drop("inputs").join(spent, ["height", "pos"], "left").groupBy("height", "hash")
            .agg(F.sum(F.when(F.col("pos") == 0, F.col("paid"))).cast(S.AMOUNT_SUM).alias("reward"),
                 F.coalesce(F.sum(F.when(F.col("pos") > 0, fee)), F.lit(0)).cast(S.AMOUNT_SUM).alias("fees"),
                 F.count_if(F.col("unknown") > 0).alias("n_unknown")))


# ---------------------------------------------------------------- payments

def _ends(amounts: DataFrame, place: str) -> DataFrame:
    """Where each amount of a transaction ends if they are laid end to end in the order of ``place``."""
    so_far = Window.partitionBy("txid").orderBy(place).rowsBetween(Window.unboundedPreceding, 0)
    return amounts.withColumn("end", F.sum("value").over(so_far).cast(S.AMOUNT_SUM)).where("value > 0")


def coin_flows(active: DataFrame, decoded: DataFrame, outputs: DataFrame) -> DataFrame:
    """Which spent coin paid which output of its transaction, first in, first out.

    Inputs and outputs are laid end to end from the same start; where two
    overlap, one paid the other that much. What lies beyond the last output is
    the fee, with ``out_pos`` null. Coinbases and transactions with an input of unknown value
    are left out; input values are found as for ``block_fees``.

    All ends of a transaction are sorted together once. A stretch between two
    of them has one input and one output, those that end next, so nothing is joined by range.
    """
    txs = active.select(F.posexplode("txs").alias("pos", "tx")).where("pos > 0").select("tx.*")
    spends = (txs.select("txid", F.posexplode("inputs").alias("in_pos", "i"))
              .select("txid", "in_pos", F.col("i.prev_txid").alias("tx_hash"), F.col("i.prev_index").cast("bigint").alias("index")))
    unknown = F.count_if(F.col("value").isNull()).over(Window.partitionBy("txid"))
    paid = (spends.join(_outpoint_values(spends, decoded, outputs), ["tx_hash", "index"], "left")
            .withColumn("unknown", unknown).where("unknown = 0"))
    coins = _ends(paid, "in_pos").select("txid", "end", F.struct(
        "in_pos", F.col("tx_hash").alias("in_hash"), signed_index(F.col("index")).alias("in_index")).alias("coin"), F.lit(None).cast("int").alias("out_pos"))
    made = txs.select("txid", F.posexplode("outputs").alias("out_pos", "o")).select("txid", "out_pos", F.col("o.value").cast(S.AMOUNT).alias("value"))
    both = coins.unionByName(_ends(made, "out_pos").select("txid", "end", "out_pos"), allowMissingColumns=True)
    points = both.groupBy("txid", "end").agg(F.first("coin", True).alias("coin"), F.first("out_pos", True).alias("out_pos"))
    down = Window.partitionBy("txid").orderBy(F.desc("end"))
    until = down.rowsBetween(Window.unboundedPreceding, 0)
    return (points.select("txid", F.last("coin", True).over(until).alias("coin"), F.last("out_pos", True).over(until).alias("out_pos"),
                          (F.col("end") - F.lead("end", 1, 0).over(down)).cast(S.AMOUNT).alias("amount"))
            .where("coin is not null").select("txid", "coin.in_pos", "out_pos", "coin.in_hash", "coin.in_index", "amount"))
