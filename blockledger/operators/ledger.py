"""Spend resolution and per-address balances over the stored tables.

An input spends the *outpoint* ``(in_hash, in_index)``: the output at that
position of the creating transaction. ``spent`` pairs every stored output row
with every input that consumes it; ``accounts`` is received minus debited per
address. All joins are equi-joins on the outpoint or on the address, and the
per-address sums are partially aggregated before any shuffle, so a hot
address costs no more than a cold one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blockledger import schema as S

NULL_OUTPOINT_HASH = bytes(32)


def is_coinbase_input(in_hash: Column, in_index: Column) -> Column:
    """The null outpoint a coinbase input carries: 32 zero bytes and index -1."""
    return (in_hash == F.lit(NULL_OUTPOINT_HASH)) & (in_index == F.lit(-1))


def _outpoints(inputs: DataFrame, *more: Column) -> DataFrame:
    return inputs.select(F.col("in_hash").alias("tx_hash"), F.col("in_index").alias("index"), *more)


def spent_outputs(outputs: DataFrame, inputs: DataFrame) -> DataFrame:
    """Every stored output row matched by an input spending its outpoint.

    An inner equi-join, not a semi join: an output row spent twice, repeated
    or paying several addresses yields a row per matching pair.
    """
    return (outputs.join(_outpoints(inputs), ["tx_hash", "index"], "inner")
            .select("tx_hash", "index", "address", "value"))


SPENT_OUTPUTS_SQL = """
SELECT o.tx_hash, o."index", o.address, o.value
FROM txouts o
JOIN txins i ON o.tx_hash = i.in_hash AND o."index" = i.in_index
"""


def spent_delta(old_outputs: DataFrame, old_inputs: DataFrame,
                new_outputs: DataFrame, new_inputs: DataFrame, broadcast_new: bool = False) -> DataFrame:
    """The spent rows that new outputs and inputs add to the old ones.

    ``spent(old ∪ new) − spent(old)`` as multisets: new inputs matched to old
    or new outputs, plus old inputs matched to new outputs. The two terms are
    disjoint, so appending them keeps ``spent`` exact whatever order blocks
    arrive in, and funding that lands after its spender is picked up.

    New rows carry the ``load_id`` they belong to, and load ids sort in the order
    of the loads. A spent row belongs to the later of its two sides, so
    the table is exact after each of the loads.

    With ``broadcast_new`` (for a batch whose size the caller checked) the new
    rows are broadcast and the history is scanned once per term without a
    shuffle; otherwise both terms are shuffled joins.
    """
    old = F.lit("")
    sent = F.broadcast if broadcast_new else lambda df: df
    all_outputs = old_outputs.select(*S.OUTPUTS.names, old.alias("load_id")).unionByName(new_outputs)
    spends = all_outputs.join(sent(_outpoints(new_inputs, F.col("load_id").alias("spent_by"))), ["tx_hash", "index"])
    late = sent(new_outputs).join(_outpoints(old_inputs, old.alias("spent_by")), ["tx_hash", "index"])
    return spends.unionByName(late).select(
        "tx_hash", "index", "address", "value", F.greatest("load_id", "spent_by").alias("load_id"))


def received_by_address(outputs: DataFrame) -> DataFrame:
    """Total value and row count per address over all output rows."""
    return outputs.groupBy("address").agg(
        F.sum("value").cast(S.AMOUNT_SUM).alias("received"),
        F.count(F.lit(1)).alias("n_rows"))


RECEIVED_BY_ADDRESS_SQL = """
SELECT address, CAST(sum(value) AS DECIMAL(26,0)) AS received, count(*) AS n_rows
FROM txouts GROUP BY address
"""


def debited_by_address(spent: DataFrame) -> DataFrame:
    """Total value and row count per address over the spent rows."""
    return spent.groupBy("address").agg(
        F.sum("value").cast(S.AMOUNT_SUM).alias("debited"),
        F.count(F.lit(1)).alias("n_rows"))


DEBITED_BY_ADDRESS_SQL = f"""
WITH spent AS ({SPENT_OUTPUTS_SQL})
SELECT address, CAST(sum(value) AS DECIMAL(26,0)) AS debited, count(*) AS n_rows
FROM spent GROUP BY address
"""


def accounts(outputs: DataFrame, spent: DataFrame, include_unspent: bool = False) -> DataFrame:
    """Balance per address: received minus debited.

    By default only addresses debited at least once appear (an inner join);
    ``include_unspent=True`` keeps every receiving address, debited 0.
    """
    received = received_by_address(outputs).select("address", "received")
    debited = debited_by_address(spent).select("address", "debited")
    if include_unspent:
        joined = received.join(debited, "address", "left")
        debit = F.coalesce(F.col("debited"), F.lit(0).cast(S.AMOUNT_SUM))
    else:
        joined = received.join(debited, "address", "inner")
        debit = F.col("debited")
    return joined.select("address", (F.col("received") - debit).cast(S.BALANCE).alias("value"))


def spent_by_input(outputs: DataFrame, inputs: DataFrame) -> DataFrame:
    """Each input resolved to one output row it spends, keyed by the input.

    Outputs are first reduced to one row per outpoint (the smallest address,
    a deterministic choice among a multisig output's addresses); the reduced
    side is already partitioned on the outpoint, so the join reuses it.
    """
    first = (outputs.groupBy("tx_hash", "index")
             .agg(F.min(F.struct("address", "value")).alias("o"))
             .select(F.col("tx_hash").alias("in_hash"), F.col("index").alias("in_index"),
                     F.col("o.address").alias("address"), F.col("o.value").alias("value")))
    return (inputs.select("tx_hash", "index", "in_hash", "in_index")
            .join(first, ["in_hash", "in_index"], "inner")
            .dropDuplicates(["tx_hash", "index"])
            .select("tx_hash", "index", "address", "value"))


SPENT_BY_INPUT_SQL = """
WITH first AS (
  SELECT tx_hash, "index", min(address) AS address, min(value) AS value
  FROM txouts GROUP BY tx_hash, "index"
),
ins AS (SELECT DISTINCT tx_hash, "index", in_hash, in_index FROM txins)
SELECT i.tx_hash, i."index", f.address, f.value
FROM ins i JOIN first f ON f.tx_hash = i.in_hash AND f."index" = i.in_index
"""


def unspent_outputs(outputs: DataFrame, inputs: DataFrame) -> DataFrame:
    """Distinct output rows whose outpoint no input consumes.

    The anti join leaves its result hash-partitioned on the outpoint, which
    already clusters the distinct step, so only one shuffle per side occurs.
    """
    return (outputs.join(_outpoints(inputs), ["tx_hash", "index"], "left_anti")
            .select("tx_hash", "index", "address", "value").distinct()
            .select("tx_hash", "index", "address", "value"))


UNSPENT_OUTPUTS_SQL = """
SELECT DISTINCT o.tx_hash, o."index", o.address, o.value
FROM txouts o
WHERE NOT EXISTS (SELECT 1 FROM txins i WHERE i.in_hash = o.tx_hash AND i.in_index = o."index")
"""


def dangling_inputs(outputs: DataFrame, inputs: DataFrame) -> DataFrame:
    """Inputs whose outpoint matches no stored output row, coinbase inputs excepted."""
    keys = outputs.select("tx_hash", "index").distinct()
    return (inputs.filter(~is_coinbase_input(F.col("in_hash"), F.col("in_index")))
            .join(keys.select(F.col("tx_hash").alias("in_hash"), F.col("index").alias("in_index")),
                  ["in_hash", "in_index"], "left_anti")
            .select("tx_hash", "index", "in_hash", "in_index"))


DANGLING_INPUTS_SQL = """
SELECT i.tx_hash, i."index", i.in_hash, i.in_index
FROM txins i
WHERE NOT EXISTS (SELECT 1 FROM txouts o WHERE o.tx_hash = i.in_hash AND o."index" = i.in_index)
  AND NOT (i.in_hash = unhex(repeat('00', 32)) AND i.in_index = -1)
"""
