"""Flatten nested block rows into the stored tables.

All operators take the canonical nested block row (``height``, ``hash``,
``prev_hash``, ``size``, ``txs``) and use only built-in generators
(``posexplode``/``explode``) and expressions, so they run inside whole-stage
code generation with no Python. Bulk and streaming loads share them.

Two rule sets exist for the same blocks. The default (bulk) rules find the
coinbase by content and give it no input row and ``ins = 0``; the incremental
rules find it by position and keep its null input (``ins = 1``,
``in_index = -1``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blockledger import schema as S

NULL_TXID = bytes(32)
NULL_INDEX = 0xFFFFFFFF


def signed_index(col: Column) -> Column:
    """Read an unsigned 32-bit index as a signed int (4294967295 → -1)."""
    return F.when(col >= F.lit(1 << 31), col - F.lit(1 << 32)).otherwise(col).cast("int")


def is_coinbase_by_content(inputs: Column) -> Column:
    """The transaction's only input is the null outpoint."""
    first = F.get(inputs, F.lit(0))
    return F.coalesce(
        (F.size(inputs) == 1) & (first["prev_txid"] == F.lit(NULL_TXID)) & (first["prev_index"] == F.lit(NULL_INDEX)),
        F.lit(False))


def blocks_rows(nested: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """``blocks`` rows: height, hash, txid of the first transaction, size.

    Here and below, ``keep`` names columns of the nested rows to carry along.
    """
    return nested.select(F.col("height").alias("id"), "hash",
                         F.col("txs")[0]["txid"].alias("coinbase"),
                         F.col("size").alias("blksize"), *keep)


def _transactions(nested: DataFrame, keep: Sequence[str] = ("height",)) -> DataFrame:
    return nested.select(*keep, F.posexplode("txs").alias("pos", "tx"))


def transaction_scan(nested: DataFrame) -> DataFrame:
    """One row per transaction with its height and position in the block."""
    return _transactions(nested).select(
        "height", F.col("pos").cast("int").alias("pos"),
        F.col("tx.txid").alias("txid"), F.col("tx.size").alias("size"),
        F.size("tx.inputs").alias("n_inputs"), F.size("tx.outputs").alias("n_outputs"),
        (F.col("pos") == 0).alias("coinbase"))


def trxs_rows(nested: DataFrame, keep_coinbase_input: bool = False, keep: Sequence[str] = ()) -> DataFrame:
    """``trxs`` rows with real sizes.

    Default rules: a coinbase is found by content and counted with no input.
    ``keep_coinbase_input=True``: the coinbase is the first transaction and
    its null input counts.
    """
    txs = _transactions(nested, ["height", *keep])
    n_inputs = F.size("tx.inputs")
    if keep_coinbase_input:
        coinbase = F.col("pos") == 0
        ins = n_inputs
    else:
        coinbase = is_coinbase_by_content(F.col("tx.inputs"))
        ins = F.when(coinbase, F.lit(0)).otherwise(n_inputs)
    return txs.select(
        F.col("tx.txid").alias("hash"), ins.cast("int").alias("ins"),
        F.size("tx.outputs").cast("int").alias("outs"), F.col("tx.size").alias("txsize"),
        coinbase.alias("coinbase"), F.lit(None).cast(S.TXDATA).alias("txdata"),
        F.col("height").alias("block_id"), *keep)


def outputs_rows(nested: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """``outputs`` rows: one per output and address, each with the full value.

    An output with no address gives no row but keeps its position.
    """
    outs = (_transactions(nested, keep)
            .select(*keep, F.col("tx.txid").alias("tx_hash"), F.posexplode("tx.outputs").alias("index", "o")))
    return outs.select(
        F.col("o.value").cast(S.AMOUNT).alias("value"), F.col("index").cast("int").alias("index"),
        F.explode("o.addresses").alias("address"), "tx_hash", *keep)


def inputs_rows(nested: DataFrame, keep_coinbase_input: bool = False, keep: Sequence[str] = ()) -> DataFrame:
    """``inputs`` rows, one per input with the outpoint it spends.

    Default rules drop the coinbase's null input; ``keep_coinbase_input=True``
    keeps every input, the null outpoint becoming ``in_index = -1``.
    """
    txs = _transactions(nested, keep)
    if not keep_coinbase_input:
        txs = txs.filter(~is_coinbase_by_content(F.col("tx.inputs")))
    ins = txs.select(*keep, F.col("tx.txid").alias("tx_hash"), F.posexplode("tx.inputs").alias("index", "i"))
    return ins.select("tx_hash", F.col("index").cast("int").alias("index"),
                      F.col("i.prev_txid").alias("in_hash"),
                      signed_index(F.col("i.prev_index")).alias("in_index"), *keep)


def nested_outputs(nested: DataFrame) -> DataFrame:
    """Every output of every transaction: txid, index, value, kind, addresses."""
    outs = (_transactions(nested)
            .select(F.col("tx.txid").alias("txid"), F.posexplode("tx.outputs").alias("index", "o")))
    return outs.select("txid", F.col("index").cast("int").alias("index"), F.col("o.value").alias("value"),
                       F.col("o.kind").alias("kind"), F.col("o.addresses").alias("addresses"))
