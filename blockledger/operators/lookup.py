"""Point and many-key lookups on the stored tables.

A single key is a pushed-down filter; many keys are a semi join. Key sets
whose size is bounded by one block (the transactions of one block) are
broadcast; key sets that grow with the chain are left to a shuffled semi join
that adaptive execution may still turn into a broadcast at run time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def most_frequent_address(outputs: DataFrame) -> DataFrame:
    """One row: the address with the most output rows (ties: smallest)."""
    return (outputs.groupBy("address").agg(F.count(F.lit(1)).alias("_n"))
            .orderBy(F.col("_n").desc(), F.col("address").asc())
            .limit(1).select("address"))


def rows_for_address(table: DataFrame, address: DataFrame) -> DataFrame:
    """Rows of ``table`` whose address equals the one-row ``address`` frame."""
    return table.join(F.broadcast(address), "address", "left_semi")


def find_address_rows(table: DataFrame, address: str) -> DataFrame:
    """Rows for one literal address: a filter pushed into the scan."""
    return table.filter(F.col("address") == F.lit(address))


LOOKUP_OUTPUTS_BY_ADDRESS_SQL = """
WITH a AS (SELECT address FROM txouts GROUP BY address ORDER BY count(*) DESC, address ASC LIMIT 1)
SELECT o.value, o."index", o.address, o.tx_hash FROM txouts o JOIN a ON o.address = a.address
"""

LOOKUP_SPENT_BY_ADDRESS_SQL = """
WITH a AS (SELECT address FROM txouts GROUP BY address ORDER BY count(*) DESC, address ASC LIMIT 1),
spent AS (
  SELECT o.tx_hash, o."index", o.address, o.value
  FROM txouts o JOIN txins i ON o.tx_hash = i.in_hash AND o."index" = i.in_index
)
SELECT s.tx_hash, s."index", s.address, s.value FROM spent s JOIN a ON s.address = a.address
"""


def top_block_txids(blocks: DataFrame, trxs: DataFrame) -> DataFrame:
    """Distinct txids of the highest stored block (bounded by one block's size)."""
    top = blocks.agg(F.max("id").alias("block_id"))
    return trxs.join(F.broadcast(top), "block_id", "inner").select("hash").distinct()


def outputs_of_transactions(outputs: DataFrame, txids: DataFrame) -> DataFrame:
    return (outputs.join(F.broadcast(txids.select(F.col("hash").alias("tx_hash"))), "tx_hash", "left_semi")
            .select(*outputs.columns))


def inputs_spending_transactions(inputs: DataFrame, txids: DataFrame) -> DataFrame:
    return (inputs.join(F.broadcast(txids.select(F.col("hash").alias("in_hash"))), "in_hash", "left_semi")
            .select(*inputs.columns))


LOOKUP_OUTPUTS_BY_TX_SQL = """
SELECT value, "index", address, tx_hash FROM txouts
WHERE tx_hash IN (SELECT hash FROM trxs WHERE block_id = (SELECT max(id) FROM blocks))
"""

LOOKUP_INPUTS_BY_FUNDING_TX_SQL = """
SELECT tx_hash, "index", in_hash, in_index FROM txins
WHERE in_hash IN (SELECT hash FROM trxs WHERE block_id = (SELECT max(id) FROM blocks))
"""


def transactions_by_txid(trxs: DataFrame, txids: DataFrame) -> DataFrame:
    """Transaction rows whose hash is among ``txids`` (column ``hash``).

    The key set grows with the chain, so it is not forced into a broadcast.
    """
    return trxs.join(txids.select("hash").distinct(), "hash", "left_semi")


def coinbase_txids(blocks: DataFrame) -> DataFrame:
    return blocks.select(F.col("coinbase").alias("hash"))


LOOKUP_TRXS_BY_HASH_SQL = """
SELECT hash, ins, outs, txsize, coinbase, txdata, block_id FROM trxs
WHERE hash IN (SELECT coinbase FROM blocks)
"""


def find_output(outputs: DataFrame, tx_hash: bytes, index: int) -> DataFrame:
    """Address and value of one outpoint: at most one row (the smallest address).

    Both keys are literal filters pushed into the scan; on a table clustered
    or bucketed by ``tx_hash`` only matching row groups or one bucket are read.
    """
    return (outputs.filter((F.col("tx_hash") == F.lit(tx_hash)) & (F.col("index") == F.lit(index)))
            .orderBy("address").limit(1).select("address", "value"))


def rows_with_keys(table: DataFrame, column: str, keys: DataFrame, key_column: str | None = None,
                   broadcast: bool = False) -> DataFrame:
    """Rows of ``table`` whose ``column`` is among ``keys`` (a semi join).

    ``broadcast`` is for key sets whose size the caller has bounded.
    """
    k = keys.select(F.col(key_column or column).alias(column)).distinct()
    return table.join(F.broadcast(k) if broadcast else k, column, "left_semi").select(*table.columns)
