"""Reports over the stored tables: counts, load rules, repeated and odd rows."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blockledger.operators import flatten


def table_row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per table: ``table_name``, ``rows`` (repeats included, zeros kept)."""
    parts = [df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table_name"), "rows")
             for name, df in tables.items()]
    return reduce(DataFrame.unionByName, parts)


TABLE_ROW_COUNTS_SQL = """
SELECT 'blocks' AS table_name, count(*) AS rows FROM blocks
UNION ALL SELECT 'trxs', count(*) FROM trxs
UNION ALL SELECT 'txouts', count(*) FROM txouts
UNION ALL SELECT 'txins', count(*) FROM txins
"""


def load_rule_by_height(blocks: DataFrame, trxs: DataFrame) -> DataFrame:
    """Per stored height, which load rules wrote it.

    ``bulk`` when the height's coinbase rows all have ``ins = 0``,
    ``incremental`` when they all have ``ins = 1``, null otherwise; with the
    number of transaction rows and how many carry the literal size 1.
    """
    per_height = trxs.groupBy("block_id").agg(
        F.count(F.lit(1)).alias("n_trxs"),
        F.count_if(F.col("txsize") == 1).alias("n_size_one"),
        F.count_if(F.col("coinbase")).alias("_n_cb"),
        F.count_if(F.col("coinbase") & (F.col("ins") == 0)).alias("_n_cb0"),
        F.count_if(F.col("coinbase") & (F.col("ins") == 1)).alias("_n_cb1"))
    rule = (F.when((F.col("_n_cb") > 0) & (F.col("_n_cb0") == F.col("_n_cb")), F.lit("bulk"))
            .when((F.col("_n_cb") > 0) & (F.col("_n_cb1") == F.col("_n_cb")), F.lit("incremental")))
    return (blocks.select("id").join(per_height, blocks["id"] == per_height["block_id"], "left")
            .select("id", rule.alias("rule"),
                    F.coalesce("n_trxs", F.lit(0)).cast("bigint").alias("n_trxs"),
                    F.coalesce("n_size_one", F.lit(0)).cast("bigint").alias("n_size_one")))


LOAD_RULE_BY_HEIGHT_SQL = """
WITH t AS (
  SELECT block_id, count(*) AS n_trxs, count(*) FILTER (WHERE txsize = 1) AS n_size_one,
         count(*) FILTER (WHERE coinbase) AS n_cb,
         count(*) FILTER (WHERE coinbase AND ins = 0) AS n_cb0,
         count(*) FILTER (WHERE coinbase AND ins = 1) AS n_cb1
  FROM trxs GROUP BY block_id
)
SELECT b.id,
       CASE WHEN t.n_cb > 0 AND t.n_cb0 = t.n_cb THEN 'bulk'
            WHEN t.n_cb > 0 AND t.n_cb1 = t.n_cb THEN 'incremental' END AS rule,
       coalesce(t.n_trxs, 0) AS n_trxs, coalesce(t.n_size_one, 0) AS n_size_one
FROM blocks b LEFT JOIN t ON t.block_id = b.id
"""


def repeated_txids(trxs: DataFrame) -> DataFrame:
    """Txids stored in more than one row, with the range of blocks holding them."""
    return (trxs.groupBy("hash").agg(F.count(F.lit(1)).alias("n_rows"),
                                     F.min("block_id").alias("first_block"),
                                     F.max("block_id").alias("last_block"))
            .filter(F.col("n_rows") > 1))


REPEATED_TXIDS_SQL = """
SELECT hash, count(*) AS n_rows, min(block_id) AS first_block, max(block_id) AS last_block
FROM trxs GROUP BY hash HAVING count(*) > 1
"""


def addressless_outputs(trxs: DataFrame, outputs: DataFrame) -> DataFrame:
    """Transactions with outputs that have no output row (no address).

    Output positions with an address are counted per transaction first, so
    the join is one row per transaction on each side.
    """
    with_address = (outputs.groupBy("tx_hash").agg(F.count_distinct("index").alias("with_address"))
                    .withColumnRenamed("tx_hash", "hash"))
    return (trxs.select("hash", "block_id", "outs")
            .join(with_address, "hash", "left")
            .select("hash", "block_id", "outs",
                    F.coalesce("with_address", F.lit(0)).cast("bigint").alias("with_address"))
            .filter(F.col("outs") > F.col("with_address"))
            .withColumn("missing", (F.col("outs") - F.col("with_address")).cast("bigint")))


ADDRESSLESS_OUTPUTS_SQL = """
WITH w AS (SELECT tx_hash, count(DISTINCT "index") AS with_address FROM txouts GROUP BY tx_hash)
SELECT t.hash, t.block_id, t.outs, coalesce(w.with_address, 0) AS with_address,
       t.outs - coalesce(w.with_address, 0) AS missing
FROM trxs t LEFT JOIN w ON w.tx_hash = t.hash
WHERE t.outs > coalesce(w.with_address, 0)
"""


def multi_address_outputs(outputs: DataFrame) -> DataFrame:
    """Outputs paying more than one distinct address."""
    return (outputs.groupBy("tx_hash", "index").agg(
        F.count_distinct("address").alias("n_addresses"),
        F.count(F.lit(1)).alias("n_rows"),
        F.min("value").alias("value"))
        .filter(F.col("n_addresses") > 1)
        .select("tx_hash", "index", "n_addresses", "n_rows", "value"))


MULTI_ADDRESS_OUTPUTS_SQL = """
SELECT tx_hash, "index", count(DISTINCT address) AS n_addresses, count(*) AS n_rows, min(value) AS value
FROM txouts GROUP BY tx_hash, "index" HAVING count(DISTINCT address) > 1
"""


def rows_per_table(tables: dict[str, DataFrame], split_by: dict[str, str]) -> DataFrame:
    """Rows and different rows of each table, with the column that its files are split by."""
    return reduce(DataFrame.unionByName, [
        df.groupBy(*df.columns).agg(F.count("*").alias("_n")).agg(
            F.coalesce(F.sum("_n"), F.lit(0)).alias("n_rows"), F.count("*").alias("n_distinct"))
        .select(F.lit(name).alias("table_name"), F.lit(split_by.get(name)).cast("string").alias("split_by"), "n_rows", "n_distinct")
        for name, df in tables.items()])


def rows_per_block(blocks: DataFrame, nested: DataFrame, outputs: DataFrame) -> DataFrame:
    """``blocks`` rows with the number of rows each ``nested`` block adds to the other tables.

    ``n_spent`` counts the pairs of its inputs and the ``outputs`` rows that they spend.
    """
    inputs = flatten.inputs_rows(nested, keep=["height"])
    spends = inputs.select(F.col("in_hash").alias("tx_hash"), F.col("in_index").alias("index"), "height")
    added = {"n_trxs": nested.select("height", F.explode("txs")), "n_outputs": flatten.outputs_rows(nested, keep=["height"]),
             "n_inputs": inputs, "n_spent": outputs.join(spends, ["tx_hash", "index"])}
    tagged = reduce(DataFrame.union, [df.select("height", F.lit(name).alias("_what")) for name, df in added.items()])
    counts = tagged.groupBy(F.col("height").alias("id")).agg(*[F.count_if(F.col("_what") == name).alias(name) for name in added])
    return blocks.join(counts, "id", "left").select(*blocks.columns, *[F.coalesce(name, F.lit(0)).alias(name) for name in added])


def stored_rows_per_block(blocks: DataFrame, trxs: DataFrame, **tables: DataFrame) -> DataFrame:
    """Each block with ``n_trxs``, its transaction rows, and for each of ``tables`` the rows of these transactions.

    A transaction that several blocks hold counts in each of them, with all its rows.
    """
    names = [f"n_{name}" for name in tables]
    rows = reduce(DataFrame.unionByName, [
        df.select("tx_hash", *[F.lit(int(name == own)).alias(name) for name in names]) for own, df in zip(names, tables.values())])
    per_trx = rows.groupBy(F.col("tx_hash").alias("hash")).agg(*[F.sum(name).alias(name) for name in names])
    per_block = (trxs.groupBy("block_id", "hash").agg(F.count("*").alias("n_trxs")).join(per_trx, "hash", "left")
                 .groupBy(F.col("block_id").alias("id")).agg(*[F.sum(name).alias(name) for name in ["n_trxs", *names]]))
    return (blocks.join(per_block, "id", "left")
            .select(*blocks.columns, *[F.coalesce(name, F.lit(0)).cast("bigint").alias(name) for name in ["n_trxs", *names]]))
