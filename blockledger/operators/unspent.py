"""Unspent outputs and waiting inputs: all that a later block can still match.

An output row is unspent until an input names its outpoint, and an input waits
until an output row has the outpoint that it names. An outpoint can't be in both
states, and one that is in neither has never been seen or is spent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from blockledger import schema as S
from blockledger.operators.ledger import is_coinbase_input

UNSPENT, WAITING = "unspent", "waiting"
OUTPOINT = ["tx_hash", "index"]
# Rows that came to a state (``n_rows`` above 0) or left it. ``spender`` is the transaction of a waiting input.
OPEN = T.StructType([
    T.StructField("state", T.StringType()),
    T.StructField("tx_hash", T.BinaryType()),
    T.StructField("index", T.IntegerType()),
    T.StructField("address", T.StringType()),
    T.StructField("value", S.AMOUNT),
    T.StructField("spender", T.BinaryType()),
    T.StructField("n_rows", T.LongType()),
])
KEYS = OPEN.names[:-1]


def _both_sides(outputs: DataFrame, inputs: DataFrame) -> DataFrame:
    """Output rows and inputs with their ``load_id``, each by the outpoint it creates or spends."""
    return outputs.select(F.lit(UNSPENT).alias("state"), *OUTPOINT, "address", "value", F.lit(None).cast("binary").alias("spender"), "load_id").union(
        inputs.where(~is_coinbase_input(F.col("in_hash"), F.col("in_index"))).select(
            F.lit(WAITING), "in_hash", "in_index", F.lit(None).cast("string"), F.lit(None).cast(S.AMOUNT), "tx_hash", "load_id"))


def open_changes(outputs: DataFrame, inputs: DataFrame) -> DataFrame:
    """What each load changes in both states, from its rows and the stored rows of the outpoints that these touch.

    Load ids sort in the order of the loads; stored rows have an empty one. A
    row is open from its own load on until the first load that holds the other side.
    """
    point = Window.partitionBy(*OUTPOINT)
    first = {side: F.min(F.when(F.col("state") == side, F.col("load_id"))).over(point) for side in (UNSPENT, WAITING)}
    met = F.when(F.col("state") == UNSPENT, first[WAITING]).otherwise(first[UNSPENT])
    events = F.array(F.struct("load_id", F.lit(1).alias("n")), F.struct(F.col("met").alias("load_id"), F.lit(-1).alias("n")))
    return (_both_sides(outputs, inputs).withColumn("met", met).where("met is null or load_id < met")
            .select(*KEYS, F.explode(events).alias("event")).where("event.load_id > ''")
            .groupBy(*KEYS, "event.load_id").agg(F.sum("event.n").alias("n_rows")).where("n_rows != 0"))


def still_open(changes: DataFrame) -> DataFrame:
    """The rows that are open after all ``changes``."""
    return changes.groupBy(*KEYS).agg(F.sum("n_rows").alias("n_rows")).where("n_rows > 0")


def stored_rows(opened: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The output rows and inputs, repeated ones too, that ``opened`` counts."""
    rows = opened.withColumn("copy", F.explode(F.sequence(F.lit(1).cast("long"), "n_rows")))
    return (rows.where(F.col("state") == UNSPENT).select(*S.OUTPUTS.names),
            rows.where(F.col("state") == WAITING).select(
                F.col("spender").alias("tx_hash"), F.lit(None).cast("int").alias("index"),
                F.col("tx_hash").alias("in_hash"), F.col("index").alias("in_index")))


def open_report(opened: DataFrame) -> DataFrame:
    """Both states, a row per distinct unspent row or awaited outpoint with the number of stored rows behind it."""
    return (opened.groupBy("state", *OUTPOINT, "address", "value").agg(F.sum("n_rows").alias("n_rows")))
