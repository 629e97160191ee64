"""Fixed schemas: the five stored tables, the raw sources and the nested block row.

The stored tables keep the column names and types of the relational store the
loader fills. Every raw source is decoded into ``NESTED_BLOCK`` so that bulk
and streaming loads share one set of flattening operators.
"""

from __future__ import annotations

from pyspark.sql import types as T

AMOUNT = T.DecimalType(16, 0)
TXDATA = T.DecimalType(13, 0)
# Sum of amounts per address and balance (received minus debited).
AMOUNT_SUM = T.DecimalType(26, 0)
BALANCE = T.DecimalType(27, 0)

BLOCKS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("hash", T.BinaryType()),
    T.StructField("coinbase", T.BinaryType()),
    T.StructField("blksize", T.IntegerType()),
])

TRXS = T.StructType([
    T.StructField("hash", T.BinaryType()),
    T.StructField("ins", T.IntegerType()),
    T.StructField("outs", T.IntegerType()),
    T.StructField("txsize", T.IntegerType()),
    T.StructField("coinbase", T.BooleanType()),
    T.StructField("txdata", TXDATA),
    T.StructField("block_id", T.LongType()),
])

OUTPUTS = T.StructType([
    T.StructField("value", AMOUNT),
    T.StructField("index", T.IntegerType()),
    T.StructField("address", T.StringType()),
    T.StructField("tx_hash", T.BinaryType()),
])

INPUTS = T.StructType([
    T.StructField("tx_hash", T.BinaryType()),
    T.StructField("index", T.IntegerType()),
    T.StructField("in_hash", T.BinaryType()),
    T.StructField("in_index", T.IntegerType()),
])

SPENT = T.StructType([
    T.StructField("tx_hash", T.BinaryType()),
    T.StructField("index", T.IntegerType()),
    T.StructField("address", T.StringType()),
    T.StructField("value", AMOUNT),
])

ACCOUNTS = T.StructType([
    T.StructField("address", T.StringType()),
    T.StructField("value", BALANCE),
])

# Stored table name → schema. ``outputs`` and ``inputs`` are kept in files
# named txouts and txins by the earlier loader.
STORE_SCHEMAS = {"blocks": BLOCKS, "trxs": TRXS, "outputs": OUTPUTS, "inputs": INPUTS, "spent": SPENT}
STORE_FILE_NAMES = {"blocks": "blocks", "trxs": "trxs", "outputs": "txouts", "inputs": "txins"}

BLOCK_FILES = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("content", T.BinaryType()),
])

BLOCK_FEED = T.StructType([
    T.StructField("height", T.LongType()),
    T.StructField("hash", T.StringType()),
    T.StructField("previousblockhash", T.StringType()),
    T.StructField("size", T.IntegerType()),
    T.StructField("tx", T.ArrayType(T.StructType([
        T.StructField("txid", T.StringType()),
        T.StructField("hex", T.StringType()),
    ]))),
    T.StructField("received_at", T.TimestampType()),
])

NESTED_INPUT = T.StructType([
    T.StructField("prev_txid", T.BinaryType()),
    T.StructField("prev_index", T.LongType()),
])

# ``kind`` is the script template an output matched; it is carried for the
# address report and dropped from the public nested row.
NESTED_OUTPUT = T.StructType([
    T.StructField("value", T.LongType()),
    T.StructField("addresses", T.ArrayType(T.StringType())),
    T.StructField("kind", T.StringType()),
])

NESTED_TX = T.StructType([
    T.StructField("txid", T.BinaryType()),
    T.StructField("size", T.IntegerType()),
    T.StructField("inputs", T.ArrayType(NESTED_INPUT)),
    T.StructField("outputs", T.ArrayType(NESTED_OUTPUT)),
])

# Decoded record of a node block file.
DECODED_FILE_BLOCK = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("offset", T.LongType()),
    T.StructField("hash", T.BinaryType()),
    T.StructField("prev_hash", T.BinaryType()),
    T.StructField("size", T.IntegerType()),
    T.StructField("txs", T.ArrayType(NESTED_TX)),
])

# Header of a block record, and the ids of its transactions if they were asked for and parse.
BLOCK_HEADER = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("offset", T.LongType()),
    T.StructField("header", T.BinaryType()),
    T.StructField("txids", T.ArrayType(T.BinaryType())),
])

# Decoded node response; ``computed_txid`` is the double SHA-256 of each
# transaction's witness-free serialization and ``given_hash`` the block hash
# text as landed, both kept for the txid check.
FEED_TX = T.StructType(NESTED_TX.fields + [T.StructField("computed_txid", T.BinaryType())])

DECODED_FEED_BLOCK = T.StructType([
    T.StructField("height", T.LongType()),
    T.StructField("hash", T.BinaryType()),
    T.StructField("prev_hash", T.BinaryType()),
    T.StructField("size", T.IntegerType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("txs", T.ArrayType(FEED_TX)),
    T.StructField("given_hash", T.StringType()),
])

# The canonical block row every flattening operator consumes.
NESTED_BLOCK = T.StructType([
    T.StructField("height", T.LongType()),
    T.StructField("hash", T.BinaryType()),
    T.StructField("prev_hash", T.BinaryType()),
    T.StructField("size", T.IntegerType()),
    T.StructField("txs", T.ArrayType(NESTED_TX)),
])
