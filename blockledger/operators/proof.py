"""Checks of blocks against their own headers, and the work in them."""

from __future__ import annotations

import decimal

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from blockledger.functions.hashes import display_order, double_sha256, header_hash

# Hexadecimal digits that any target fits in: three bytes, and up to 252 more after them.
TARGET_DIGITS = 512
# Levels of a Merkle tree over more transactions than a block can hold.
MERKLE_LEVELS = 32
WORK = T.DecimalType(38, 0)


def prev_hash(header: Column) -> Column:
    return display_order(F.substring(header, 5, 32))


def _compact_target(header: Column) -> tuple[Column, Column]:
    """The target's size in bytes and its three highest bytes, in hexadecimal; both are stored the lowest byte first."""
    bits = display_order(F.substring(header, 73, 4))
    return F.conv(F.hex(F.substring(bits, 1, 1)), 16, 10).cast("int"), F.hex(F.substring(bits, 2, 3))


def work_ok(header: Column) -> Column:
    """Whether the block's hash, as a number, isn't above the target that its header names."""
    size, top = _compact_target(header)
    target = F.when(size >= 3, F.concat(top, F.repeat(F.lit("0"), 2 * (size - 3)))).otherwise(F.substring(top, F.lit(1), 2 * size))
    return F.lpad(F.hex(header_hash(header)), TARGET_DIGITS, "0") <= F.lpad(target, TARGET_DIGITS, "0")


@F.arrow_udf(WORK)
def _work(bits: pa.Array) -> pa.Array:
    """2^256 / (target + 1), which has more digits on the way than a decimal column."""
    found = []
    for value in bits.to_pylist():
        size, top = value >> 24, value & 0xFFFFFF
        target = top << 8 * (size - 3) if size >= 3 else top >> 8 * (3 - size)
        found.append(decimal.Decimal((1 << 256) // (target + 1)))
    return pa.array(found, pa.decimal128(38, 0))


def work(header: Column) -> Column:
    """The number of hashes that a block takes on average."""
    return _work(F.conv(F.hex(display_order(F.substring(header, 73, 4))), 16, 10).cast("long"))


def merkle_root(txids: Column) -> Column:
    """The root over transaction ids, all in wire order; a level of odd length repeats its last hash."""

    def parents(level: Column) -> Column:
        return F.transform(F.sequence(F.lit(0), F.floor((F.size(level) - 1) / 2).cast("int")), lambda i: double_sha256(
            F.concat(F.get(level, 2 * i), F.coalesce(F.get(level, 2 * i + 1), F.get(level, 2 * i)))))

    levels = F.aggregate(F.sequence(F.lit(1), F.lit(MERKLE_LEVELS)), txids,
                         lambda level, _: F.when(F.size(level) > 1, parents(level)).otherwise(level))
    return F.get(levels, F.lit(0))


def verified_blocks(headers: DataFrame) -> DataFrame:
    """Each block record with its given and computed Merkle root, and whether all is right.

    ``headers`` come from ``record_headers`` with their transaction ids. A
    transaction that occurs twice can leave the root unchanged, so it counts as wrong;
    so do transactions that don't parse.
    """
    return headers.select(
        "path", "offset", header_hash(F.col("header")).alias("hash"), display_order(F.substring("header", 37, 32)).alias("root_given"),
        display_order(merkle_root(F.col("txids"))).alias("root"), work_ok(F.col("header")).alias("work_ok"),
        (F.size(F.array_distinct("txids")) < F.size("txids")).alias("repeated"),
    ).withColumn("ok", F.coalesce((F.col("root") == F.col("root_given")) & F.col("work_ok") & ~F.col("repeated"), F.lit(False)))
