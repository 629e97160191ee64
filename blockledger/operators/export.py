"""Delimited text export and database append of the stored tables.

The text format is the one the loader streams into a relational database
with ``COPY``: one line per row, tab-separated ``blocks`` and ``trxs``,
pipe-separated ``outputs`` and ``inputs``; a binary prints as two
backslashes, ``x`` and upper-case hex, a null as ``\\N``. Lines are built
with built-in string expressions and written as one text folder per table.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

NULL_TEXT = "\\N"
BINARY_PREFIX = "\\\\x"

# Column order of each exported table and its separator.
EXPORT_LAYOUT = {
    "blocks": (["id", "hash", "coinbase", "blksize"], "\t"),
    "trxs": (["hash", "ins", "outs", "txsize", "block_id", "coinbase"], "\t"),
    "outputs": (["value", "index", "address", "tx_hash"], "|"),
    "inputs": (["tx_hash", "index", "in_hash", "in_index"], "|"),
}


def _text(df: DataFrame, name: str):
    dtype = df.schema[name].dataType
    col = F.col(f"`{name}`")
    if isinstance(dtype, T.BinaryType):
        text = F.concat(F.lit(BINARY_PREFIX), F.hex(col))
    elif isinstance(dtype, T.BooleanType):
        text = F.when(col, F.lit("true")).otherwise(F.lit("false"))
    else:
        text = col.cast("string")
    return F.coalesce(text, F.lit(NULL_TEXT))


def delimited_lines(table: str, df: DataFrame) -> DataFrame:
    """``(table_name, line)`` rows for one table, repeats kept."""
    columns, sep = EXPORT_LAYOUT[table]
    return df.select(F.lit(table).alias("table_name"),
                     F.concat_ws(sep, *[_text(df, c) for c in columns]).alias("line"))


def write_delimited(tables: dict[str, DataFrame], folder: str) -> dict[str, str]:
    """Write one text folder per table; return table → folder."""
    written = {}
    for table, df in tables.items():
        path = f"{folder.rstrip('/')}/{table}"
        delimited_lines(table, df).select("line").write.mode("errorifexists").text(path)
        written[table] = path
    return written


def read_delimited(spark, written: dict[str, str], names: dict[str, str] | None = None) -> DataFrame:
    """Read written text folders back as ``(table_name, line)``."""
    names = names or {}
    parts = [spark.read.text(path).select(F.lit(names.get(t, t)).alias("table_name"), F.col("value").alias("line"))
             for t, path in written.items()]
    return reduce(DataFrame.unionByName, parts)


def append_to_database(tables: dict[str, DataFrame], url: str, properties: dict[str, str],
                       table_names: dict[str, str] | None = None) -> None:
    """Append each table to a relational database over JDBC.

    Rows are inserted per Spark partition, so unlike the Parquet store there
    is no all-or-nothing guarantee across tables; ``blocks`` goes last so a
    reader that trusts ``blocks`` never sees a height whose children are
    missing.
    """
    names = table_names or {}
    order = [t for t in tables if t != "blocks"] + (["blocks"] if "blocks" in tables else [])
    for table in order:
        tables[table].write.jdbc(url, names.get(table, table), mode="append", properties=properties)


EXPORT_DELIMITED_TEXT_SQL = r"""
SELECT 'blocks' AS table_name,
       concat_ws(chr(9), coalesce(CAST(id AS VARCHAR), '\N'), coalesce('\\x' || hex(hash), '\N'),
                 coalesce('\\x' || hex(coinbase), '\N'), coalesce(CAST(blksize AS VARCHAR), '\N')) AS line
FROM blocks
UNION ALL
SELECT 'trxs',
       concat_ws(chr(9), coalesce('\\x' || hex(hash), '\N'), coalesce(CAST(ins AS VARCHAR), '\N'),
                 coalesce(CAST(outs AS VARCHAR), '\N'), coalesce(CAST(txsize AS VARCHAR), '\N'),
                 coalesce(CAST(block_id AS VARCHAR), '\N'),
                 coalesce(CASE WHEN coinbase THEN 'true' WHEN NOT coinbase THEN 'false' END, '\N'))
FROM trxs
UNION ALL
SELECT 'outputs',
       concat_ws('|', coalesce(CAST(value AS VARCHAR), '\N'), coalesce(CAST("index" AS VARCHAR), '\N'),
                 coalesce(address, '\N'), coalesce('\\x' || hex(tx_hash), '\N'))
FROM txouts
UNION ALL
SELECT 'inputs',
       concat_ws('|', coalesce('\\x' || hex(tx_hash), '\N'), coalesce(CAST("index" AS VARCHAR), '\N'),
                 coalesce('\\x' || hex(in_hash), '\N'), coalesce(CAST(in_index AS VARCHAR), '\N'))
FROM txins
"""
