"""Physical layout of the stored tables: partitions, buckets, clustering, statistics.

* ``trxs`` is range-partitioned by height into fixed half-open ranges, so a
  height filter prunes whole folders.
* ``outputs`` and ``spent`` are bucketed on ``tx_hash`` and ``inputs`` on
  ``in_hash``: the spend join then reads matching buckets with no shuffle,
  and a point lookup reads one bucket.
* Lookup clustering sorts each table on its main lookup column (row-group
  min/max let Parquet skip data) and adds bloom filters on the secondary
  lookup columns, instead of one sorted copy per column.
* Column statistics are one aggregate pass per table.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from blockledger.session import few_rows

# Range starts of the trxs partitions: 0, 200000, 300000, 350000, then every
# 10000 from 380000 to 790000; the last range has no end.
TRXS_RANGE_STARTS = [0, 200000, 300000, 350000] + list(range(380000, 790001, 10000))
OPEN_RANGE_START = TRXS_RANGE_STARTS[-1]
STEP_FROM = 380000
STEP = 10000


def range_start(height: Column) -> Column:
    """Start of the fixed range holding ``height`` (null for a null height)."""
    stepped = F.least(F.floor(height / STEP) * STEP, F.lit(OPEN_RANGE_START)).cast("bigint")
    return (F.when(height.isNull(), F.lit(None).cast("bigint"))
            .when(height < 200000, F.lit(0).cast("bigint"))
            .when(height < 300000, F.lit(200000).cast("bigint"))
            .when(height < 350000, F.lit(300000).cast("bigint"))
            .when(height < STEP_FROM, F.lit(350000).cast("bigint"))
            .otherwise(stepped))


def range_end(start: Column) -> Column:
    """Exclusive end of the range starting at ``start``; null for the open range."""
    return (F.when(start.isNull() | (start == OPEN_RANGE_START), F.lit(None).cast("bigint"))
            .when(start == 0, F.lit(200000).cast("bigint"))
            .when(start == 200000, F.lit(300000).cast("bigint"))
            .when(start == 300000, F.lit(350000).cast("bigint"))
            .when(start == 350000, F.lit(STEP_FROM).cast("bigint"))
            .otherwise(start + STEP))


def write_trxs_by_range(trxs: DataFrame, path: str, files_hint: int | None = None) -> None:
    """Write ``trxs`` partitioned by ``range_start``.

    Rows are range-partitioned on ``block_id`` first, so each task covers a
    contiguous run of heights and writes one or two folders; a range holding
    far more transactions than the others is still split across tasks.
    Without ``files_hint`` adaptive execution merges adjacent small ranges up
    to its advisory partition size, so file sizes follow the data.
    """
    keyed = trxs.withColumn("range_start", range_start(F.col("block_id")))
    ranged = (keyed.repartitionByRange(files_hint, "block_id") if files_hint
              else keyed.repartitionByRange("block_id"))
    ranged.write.mode("errorifexists").partitionBy("range_start").parquet(path)


def trxs_between(partitioned_trxs: DataFrame, start: int, end: int) -> DataFrame:
    """Rows with a height in [start, end) of a range-partitioned trxs table; other ranges' folders aren't read."""
    folders = F.col("range_start").between(range_start(F.lit(start)), range_start(F.lit(end - 1)))
    return partitioned_trxs.where(folders & (F.col("block_id") >= start) & (F.col("block_id") < end))


def range_report(partitioned_trxs: DataFrame) -> DataFrame:
    """Rows per range of a range-partitioned trxs table."""
    return (partitioned_trxs.groupBy("range_start").agg(F.count(F.lit(1)).alias("n_rows"))
            .select(F.col("range_start").cast("bigint").alias("range_start"),
                    range_end(F.col("range_start").cast("bigint")).alias("range_end"), "n_rows"))


TRXS_RANGE_LAYOUT_SQL = """
WITH r AS (
  SELECT CASE WHEN block_id IS NULL THEN NULL
              WHEN block_id < 200000 THEN 0 WHEN block_id < 300000 THEN 200000
              WHEN block_id < 350000 THEN 300000 WHEN block_id < 380000 THEN 350000
              ELSE least(CAST(floor(block_id / 10000) * 10000 AS BIGINT), 790000) END AS range_start
  FROM trxs
)
SELECT range_start,
       CASE WHEN range_start IS NULL OR range_start = 790000 THEN NULL
            WHEN range_start = 0 THEN 200000 WHEN range_start = 200000 THEN 300000
            WHEN range_start = 300000 THEN 350000 WHEN range_start = 350000 THEN 380000
            ELSE range_start + 10000 END AS range_end,
       count(*) AS n_rows
FROM r GROUP BY range_start
"""

# Bucket column of each stored table, and the position that completes its outpoint.
BUCKET_COLUMNS = {"outputs": "tx_hash", "spent": "tx_hash", "inputs": "in_hash"}
POSITION_COLUMNS = {"outputs": "index", "spent": "index", "inputs": "in_index"}
# The other lookup column of each bucketed table.
LOOKUP_COLUMNS = {"outputs": "address", "spent": "address", "inputs": "tx_hash"}
# Rows that one bucket of the largest table holds, about a file of 256 MB.
ROWS_PER_BUCKET = 4_000_000


def bucket_count(rows: int, rows_per_bucket: int = ROWS_PER_BUCKET) -> int:
    """Buckets for a table of ``rows`` rows: 8 or more."""
    return max(8, -(-rows // rows_per_bucket))


def write_bucketed(df: DataFrame, table_name: str, path: str, column: str, buckets: int,
                   sort_columns: list[str] | None = None, bloom_columns: Sequence[str] = ()) -> DataFrame:
    """Save ``df`` as an external table bucketed (and sorted) on ``column``.

    Rows are first hash-partitioned on ``column`` into ``buckets`` partitions,
    the same hash the buckets use, so each task writes one bucket's file
    instead of every task writing a file per bucket. Bloom filters let lookups
    by one of ``bloom_columns`` skip the row groups without that value.
    """
    writer = (df.repartition(buckets, column).write.mode("errorifexists").format("parquet").option("path", path)
              .bucketBy(buckets, column).sortBy(*(sort_columns or [column])))
    for name in bloom_columns:
        # Adaptive filters are as large as the row group's values need.
        writer = writer.option(f"parquet.bloom.filter.enabled#{name}", "true").option("parquet.bloom.filter.adaptive.enabled", "true")
    writer.saveAsTable(table_name)
    return df.sparkSession.table(table_name)


def replace_table(spark: SparkSession, written_as: str, name: str) -> DataFrame:
    """Give the external table ``written_as`` the ``name`` of an earlier one, whose files stay for storage retention.

    A managed table of that name isn't the library's and would lose its files, so it is an error.
    """
    full = f"{spark.catalog.currentDatabase()}.{name}"
    spark.catalog.dropTempView(name)
    if spark.catalog.tableExists(full):
        if spark.catalog.getTable(full).tableType != "EXTERNAL":
            raise ValueError(f"{full} is a managed table; rename it first")
        spark.sql(f"DROP TABLE {full}")
    spark.sql(f"ALTER TABLE {written_as} RENAME TO {name}")
    return spark.table(full)


def open_bucketed(spark: SparkSession, table_name: str, path: str, table_schema: T.StructType, column: str,
                  buckets: int) -> DataFrame:
    """A table that ``write_bucketed`` wrote, also in a session whose catalog doesn't know it yet."""
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in table_schema)
    spark.sql(f"CREATE TABLE IF NOT EXISTS `{table_name}` ({columns}) USING parquet "
              f"CLUSTERED BY (`{column}`) INTO {buckets} BUCKETS LOCATION '{path}'")
    return spark.table(table_name)


def bucketed_spent(outputs: DataFrame, inputs: DataFrame) -> DataFrame:
    """The spend join over tables bucketed on the hash column.

    With ``spark.sql.requireAllClusterKeysForCoPartition=false`` both sides
    keep their bucketing on the hash, which clusters the join on
    ``(hash, index)``, so the plan has no exchange.
    """
    return (outputs.join(inputs.select(F.col("in_hash").alias("tx_hash"), F.col("in_index").alias("index")),
                         ["tx_hash", "index"], "inner")
            .select("tx_hash", "index", "address", "value"))


# Main sort column and bloom-filtered secondary lookup columns per table.
CLUSTERING = {
    "outputs": ("address", ["tx_hash"]),
    "inputs": ("in_hash", ["tx_hash"]),
    "trxs": ("hash", []),
    "spent": ("address", ["tx_hash"]),
}


def write_clustered(df: DataFrame, path: str, sort_column: str, bloom_columns: list[str],
                    files: int | None = None) -> None:
    """Write ``df`` range-partitioned and sorted on ``sort_column``, with bloom filters.

    The bloom columns also take part in the ranges, so the rows of one frequent
    value spread over several files.

    Sorted files give tight per-row-group min/max on the sort column; bloom
    filters let lookups on the other columns skip row groups too. Without
    ``files`` adaptive execution merges adjacent ranges up to its advisory
    partition size, so file sizes follow the data.
    """
    keys = [sort_column, *bloom_columns]
    ranged = df.repartitionByRange(files, *keys) if files else df.repartitionByRange(*keys)
    writer = ranged.sortWithinPartitions(*keys).write.mode("errorifexists")
    for col in bloom_columns:
        writer = writer.option(f"parquet.bloom.filter.enabled#{col}", "true")
    writer.parquet(path)


def _is_numeric(dtype) -> bool:
    return isinstance(dtype, (T.IntegerType, T.LongType, T.ShortType, T.ByteType, T.DecimalType))


# HyperLogLog sketch size (log2 of buckets): about 0.8 % relative error,
# well inside a 5 % bound on distinct counts.
SKETCH_LG_K = 14
MINMAX = T.DecimalType(38, 0)
# Quantile sketch size: a value's share of the rows is off by 0.3 % at most, in 99 of 100 sketches.
SPREAD_K = 1000


def _sketch_input(c: Column, dtype) -> Column:
    """The value fed to the sketch: types the sketch accepts directly, else text."""
    if isinstance(dtype, (T.IntegerType, T.LongType, T.StringType, T.BinaryType)):
        return c
    return c.cast("string")


def column_sketches(table_name: str, df: DataFrame, by: str | None = None) -> DataFrame:
    """Mergeable per-column summaries of ``df``, one aggregate pass.

    One row per column: row and null counts, a HyperLogLog sketch of the
    non-null values, and for numbers the minimum, the maximum and a quantile
    sketch (``spread``). Summaries of
    disjoint row sets merge exactly (counts add, sketches union, extremes
    combine), so a table's statistics can be kept up to date per load.
    With ``by``, one set of rows per value of that column (e.g. per load),
    which keeps it; the column itself is not summarised.
    """
    fields = [f for f in df.schema.fields if f.name != by]
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for field in fields:
        c = F.col(f"`{field.name}`")
        numeric = _is_numeric(field.dataType)
        aggs += [F.count_if(c.isNull()).alias(f"{field.name}__nulls"),
                 F.hll_sketch_agg(_sketch_input(c, field.dataType), SKETCH_LG_K).alias(f"{field.name}__sketch"),
                 (F.min(c) if numeric else F.lit(None)).cast(MINMAX).alias(f"{field.name}__min"),
                 (F.max(c) if numeric else F.lit(None)).cast(MINMAX).alias(f"{field.name}__max"),
                 (F.kll_sketch_agg_bigint(c.cast("bigint"), SPREAD_K) if numeric else F.lit(None).cast("binary")).alias(f"{field.name}__spread")]
    per_column = F.explode(F.array(*[
        F.struct(F.lit(f.name).alias("column_name"),
                 F.col(f"{f.name}__nulls").cast("bigint").alias("null_count"),
                 F.col(f"{f.name}__sketch").alias("sketch"),
                 F.col(f"{f.name}__min").alias("min_num"),
                 F.col(f"{f.name}__max").alias("max_num"),
                 F.col(f"{f.name}__spread").alias("spread"))
        for f in fields]))
    keys = [by] if by else []
    totals = df.groupBy(*keys).agg(*aggs) if by else df.agg(*aggs)
    return totals.select(*keys, F.col("_rows").cast("bigint").alias("row_count"), per_column.alias("c")).select(
        F.lit(table_name).alias("table_name"), "c.column_name", "row_count", "c.null_count", "c.sketch",
        "c.min_num", "c.max_num", "c.spread", *keys)


def merge_column_sketches(sketches: DataFrame) -> DataFrame:
    """Statistics from the summaries of any number of disjoint row sets."""
    return sketches.groupBy("table_name", "column_name").agg(
        F.sum("row_count").cast("bigint").alias("row_count"),
        F.sum("null_count").cast("bigint").alias("null_count"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).cast("double").alias("distinct_estimate"),
        F.min("min_num").cast("string").alias("min_value"),
        F.max("max_num").cast("string").alias("max_value"))


def value_quantiles(sketches: DataFrame, schemas: dict[str, T.StructType]) -> DataFrame:
    """The value at each whole percent of every numeric column's non-null values, from summaries of disjoint row sets.

    0 and 100 percent are the exact minimum and maximum. Columns of ``schemas`` without any value have null.
    """
    columns = [(name, f.name) for name, schema in schemas.items() for f in schema if _is_numeric(f.dataType)]
    numeric = few_rows(sketches.sparkSession, columns, "table_name string, column_name string")
    merged = (sketches.where("row_count > null_count").groupBy("table_name", "column_name")
              .agg(F.kll_merge_agg_bigint("spread").alias("spread")))
    values = F.kll_sketch_get_quantile_bigint("spread", F.array(*[F.lit(percent / 100) for percent in range(101)]))
    none = F.array_repeat(F.lit(None).cast("bigint"), 101)
    return (numeric.join(merged, ["table_name", "column_name"], "left")
            .select("table_name", "column_name", F.posexplode(F.coalesce(values, none)).alias("percent", "value"))
            .withColumn("value", F.col("value").cast("decimal(19,0)")))


def table_statistics(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per column of every table: exact counts, distinct estimate, numeric extremes."""
    return merge_column_sketches(reduce(DataFrame.unionByName,
                                        [column_sketches(n, df) for n, df in tables.items()]))


def analyze_catalog_tables(spark: SparkSession, names: list[str]) -> None:
    """Store planner statistics for catalog tables (``ANALYZE TABLE``)."""
    for name in names:
        spark.sql(f"ANALYZE TABLE {name} COMPUTE STATISTICS FOR ALL COLUMNS")
