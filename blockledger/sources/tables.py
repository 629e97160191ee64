"""Readers for the stored tables and the raw sources, always with fixed schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blockledger import schema as S


def read_parquet_table(spark: SparkSession, folder: str, file_name: str, table_schema) -> DataFrame:
    return spark.read.schema(table_schema).parquet(f"{folder.rstrip('/')}/{file_name}.parquet")


def read_blocks(spark: SparkSession, folder: str) -> DataFrame:
    return read_parquet_table(spark, folder, "blocks", S.BLOCKS)


def read_trxs(spark: SparkSession, folder: str) -> DataFrame:
    return read_parquet_table(spark, folder, "trxs", S.TRXS)


def read_outputs(spark: SparkSession, folder: str) -> DataFrame:
    """The stored ``outputs`` table (file ``txouts``)."""
    return read_parquet_table(spark, folder, "txouts", S.OUTPUTS)


def read_inputs(spark: SparkSession, folder: str) -> DataFrame:
    """The stored ``inputs`` table (file ``txins``)."""
    return read_parquet_table(spark, folder, "txins", S.INPUTS)


def read_block_files(spark: SparkSession, folder: str) -> DataFrame:
    """Node block files landed as ``(path, content)`` rows."""
    return read_parquet_table(spark, folder, "block_files", S.BLOCK_FILES)


def read_block_files_binary(spark: SparkSession, path_glob: str) -> DataFrame:
    """Node block files read straight from storage, one row per file."""
    return (spark.read.format("binaryFile").load(path_glob)
            .select("path", "content"))


def with_place(feed: DataFrame) -> DataFrame:
    """``feed``, just read from files, with each row's ``file`` and its number ``row`` there."""
    return feed.select("*", F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row"))


def read_block_feed(spark: SparkSession, folder: str) -> DataFrame:
    """The landed node responses, each with its place in the files."""
    return with_place(read_parquet_table(spark, folder, "block_feed", S.BLOCK_FEED))


def read_store_tables(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """The four tables an earlier loader left: blocks, trxs, outputs, inputs."""
    return {
        "blocks": read_blocks(spark, folder),
        "trxs": read_trxs(spark, folder),
        "outputs": read_outputs(spark, folder),
        "inputs": read_inputs(spark, folder),
    }
