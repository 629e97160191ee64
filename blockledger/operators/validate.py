"""Row checks that stand in for the store's constraints.

Parquet tables accept but do not enforce NOT NULL, and have no PRIMARY KEY or
CHECK, so every load runs these rules over the rows it is about to write and
writes nothing when any rule is broken. Each table is scanned once: all of
its rules are counters of one aggregate.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

NULL_RULE_COLUMNS = {
    "blocks": ["id", "hash", "coinbase", "blksize"],
    "trxs": ["hash", "ins", "outs", "txsize"],
    "txins": ["tx_hash", "index", "in_hash", "in_index"],
}


class LoadRejected(RuntimeError):
    """Raised when rows about to be loaded break a store rule."""


def _any_null(columns) -> F.Column:
    return reduce(lambda a, b: a | b, [F.col(c).isNull() for c in columns])


def violations(blocks: DataFrame, trxs: DataFrame, outputs: DataFrame, inputs: DataFrame) -> DataFrame:
    """Six rows ``(table_name, rule, violations)``, zero counts included."""
    dup = (blocks.filter(F.col("id").isNotNull()).groupBy("id").agg(F.count(F.lit(1)).alias("n"))
           .filter(F.col("n") > 1).agg(F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("violations"))
           .select(F.lit("blocks").alias("table_name"), F.lit("duplicate_id").alias("rule"), "violations"))
    blocks_null = blocks.agg(F.count_if(_any_null(NULL_RULE_COLUMNS["blocks"])).alias("violations")).select(
        F.lit("blocks").alias("table_name"), F.lit("null_column").alias("rule"), "violations")
    trxs_checks = trxs.agg(
        F.count_if(_any_null(NULL_RULE_COLUMNS["trxs"])).alias("null_column"),
        F.count_if(F.col("txsize") <= 0).alias("txsize_not_positive"))
    trxs_rows = trxs_checks.select(F.lit("trxs").alias("table_name"), F.explode(F.array(
        F.struct(F.lit("null_column").alias("rule"), F.col("null_column").alias("violations")),
        F.struct(F.lit("txsize_not_positive").alias("rule"), F.col("txsize_not_positive").alias("violations")),
    )).alias("r")).select("table_name", "r.rule", "r.violations")
    outputs_null = outputs.agg(F.count_if(F.col("index").isNull()).alias("violations")).select(
        F.lit("txouts").alias("table_name"), F.lit("null_index").alias("rule"), "violations")
    inputs_null = inputs.agg(F.count_if(_any_null(NULL_RULE_COLUMNS["txins"])).alias("violations")).select(
        F.lit("txins").alias("table_name"), F.lit("null_column").alias("rule"), "violations")
    parts = [dup, blocks_null, trxs_rows, outputs_null, inputs_null]
    return reduce(DataFrame.unionByName, parts).select(
        "table_name", "rule", F.col("violations").cast("bigint").alias("violations"))


VALIDATE_ROWS_SQL = """
SELECT 'blocks' AS table_name, 'duplicate_id' AS rule,
       coalesce((SELECT sum(n) FROM (SELECT count(*) AS n FROM blocks WHERE id IS NOT NULL
                                      GROUP BY id HAVING count(*) > 1)), 0) AS violations
UNION ALL SELECT 'blocks', 'null_column',
       (SELECT count(*) FROM blocks WHERE id IS NULL OR hash IS NULL OR coinbase IS NULL OR blksize IS NULL)
UNION ALL SELECT 'trxs', 'null_column',
       (SELECT count(*) FROM trxs WHERE hash IS NULL OR ins IS NULL OR outs IS NULL OR txsize IS NULL)
UNION ALL SELECT 'trxs', 'txsize_not_positive', (SELECT count(*) FROM trxs WHERE txsize <= 0)
UNION ALL SELECT 'txouts', 'null_index', (SELECT count(*) FROM txouts WHERE "index" IS NULL)
UNION ALL SELECT 'txins', 'null_column',
       (SELECT count(*) FROM txins WHERE tx_hash IS NULL OR "index" IS NULL OR in_hash IS NULL OR in_index IS NULL)
"""


def require_valid(report: DataFrame) -> None:
    """Raise ``LoadRejected`` naming every broken rule (the report is six rows)."""
    raise_on_violations(report.collect())


def raise_on_violations(rows) -> None:
    broken = [r for r in rows if r.violations]
    if broken:
        detail = ", ".join(f"{r.table_name}.{r.rule}={r.violations}" for r in broken)
        raise LoadRejected(f"rows break store rules: {detail}")
