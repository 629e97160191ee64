"""Which heights the store holds, how far the source reaches, and what is missing.

Heights are a dense integer domain, so the series ``[0, tip]`` is generated
with ``spark.range`` (distributed, no driver-side list) and compared with the
store by an anti join. Ranks over heights (for runs and load cycles) use a
bucketed ordinal: per-bucket counts, a prefix sum over the small bucket table,
and a row number inside each bucket, so no step puts all heights in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# Heights per bucket for distributed ranking; a bucket never holds more rows
# than this, and the bucket table has one row per ``ORDINAL_BUCKET`` heights.
ORDINAL_BUCKET = 1 << 16


def source_tip(feed: DataFrame) -> DataFrame:
    """One row: the highest height the node has delivered (null when none)."""
    return feed.agg(F.max("height").alias("tip"))


SOURCE_TIP_SQL = "SELECT max(height) AS tip FROM block_feed"


def resume_height(blocks: DataFrame) -> DataFrame:
    """One row: one past the highest stored height, 0 for an empty store."""
    return blocks.agg(F.coalesce(F.max("id") + 1, F.lit(0).cast("bigint")).alias("resume"))


RESUME_HEIGHT_SQL = "SELECT coalesce(max(id) + 1, 0) AS resume FROM blocks"


def _scalar(df: DataFrame):
    row = df.first()
    return None if row is None else row[0]


def height_series(spark: SparkSession, first: int, last) -> DataFrame:
    """Every integer height in ``[first, last]`` as column ``id``; empty when last is None."""
    if last is None or last < first:
        return spark.range(0, 0).select(F.col("id"))
    return spark.range(first, last + 1).select(F.col("id"))


def missing_heights(blocks: DataFrame, tip) -> DataFrame:
    """Heights in ``[0, tip]`` with no stored block (an anti join, as NOT IN)."""
    spark = blocks.sparkSession
    stored = blocks.select("id").filter(F.col("id").isNotNull())
    return height_series(spark, 0, tip).join(stored, "id", "left_anti")


def tip_of(feed: DataFrame):
    return _scalar(source_tip(feed))


MISSING_HEIGHTS_SQL = """
SELECT h.id FROM (
  SELECT range AS id FROM range(0, coalesce((SELECT max(height) FROM block_feed) + 1, 0))
) h
WHERE h.id NOT IN (SELECT id FROM blocks WHERE id IS NOT NULL)
"""


def missing_count(missing: DataFrame) -> DataFrame:
    return missing.agg(F.count(F.lit(1)).alias("missing"))


MISSING_COUNT_SQL = f"SELECT count(*) AS missing FROM ({MISSING_HEIGHTS_SQL}) m"


def lowest(missing: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` lowest heights, ascending (planned as a top-k, no full sort)."""
    return missing.orderBy("id").limit(k)


MISSING_FIRST_TEN_SQL = f"SELECT id FROM ({MISSING_HEIGHTS_SQL}) m ORDER BY id LIMIT 10"


def with_ordinal(df: DataFrame, col: str, out: str = "ordinal", bucket: int = ORDINAL_BUCKET) -> DataFrame:
    """Add the 0-based ascending rank of ``col`` (distinct non-negative integers).

    Distributed: rows are grouped into buckets of ``bucket`` consecutive
    values, bucket sizes are prefix-summed over the bucket table (one row per
    bucket, broadcast) and each row is numbered within its bucket.
    """
    keyed = df.withColumn("_bucket", F.floor(F.col(col) / F.lit(bucket)).cast("bigint"))
    sizes = keyed.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        "_bucket",
        (F.sum("_n").over(Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, 0))
         - F.col("_n")).alias("_offset"))
    within = F.row_number().over(Window.partitionBy("_bucket").orderBy(col)) - 1
    return (keyed.join(F.broadcast(offsets), "_bucket")
            .withColumn(out, (F.col("_offset") + within).cast("bigint"))
            .drop("_bucket", "_offset"))


def missing_runs(blocks: DataFrame, missing: DataFrame, tip) -> DataFrame:
    """Maximal runs of consecutive missing heights: ``first``, ``last``, ``length``.

    A run starts at a missing height whose predecessor is stored (or at 0)
    and ends at one whose successor is stored (or at the tip). Starts and
    ends alternate, so the k-th start pairs with the k-th end.
    """
    stored = blocks.select("id").filter(F.col("id").isNotNull()).distinct()
    starts = (missing.join(stored.select((F.col("id") + 1).alias("id"), F.lit(True).alias("_prev_stored")),
                           "id", "left")
              .filter((F.col("id") == 0) | F.col("_prev_stored").isNotNull())
              .select(F.col("id").alias("first")))
    ends = (missing.join(stored.select((F.col("id") - 1).alias("id"), F.lit(True).alias("_next_stored")),
                         "id", "left")
            .filter((F.col("id") == F.lit(tip)) | F.col("_next_stored").isNotNull())
            .select(F.col("id").alias("last")))
    return (with_ordinal(starts, "first").join(with_ordinal(ends, "last"), "ordinal")
            .select("first", "last", (F.col("last") - F.col("first") + 1).alias("length")))


MISSING_RUNS_SQL = f"""
WITH m AS ({MISSING_HEIGHTS_SQL}),
g AS (SELECT id, id - row_number() OVER (ORDER BY id) AS grp FROM m)
SELECT min(id) AS first, max(id) AS last, max(id) - min(id) + 1 AS length
FROM g GROUP BY grp
"""


def blocks_in_range(blocks: DataFrame, start, end) -> DataFrame:
    """Stored blocks with ``start <= id < end`` (half-open, pushed to the scan)."""
    if start is None or end is None:
        return blocks.limit(0)
    return blocks.filter((F.col("id") >= F.lit(start)) & (F.col("id") < F.lit(end)))


BLOCKS_IN_RANGE_SQL = """
SELECT id, hash, coinbase, blksize FROM blocks
WHERE id >= (SELECT min(id) + 5 FROM blocks) AND id < (SELECT min(id) + 17 FROM blocks)
"""
