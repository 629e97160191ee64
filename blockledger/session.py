"""Session settings, shared scratch space and lineage cuts.

Iterative jobs (height assignment, batched loads) cut their lineage with
``DataFrame.checkpoint()``, which writes to the shared folder the cluster names
in ``spark.checkpoint.dir``. Working tables of a run go into a fresh
subfolder of that same shared folder.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Settings the jobs rely on: adaptive execution (skew-join splitting and
# partition coalescing), UTC timestamps, and co-partitioned bucketed joins on
# a subset of the bucket keys.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.requireAllClusterKeysForCoPartition": "false",
    "spark.sql.sources.bucketing.autoBucketedScan.enabled": "false",
}


ROW_GROUP_BYTES = 32 << 20
# Raw bytes that a Python worker gets at a time. It holds up to three such batches: the last one, and the next twice while it is read.
ARROW_BATCH_BYTES = 4 << 20
ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app_name: str = "blockledger",
                  extra: dict | None = None) -> SparkSession:
    """A session with the recommended settings, for local runs and tests."""
    builder = (SparkSession.builder.master(master).appName(app_name)
               .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false"))
    for key, value in {**RECOMMENDED_CONF, **(extra or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def scratch_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session.

    Uses the folder already configured (``spark.checkpoint.dir`` or an earlier
    ``setCheckpointDir``). Only a local-mode session without one gets a fresh
    temporary folder; on a cluster an unset folder is an error, since
    machine-local folders are not visible to other executors.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None) or spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
    elif sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="run-"))
    else:
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    return sc.getCheckpointDir()


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A new, unique folder under the shared checkpoint folder."""
    return f"{scratch_root(spark).rstrip('/')}/{label}-{uuid.uuid4().hex}"


@contextmanager
def small_arrow_batches(spark: SparkSession) -> Iterator[None]:
    """Jobs that run meanwhile hand rows to Python in batches of ``ARROW_BATCH_BYTES``, or one larger row."""
    before = spark.conf.get(ARROW_BATCH_SETTING)
    spark.conf.set(ARROW_BATCH_SETTING, str(ARROW_BATCH_BYTES))
    try:
        yield
    finally:
        spark.conf.set(ARROW_BATCH_SETTING, before)


def written(df: DataFrame, label: str) -> DataFrame:
    """``df`` as read back from Parquet files in a new working folder.

    For wide rows: later steps read only the columns they need, which a
    checkpoint of whole rows doesn't allow. Small row groups and small batches
    for Python keep few bodies in memory at a time.
    """
    path = new_work_dir(df.sparkSession, label)
    with small_arrow_batches(df.sparkSession):
        df.write.option("parquet.block.size", ROW_GROUP_BYTES).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def few_rows(spark: SparkSession, rows: list[tuple], schema: StructType | str) -> DataFrame:
    """A DataFrame of ``rows``, none or a few.

    Made from a list, it would start a Python worker on every core of an executor, which then
    stays in memory beside those that decode; made from an Arrow table, it needs none.
    """
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    table = pa.Table.from_pylist([dict(zip(schema.names, row, strict=True)) for row in rows], to_arrow_schema(schema))
    return spark.createDataFrame(table, schema)


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` reliably and return it with a short lineage."""
    scratch_root(df.sparkSession)
    return df.checkpoint(eager=True)
