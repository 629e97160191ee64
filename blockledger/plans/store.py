"""A store of the five ledger tables on Parquet, appended per load attempt.

Parquet tables cannot commit several tables together, so every load attempt
gets a fresh ``load_id`` partition value. The child tables (``trxs``,
``outputs``, ``inputs``, ``spent`` and the per-address ``balances`` deltas)
are appended first and ``blocks`` last, as one file. Readers see only rows
whose ``load_id`` appears in ``blocks``: an attempt that stopped before its
blocks landed is invisible, and its heights are simply loaded again.

The store may sit on top of base tables an earlier loader left (read in
place, never copied); visible rows are the base rows plus committed appends.
A store can also keep what is still open, unspent outputs and inputs whose
output isn't stored yet, so that a load needn't search all history.

``compact`` rewrites all visible rows as a new base, so that small files don't
pile up: ``trxs`` by height range, ``outputs``, ``inputs`` and ``spent`` in
buckets of the hash that lookups and the spend join use.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from blockledger import schema as S
from blockledger.operators import layout, ledger, unspent
from blockledger.operators.layout import column_sketches, merge_column_sketches
from blockledger.session import few_rows


def table_sketches(tables: dict[str, DataFrame], by: str | None = None) -> DataFrame:
    """Column summaries of several tables, one aggregate pass each (per ``by`` value if given)."""
    return reduce(DataFrame.unionByName, [column_sketches(n, df, by) for n, df in tables.items()])


BALANCES = T.StructType([
    T.StructField("address", T.StringType()),
    T.StructField("received", S.AMOUNT_SUM),
    T.StructField("n_received", T.LongType()),
    T.StructField("debited", S.AMOUNT_SUM),
    T.StructField("n_debited", T.LongType()),
])

# Mergeable per-column summaries of the rows each load added (see
# ``layout.column_sketches``), written when statistics are next collected;
# statistics merge them instead of rescanning.
COLUMN_STATS = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField("column_name", T.StringType()),
    T.StructField("row_count", T.LongType()),
    T.StructField("null_count", T.LongType()),
    T.StructField("sketch", T.BinaryType()),
    T.StructField("min_num", T.DecimalType(38, 0)),
    T.StructField("max_num", T.DecimalType(38, 0)),
    T.StructField("spread", T.BinaryType()),
])

TABLE_SCHEMAS = {**S.STORE_SCHEMAS, "balances": BALANCES, "column_stats": COLUMN_STATS, "open": unspent.OPEN}
# One row per completed summary of the base tables (normally exactly one).
BASE_STATS_COMMITS = T.StructType([T.StructField("attempt", T.StringType())])
# One row per wipe; the number of rows is the store's current epoch.
WIPES = T.StructType([T.StructField("epoch", T.IntegerType()), T.StructField("wiped_at", T.TimestampType())])
# One row per finished compaction; its folder holds the tables and the ids of the loads in them.
COMPACTIONS = T.StructType([
    T.StructField("epoch", T.IntegerType()),
    T.StructField("folder", T.StringType()),
    T.StructField("buckets", T.IntegerType()),
    T.StructField("done_at", T.TimestampType()),
])
LOADS = T.StructType([T.StructField("load_id", T.StringType())])
# One row per finished snapshot of what is open; its folder holds the rows and the ids of the loads in them.
SNAPSHOTS = T.StructType([
    T.StructField("epoch", T.IntegerType()),
    T.StructField("folder", T.StringType()),
    T.StructField("done_at", T.TimestampType()),
])
# One row per finished replacement of loads: the load that took their place, and the snapshot that it made wrong.
REPLACEMENTS = T.StructType([
    T.StructField("epoch", T.IntegerType()),
    T.StructField("load_id", T.StringType()),
    T.StructField("replaced", T.ArrayType(T.StringType())),
    T.StructField("snapshot", T.StringType()),
])
# Child tables are written before blocks; blocks commit the attempt.
CHILD_TABLES = ["trxs", "outputs", "inputs", "spent", "balances"]


def balance_deltas(outputs: DataFrame, spent: DataFrame, *by: str) -> DataFrame:
    """Received and debited sums of some output and spent rows, per address and value of the columns ``by``."""
    received = outputs.groupBy("address", *by).agg(F.sum("value").cast(S.AMOUNT_SUM).alias("received"),
                                              F.count(F.lit(1)).alias("n_received"))
    debited = spent.groupBy("address", *by).agg(F.sum("value").cast(S.AMOUNT_SUM).alias("debited"),
                                           F.count(F.lit(1)).alias("n_debited"))
    zero = F.lit(0).cast(S.AMOUNT_SUM)
    return (received.join(debited, ["address", *by], "full")
            .select("address", *by,
                    F.coalesce("received", zero).alias("received"),
                    F.coalesce("n_received", F.lit(0).cast("bigint")).alias("n_received"),
                    F.coalesce("debited", zero).alias("debited"),
                    F.coalesce("n_debited", F.lit(0).cast("bigint")).alias("n_debited")))


class Store:
    """The ledger tables under ``root``, optionally on top of ``base`` tables."""

    def __init__(self, spark: SparkSession, root: str, base: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.base = dict(base or {})
        if self.base and "spent" not in self.base:
            self.base["spent"] = ledger.spent_outputs(self.base["outputs"], self.base["inputs"])
        if self.base and "balances" not in self.base:
            self.base["balances"] = balance_deltas(self.base["outputs"], self.base["spent"])
        self.epoch = self._read_or_empty("_wipes", WIPES).count()
        if self.epoch:
            self.base = {}
        self._read_replacements()
        self.compacted: str | None = None
        self._open_compacted()
        last = self._last("_snapshots", SNAPSHOTS)
        self.snapshot: str | None = None if last is None or any(r.snapshot == last.folder for r in self.replacements) else last.folder

    # ------------------------------------------------------------ layout
    def path(self, table: str) -> str:
        return f"{self.root}/{table}"

    def _stored_schema(self, table: str) -> T.StructType:
        return T.StructType(TABLE_SCHEMAS[table].fields + [T.StructField("load_id", T.StringType())])

    def _read_or_empty(self, table: str, table_schema: T.StructType) -> DataFrame:
        """The table's files, or no rows while nothing was ever written to it."""
        try:
            return self.spark.read.schema(table_schema).parquet(self.path(table))
        except AnalysisException:
            return few_rows(self.spark, [], table_schema)

    def _read(self, table: str) -> DataFrame:
        return self._read_or_empty(table, self._stored_schema(table))

    def create_tables(self) -> None:
        """Create every table that is absent, empty (``CREATE TABLE IF NOT EXISTS``).

        Optional: readers treat a table never written to as empty, so loads
        do not need it; it gives other readers of the folder a schema.
        """
        for table in [*TABLE_SCHEMAS, "_wipes"]:
            try:
                self.spark.read.parquet(self.path(table)).schema
            except AnalysisException:
                if table == "_wipes":
                    few_rows(self.spark, [], WIPES).write.mode("append").parquet(self.path(table))
                else:
                    (few_rows(self.spark, [], self._stored_schema(table))
                     .write.mode("append").partitionBy("load_id").parquet(self.path(table)))

    # ------------------------------------------------------------ reading
    def _read_replacements(self) -> None:
        """Replacements of this epoch: few rows, each with the short ids of the loads that shared a block's coins."""
        self.replacements = self._read_or_empty("_replacements", REPLACEMENTS).filter(F.col("epoch") == self.epoch).collect()

    def _finished_loads(self) -> DataFrame:
        load = F.col("load_id")
        replaced = [old for r in self.replacements for old in r.replaced]
        return (self._read("blocks").select("load_id").filter(load.startswith(f"e{self.epoch}-"))
                .filter(~load.startswith(self._replacement_id()) | load.isin([r.load_id for r in self.replacements]))
                .filter(~load.isin(replaced)).distinct())

    def _outside_base(self, loads: DataFrame) -> DataFrame:
        """The loads whose rows the last compaction didn't take into the base."""
        if self.compacted is None:
            return loads
        return loads.join(self.spark.read.schema(LOADS).parquet(f"{self.compacted}/loads"), "load_id", "left_anti")

    def committed_loads(self) -> DataFrame:
        """Load ids of the current epoch whose blocks rows landed, since the last compaction (one row per load, small)."""
        return self._outside_base(self._finished_loads())

    def appended(self, table: str) -> DataFrame:
        """Rows of ``table`` that loads appended since the last compaction, with their ``load_id``."""
        return self._read(table).join(F.broadcast(self.committed_loads()), "load_id", "left_semi")

    def table(self, table: str, without: Sequence[str] = ()) -> DataFrame:
        """Visible rows: base rows plus committed appends but for the loads ``without``, the table's own columns."""
        appended = self.appended(table)
        return self._with_base(table, appended.filter(~F.col("load_id").isin(list(without))) if without else appended)

    def trxs_between(self, start: int, end: int) -> DataFrame:
        """Visible ``trxs`` rows with a height in [start, end). Of a compacted table only the ranges around them are read."""
        appended = self.appended("trxs").select(*S.TRXS.names)
        old = self.base.get("trxs", appended.limit(0))
        if self.compacted is not None:
            ranged = T.StructType([*S.TRXS.fields, T.StructField("range_start", T.LongType())])
            old = layout.trxs_between(self.spark.read.schema(ranged).parquet(f"{self.compacted}/trxs"), start, end)
        rows = old.select(*S.TRXS.names).unionByName(appended)
        return rows.where((F.col("block_id") >= start) & (F.col("block_id") < end))

    def _with_base(self, table: str, appended: DataFrame) -> DataFrame:
        cols = TABLE_SCHEMAS[table].names
        parts = [appended.select(*cols)]
        if table in self.base:
            parts.insert(0, self.base[table].select(*cols))
        elif table == "column_stats" and self.base:
            parts.insert(0, self._base_summaries().select(*cols))
        return reduce(DataFrame.unionByName, parts)

    def _base_summaries(self) -> DataFrame:
        """Column summaries of the base tables: computed on first use, then read back.

        The base tables are the bulk of the data, so they are summarised
        once per base, not on every collection. Written like a load:
        rows under a fresh attempt id, then a one-row commit record; an
        attempt that stopped before its record is never read.
        """
        # A compacted base keeps its summaries in its own folder.
        prefix = "" if self.compacted is None else self.compacted.removeprefix(f"{self.root}/") + "/"
        commits = self._read_or_empty(f"{prefix}_base_stats_commits", BASE_STATS_COMMITS).collect()
        if commits:
            attempt = min(r.attempt for r in commits)
        else:
            attempt = uuid.uuid4().hex
            (table_sketches({n: self.base[n] for n in S.STORE_SCHEMAS}).withColumn("attempt", F.lit(attempt))
             .write.mode("append").partitionBy("attempt").parquet(self.path(f"{prefix}_base_stats")))
            (few_rows(self.spark, [(attempt,)], BASE_STATS_COMMITS)
             .write.mode("append").parquet(self.path(f"{prefix}_base_stats_commits")))
        stored = T.StructType(COLUMN_STATS.fields + [T.StructField("attempt", T.StringType())])
        return (self.spark.read.schema(stored).parquet(self.path(f"{prefix}_base_stats"))
                .filter(F.col("attempt") == F.lit(attempt)).drop("attempt"))

    def accounts(self, include_unspent: bool = False) -> DataFrame:
        """Balance per address from the maintained per-load balance deltas.

        Equals ``ledger.accounts`` over the visible outputs and spent rows:
        by default addresses that both received and were debited.
        """
        totals = self.table("balances").groupBy("address").agg(
            F.sum("received").alias("received"), F.sum("n_received").alias("n_received"),
            F.sum("debited").alias("debited"), F.sum("n_debited").alias("n_debited"))
        keep = F.col("n_received") > 0
        if not include_unspent:
            keep = keep & (F.col("n_debited") > 0)
        return totals.filter(keep).select(
            "address", (F.col("received") - F.col("debited")).cast(S.BALANCE).alias("value"))

    def collect_statistics(self) -> DataFrame:
        """Per-column statistics of the visible tables, stored beside them.

        First summarises the committed loads that have no column summary yet,
        all in one aggregate pass per table that reads only those loads'
        partitions; then merges the per-load summaries (and those of the
        base tables) instead of rescanning the tables, so the cost follows the
        rows loaded since the last collection, not the data. Each collection is
        written to a new folder under ``_statistics``; ``statistics()`` reads
        the latest.
        """
        self.summarize_new_loads()
        stats = merge_column_sketches(self.table("column_stats"))
        folder = f"{self.path('_statistics')}/e{self.epoch}-{uuid.uuid4().hex}"
        stats.withColumn("collected_at", F.current_timestamp()).coalesce(1).write.parquet(folder)
        self._statistics_folder = folder
        return self.spark.read.parquet(folder)

    def value_quantiles(self) -> DataFrame:
        """The spread of values in every numeric column; reads only the rows of loads not summarised yet."""
        self.summarize_new_loads()
        return layout.value_quantiles(self.table("column_stats").where("spread is not null"), S.STORE_SCHEMAS)

    def summarize_new_loads(self) -> list[str]:
        """Write column summaries for committed loads that lack them; their load ids.

        The pending ids are one short string per load (a few thousand for a
        whole chain loaded in batches), so they are collected and used as a
        partition filter: only those loads' files are read.
        """
        summarized = self._read("column_stats").select("load_id").distinct()
        pending = sorted(r.load_id for r in
                         self.committed_loads().join(summarized, "load_id", "left_anti").collect())
        if pending:
            parts = {t: self._read(t).filter(F.col("load_id").isin(pending)) for t in S.STORE_SCHEMAS}
            (table_sketches(parts, by="load_id")
             .write.mode("append").partitionBy("load_id").parquet(self.path("column_stats")))
        return pending

    def statistics(self) -> DataFrame | None:
        folder = getattr(self, "_statistics_folder", None)
        return None if folder is None else self.spark.read.parquet(folder)

    # ------------------------------------------------------------ open outputs and inputs
    def track_open(self) -> None:
        """Keep unspent outputs and waiting inputs from now on, so that loads match their spends against these.

        The first snapshot reads all stored outputs and inputs once; a later one
        takes the changes since into account and reads no history. Loads append
        their changes. No load may run meanwhile.
        """
        folder = self.path(f"_open/{uuid.uuid4().hex}")
        self._finished_loads().write.parquet(f"{folder}/loads")
        if self.snapshot is None:
            now = F.lit("now").alias("load_id")
            rows = unspent.open_changes(self.table("outputs").select("*", now), self.table("inputs").select("*", now))
        else:
            rows = self.open_rows()
        rows.select(*unspent.OPEN.names).write.parquet(f"{folder}/rows")
        (few_rows(self.spark, [(self.epoch, folder)], "epoch INT, folder STRING")
         .withColumn("done_at", F.current_timestamp()).write.mode("append").parquet(self.path("_snapshots")))
        self.snapshot = folder

    def open_rows(self, points: DataFrame | None = None) -> DataFrame:
        """Unspent outputs and waiting inputs, all or those at some outpoints; the store has to keep them."""
        if self.snapshot is None:
            raise ValueError("this store doesn't keep what is open; call track_open first")
        taken = self.spark.read.schema(LOADS).parquet(f"{self.snapshot}/loads")
        since = self._finished_loads().join(taken, "load_id", "left_anti")
        changes = (self.spark.read.schema(unspent.OPEN).parquet(f"{self.snapshot}/rows")
                   .unionByName(self._read("open").join(F.broadcast(since), "load_id", "left_semi").drop("load_id")))
        return unspent.still_open(changes if points is None else changes.join(points, unspent.OUTPOINT, "left_semi"))

    def register_views(self, prefix: str = "") -> None:
        """Register the five tables and the ``accounts`` view for SQL users."""
        for table in S.STORE_SCHEMAS:
            self.table(table).createOrReplaceTempView(f"{prefix}{table}")
        self.accounts().createOrReplaceTempView(f"{prefix}accounts")

    # ------------------------------------------------------------ writing
    def new_load_id(self, label: str) -> str:
        return f"e{self.epoch}-{label}-{uuid.uuid4().hex}"

    def _replacement_id(self) -> str:
        return f"e{self.epoch}-in-place-"

    def replace_loads(self, replaced: list[str], rows: dict[str, DataFrame]) -> str:
        """Put ``rows`` of all tables in the place of some loads' rows; readers see the old ones or the new ones.

        One row appended last makes the change. What the store keeps open is then worked out anew.
        """
        load_id = f"{self._replacement_id()}{uuid.uuid4().hex}"
        for table in CHILD_TABLES:
            self.write_child(table, rows[table].withColumn("load_id", F.lit(load_id)))
        self.commit_blocks(rows["blocks"], load_id)
        tracked = self.snapshot
        (few_rows(self.spark, [(self.epoch, load_id, replaced, tracked)], REPLACEMENTS)
         .coalesce(1).write.mode("append").parquet(self.path("_replacements")))
        self.snapshot = None
        self._read_replacements()
        if tracked is not None:
            self.track_open()
        return load_id

    def write_child(self, table: str, rows: DataFrame) -> None:
        """Append rows that carry the ``load_id`` they belong to; they stay invisible until its blocks land."""
        (rows.select(*TABLE_SCHEMAS[table].names, "load_id")
         .write.mode("append").partitionBy("load_id").parquet(self.path(table)))

    def read_attempt(self, table: str, load_id: str) -> DataFrame:
        """Rows that loads wrote whose id starts with ``load_id``, committed or not (partition-pruned read)."""
        return self._read(table).filter(F.col("load_id").startswith(load_id))

    def commit_blocks(self, blocks_rows: DataFrame, load_id: str) -> None:
        """Append the attempt's blocks rows as one file: this makes it visible.

        Only these narrow rows meet in one task; the nested blocks are read in parallel.
        """
        (blocks_rows.select(*S.BLOCKS.names).withColumn("load_id", F.lit(load_id)).repartition(1)
         .write.mode("append").partitionBy("load_id").parquet(self.path("blocks")))

    def wipe(self, prefix: str = "") -> list[str]:
        """Drop the ``accounts`` view and the five tables so a rebuild starts empty.

        The registered views are dropped from the catalog; the tables become
        empty by starting a new epoch (a row appended to ``_wipes``): rows of
        earlier epochs, and the base tables, are no longer visible. No file is
        deleted; reclaiming old epochs' files is left to storage retention.
        """
        self._forget_bucketed(self.compacted)
        dropped = [f"{prefix}{name}" for name in ["accounts", *S.STORE_SCHEMAS]
                   if self.spark.catalog.dropTempView(f"{prefix}{name}")]
        (few_rows(self.spark, [(self.epoch + 1,)], "epoch INT")
         .select("epoch", F.current_timestamp().alias("wiped_at"))
         .write.mode("append").parquet(self.path("_wipes")))
        self.epoch += 1
        self.base, self.compacted, self.snapshot, self.replacements = {}, None, None, []
        return dropped

    # ------------------------------------------------------------ compaction
    def compact(self, rows_per_bucket: int = layout.ROWS_PER_BUCKET) -> None:
        """Rewrite all visible rows in the store's layout; later reads and loads use the new files.

        The tables go to a fresh folder and one row appended last makes them
        the base, so readers see all old tables or all new ones, and a stopped
        compaction is never seen. Loads that finish meanwhile stay beside the
        new base. The old files are left to storage retention.
        """
        folder = self.path(f"_compacted/{uuid.uuid4().hex}")
        self._finished_loads().write.parquet(f"{folder}/loads")
        loads = self._outside_base(self.spark.read.schema(LOADS).parquet(f"{folder}/loads"))
        rows = {t: self._with_base(t, self._read(t).join(F.broadcast(loads), "load_id", "left_semi"))
                for t in ["blocks", *CHILD_TABLES]}
        buckets = layout.bucket_count(max(rows["outputs"].count(), rows["inputs"].count()), rows_per_bucket)
        rows["blocks"].repartitionByRange("id").sortWithinPartitions("id").write.parquet(f"{folder}/blocks")
        layout.write_trxs_by_range(rows["trxs"], f"{folder}/trxs")
        for table, column in layout.BUCKET_COLUMNS.items():
            layout.write_bucketed(rows[table], self._bucketed_name(table, folder), f"{folder}/{table}", column, buckets,
                                  [column, layout.POSITION_COLUMNS[table]], [layout.LOOKUP_COLUMNS[table]])
        sums = [F.sum(f.name).cast(f.dataType).alias(f.name) for f in BALANCES.fields[1:]]
        rows["balances"].groupBy("address").agg(*sums).write.parquet(f"{folder}/balances")
        (few_rows(self.spark, [(self.epoch, folder, buckets)], "epoch INT, folder STRING, buckets INT")
         .withColumn("done_at", F.current_timestamp()).write.mode("append").parquet(self.path("_compactions")))
        previous = self.compacted
        self._open_compacted()
        self._forget_bucketed(previous)
        if self.snapshot is not None:
            self.track_open()

    def _forget_bucketed(self, folder: str | None) -> None:
        """Drop the catalog entries of an earlier compaction's tables; their files stay, as they are external."""
        for table in layout.BUCKET_COLUMNS if folder else ():
            self.spark.sql(f"DROP TABLE IF EXISTS `{self._bucketed_name(table, folder)}`")

    @staticmethod
    def _bucketed_name(table: str, folder: str) -> str:
        return f"{table}_{folder.rsplit('/', 1)[-1]}"

    def _last(self, table: str, table_schema: T.StructType):
        """The latest record of this epoch in ``table``, if any."""
        return (self._read_or_empty(table, table_schema).filter(F.col("epoch") == self.epoch)
                .orderBy(F.desc("done_at"), "folder").first())

    def _open_compacted(self) -> None:
        """Take the latest finished compaction of this epoch, if any, as the base."""
        last = self._last("_compactions", COMPACTIONS)
        if last is None:
            return
        self.compacted = last.folder
        self.base = {t: self.spark.read.schema(TABLE_SCHEMAS[t]).parquet(f"{last.folder}/{t}").select(*TABLE_SCHEMAS[t].names)
                     for t in ["blocks", "trxs", "balances"]}
        for table, column in layout.BUCKET_COLUMNS.items():
            self.base[table] = layout.open_bucketed(self.spark, self._bucketed_name(table, last.folder), f"{last.folder}/{table}",
                                                    TABLE_SCHEMAS[table], column, last.buckets)
