"""Jobs over a folder of tables, one function per report or load.

Every job takes ``(spark, folder)``: the folder holds the stored tables
(``blocks``, ``trxs``, ``txouts``, ``txins``) and the raw sources
(``block_files``, ``block_feed``) as Parquet. Jobs return DataFrames; loads
write into a fresh working store under the session's shared checkpoint folder
and return the rows they appended.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blockledger.functions.hashes import header_hash
from blockledger.operators import chain, coverage, flatten, flows, ledger, lookup, proof, reports, unspent, validate
from blockledger.plans import blocks as source_blocks
from blockledger.sources import tables
from blockledger.sources.decode import decode_block_feed, decode_block_files, public_txs, record_headers


def _store(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    return tables.read_store_tables(spark, folder)


# ---------------------------------------------------------------- ledger

def spent_outputs(spark: SparkSession, folder: str) -> DataFrame:
    """Write the table ``spent`` anew in buckets of ``tx_hash``, in the place of an earlier one; its rows."""
    import uuid

    from blockledger.operators import layout
    from blockledger.session import new_work_dir

    t = _store(spark, folder)
    name = f"spent_{uuid.uuid4().hex}"
    layout.write_bucketed(ledger.spent_outputs(t["outputs"], t["inputs"]), name, new_work_dir(spark, "spent"), "tx_hash",
                          layout.bucket_count(t["inputs"].count()), ["tx_hash", "index"])
    return layout.replace_table(spark, name, "spent")


def received_by_address(spark: SparkSession, folder: str) -> DataFrame:
    return ledger.received_by_address(tables.read_outputs(spark, folder))


def debited_by_address(spark: SparkSession, folder: str) -> DataFrame:
    t = _store(spark, folder)
    return ledger.debited_by_address(ledger.spent_outputs(t["outputs"], t["inputs"]))


def accounts(spark: SparkSession, folder: str) -> DataFrame:
    """The balance view: registered as temp view ``accounts`` and returned."""
    t = _store(spark, folder)
    view = ledger.accounts(t["outputs"], ledger.spent_outputs(t["outputs"], t["inputs"]))
    view.createOrReplaceTempView("accounts")
    return spark.table("accounts")


def accounts_all(spark: SparkSession, folder: str) -> DataFrame:
    t = _store(spark, folder)
    return ledger.accounts(t["outputs"], ledger.spent_outputs(t["outputs"], t["inputs"]), include_unspent=True)


def spent_by_input(spark: SparkSession, folder: str) -> DataFrame:
    t = _store(spark, folder)
    return ledger.spent_by_input(t["outputs"], t["inputs"])


def unspent_outputs(spark: SparkSession, folder: str) -> DataFrame:
    t = _store(spark, folder)
    return ledger.unspent_outputs(t["outputs"], t["inputs"])


def dangling_inputs(spark: SparkSession, folder: str) -> DataFrame:
    t = _store(spark, folder)
    return ledger.dangling_inputs(t["outputs"], t["inputs"])


def address_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Addresses grouped by probable owner: those whose coins were spent together."""
    t = _store(spark, folder)
    return flows.address_clusters(t["outputs"], t["inputs"])


def balance_history(spark: SparkSession, folder: str) -> DataFrame:
    """Each address's balance after every height that touched it."""
    t = _store(spark, folder)
    return flows.balance_history(t["trxs"], t["outputs"], t["inputs"])


def owner_payments(spark: SparkSession, folder: str) -> DataFrame:
    """How much each probable owner paid to each other one, over all stored transactions."""
    t = _store(spark, folder)
    return flows.owner_payments(t["outputs"], t["inputs"], flows.address_clusters(t["outputs"], t["inputs"]))


def coin_age_history(spark: SparkSession, folder: str) -> DataFrame:
    """For every stored height, how much unspent money had lain still for how long."""
    t = _store(spark, folder)
    return flows.coin_age_history(t["blocks"], t["trxs"], t["outputs"], t["inputs"])


def trace_funds(spark: SparkSession, folder: str) -> DataFrame:
    """Where the coins of the most frequent address went, to any depth."""
    t = _store(spark, folder)
    return flows.trace_funds(t["outputs"], t["inputs"], lookup.most_frequent_address(t["outputs"]))


# ---------------------------------------------------------------- coverage

def source_tip(spark: SparkSession, folder: str) -> DataFrame:
    return coverage.source_tip(tables.read_block_feed(spark, folder))


def resume_height(spark: SparkSession, folder: str) -> DataFrame:
    return coverage.resume_height(tables.read_blocks(spark, folder))


def _missing(spark: SparkSession, folder: str):
    tip = coverage.tip_of(tables.read_block_feed(spark, folder))
    blocks = tables.read_blocks(spark, folder)
    return blocks, coverage.missing_heights(blocks, tip), tip


def missing_heights(spark: SparkSession, folder: str) -> DataFrame:
    return _missing(spark, folder)[1]


def missing_count(spark: SparkSession, folder: str) -> DataFrame:
    return coverage.missing_count(_missing(spark, folder)[1])


def missing_first_ten(spark: SparkSession, folder: str) -> DataFrame:
    return coverage.lowest(_missing(spark, folder)[1], 10)


def missing_runs(spark: SparkSession, folder: str) -> DataFrame:
    blocks, missing, tip = _missing(spark, folder)
    return coverage.missing_runs(blocks, missing, tip)


def blocks_in_range(spark: SparkSession, folder: str) -> DataFrame:
    """Blocks in ``[min(id) + 5, min(id) + 17)``: the half-open range rule."""
    blocks = tables.read_blocks(spark, folder)
    low = blocks.agg(F.min("id")).first()[0]
    start = None if low is None else low + 5
    return coverage.blocks_in_range(blocks, start, None if start is None else start + 12)


# ---------------------------------------------------------------- reports

def table_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    t = _store(spark, folder)
    return reports.table_row_counts({"blocks": t["blocks"], "trxs": t["trxs"],
                                     "txouts": t["outputs"], "txins": t["inputs"]})


def load_rule_by_height(spark: SparkSession, folder: str) -> DataFrame:
    return reports.load_rule_by_height(tables.read_blocks(spark, folder), tables.read_trxs(spark, folder))


def repeated_txids(spark: SparkSession, folder: str) -> DataFrame:
    return reports.repeated_txids(tables.read_trxs(spark, folder))


def addressless_outputs(spark: SparkSession, folder: str) -> DataFrame:
    return reports.addressless_outputs(tables.read_trxs(spark, folder), tables.read_outputs(spark, folder))


def multi_address_outputs(spark: SparkSession, folder: str) -> DataFrame:
    return reports.multi_address_outputs(tables.read_outputs(spark, folder))


def validate_rows(spark: SparkSession, folder: str) -> DataFrame:
    t = _store(spark, folder)
    return validate.violations(t["blocks"], t["trxs"], t["outputs"], t["inputs"])


# ---------------------------------------------------------------- lookups

def lookup_outputs_by_address(spark: SparkSession, folder: str) -> DataFrame:
    outputs = tables.read_outputs(spark, folder)
    return lookup.rows_for_address(outputs, lookup.most_frequent_address(outputs)).select(
        "value", "index", "address", "tx_hash")


def lookup_spent_by_address(spark: SparkSession, folder: str) -> DataFrame:
    t = _store(spark, folder)
    spent = ledger.spent_outputs(t["outputs"], t["inputs"])
    return lookup.rows_for_address(spent, lookup.most_frequent_address(t["outputs"])).select(
        "tx_hash", "index", "address", "value")


def lookup_outputs_by_tx(spark: SparkSession, folder: str) -> DataFrame:
    t = _store(spark, folder)
    return lookup.outputs_of_transactions(t["outputs"], lookup.top_block_txids(t["blocks"], t["trxs"]))


def lookup_inputs_by_funding_tx(spark: SparkSession, folder: str) -> DataFrame:
    t = _store(spark, folder)
    return lookup.inputs_spending_transactions(t["inputs"], lookup.top_block_txids(t["blocks"], t["trxs"]))


def lookup_trxs_by_hash(spark: SparkSession, folder: str) -> DataFrame:
    t = _store(spark, folder)
    return lookup.transactions_by_txid(t["trxs"], lookup.coinbase_txids(t["blocks"]))


# ---------------------------------------------------------------- raw sources

def decode_block_files_job(spark: SparkSession, folder: str) -> DataFrame:
    decoded = decode_block_files(tables.read_block_files(spark, folder))
    return decoded.select("path", "offset", "hash", "prev_hash", "size", public_txs("txs").alias("txs"))


def decode_block_feed_job(spark: SparkSession, folder: str) -> DataFrame:
    decoded = decode_block_feed(tables.read_block_feed(spark, folder))
    return decoded.select("height", "hash", "prev_hash", "size", "received_at", public_txs("txs").alias("txs"))


def feed_txid_check(spark: SparkSession, folder: str) -> DataFrame:
    """Given txid against the double SHA-256 of the witness-free serialization."""
    decoded = decode_block_feed(tables.read_block_feed(spark, folder))
    rows = decoded.select("height", "given_hash", F.posexplode("txs").alias("pos", "tx"))
    return rows.select(
        "height", F.col("given_hash").alias("hash"), F.col("pos").cast("int").alias("pos"),
        F.lower(F.hex("tx.txid")).alias("txid"), F.lower(F.hex("tx.computed_txid")).alias("computed"),
    ).withColumn("ok", F.col("txid") == F.col("computed"))


def script_addresses(spark: SparkSession, folder: str) -> DataFrame:
    """Addresses of every distinct output found in the files, stale blocks included."""
    decoded = decode_block_files(tables.read_block_files(spark, folder))
    return (flatten.nested_outputs(decoded.withColumn("height", F.lit(None).cast("bigint")))
            .groupBy("txid", "index").agg(F.first("value").alias("value"), F.first("kind").alias("kind"),
                                          F.first("addresses").alias("addresses")))


def _file_chain(spark: SparkSession, folder: str):
    return source_blocks.file_chain(tables.read_block_files(spark, folder), tables.read_blocks(spark, folder))


def assign_heights(spark: SparkSession, folder: str) -> DataFrame:
    return _file_chain(spark, folder).resolution.active


def stale_blocks(spark: SparkSession, folder: str) -> DataFrame:
    return _file_chain(spark, folder).resolution.stale(tables.read_blocks(spark, folder))


def verify_blocks(spark: SparkSession, folder: str) -> DataFrame:
    """Check every block in the node files against its own header, before anything is loaded."""
    return proof.verified_blocks(record_headers(tables.read_block_files(spark, folder), with_txids=True))


def most_work_chain(spark: SparkSession, folder: str) -> DataFrame:
    """The node files' blocks with the work in them, and the chain that holds the most."""
    header = F.col("header")
    headers = record_headers(tables.read_block_files(spark, folder)).select(
        header_hash(header).alias("hash"), proof.prev_hash(header).alias("prev_hash"), proof.work(header).alias("work"))
    return chain.most_work_chain(headers, tables.read_blocks(spark, folder))


def transaction_scan(spark: SparkSession, folder: str) -> DataFrame:
    return flatten.transaction_scan(_file_chain(spark, folder).nested)


def blocks_rows(spark: SparkSession, folder: str) -> DataFrame:
    return flatten.blocks_rows(_file_chain(spark, folder).nested)


def trxs_rows(spark: SparkSession, folder: str) -> DataFrame:
    return flatten.trxs_rows(_file_chain(spark, folder).nested)


def outputs_rows(spark: SparkSession, folder: str) -> DataFrame:
    return flatten.outputs_rows(_file_chain(spark, folder).nested)


def inputs_rows(spark: SparkSession, folder: str) -> DataFrame:
    return flatten.inputs_rows(_file_chain(spark, folder).nested)


def block_fees(spark: SparkSession, folder: str) -> DataFrame:
    """Reward and fees of every active-chain block in the node files."""
    chain = _file_chain(spark, folder)
    return flows.block_fees(chain.nested, chain.decoded, tables.read_outputs(spark, folder))


def coin_flows(spark: SparkSession, folder: str) -> DataFrame:
    """Which spent coin paid which output, for the active-chain transactions in the node files."""
    found = _file_chain(spark, folder)
    return flows.coin_flows(found.nested, found.decoded, tables.read_outputs(spark, folder))


def _feed_chosen_nested(spark: SparkSession, folder: str) -> DataFrame:
    return source_blocks.feed_nested(source_blocks.earliest_responses(tables.read_block_feed(spark, folder)))


def trxs_raw_coinbase(spark: SparkSession, folder: str) -> DataFrame:
    return flatten.trxs_rows(_feed_chosen_nested(spark, folder), keep_coinbase_input=True)


def inputs_raw_coinbase(spark: SparkSession, folder: str) -> DataFrame:
    return flatten.inputs_rows(_feed_chosen_nested(spark, folder), keep_coinbase_input=True)


# ---------------------------------------------------------------- loads

def _new_store(spark: SparkSession, folder: str):
    from blockledger.plans.store import Store
    from blockledger.session import new_work_dir

    return Store(spark, new_work_dir(spark, "store"), base=tables.read_store_tables(spark, folder))


def incremental_spent_delta(spark: SparkSession, folder: str) -> DataFrame:
    """Load the file blocks at heights not stored; the spent rows that this appends, late funding included."""
    from blockledger.plans.load import load_attempt

    store = _new_store(spark, folder)
    stored = store.table("blocks")
    chain = source_blocks.file_chain(tables.read_block_files(spark, folder), stored)
    fresh = chain.resolution.active.join(stored.select(F.col("id").alias("height")), "height", "left_anti")
    load_id = load_attempt(store, source_blocks.on_chain(chain.decoded, fresh), "new-heights")
    return store.read_attempt("spent", load_id).drop("load_id")


def late_funding_repair(spark: SparkSession, folder: str) -> DataFrame:
    """Load the store's holes from the files; the spent rows that inputs stored before gain by it."""
    from blockledger.plans.load import load_attempt

    store = _new_store(spark, folder)
    stored = store.table("blocks")
    top = stored.agg(F.max("id")).first()[0]
    holes = coverage.missing_heights(stored, None if top is None else top - 1)
    chain = source_blocks.file_chain(tables.read_block_files(spark, folder), stored)
    at_holes = chain.resolution.active.join(holes.withColumnRenamed("id", "height"), "height", "left_semi")
    load_id = load_attempt(store, source_blocks.on_chain(chain.decoded, at_holes), "holes")
    return ledger.spent_outputs(store.read_attempt("outputs", load_id), tables.read_inputs(spark, folder))


def bulk_load_block_files(spark: SparkSession, folder: str) -> DataFrame:
    """Bulk-load the block files after the highest stored height; the appended blocks rows."""
    from blockledger.plans.load import bulk_load

    store = _new_store(spark, folder)
    chain = source_blocks.file_chain(tables.read_block_files(spark, folder), store.table("blocks"))
    bulk_load(store, chain)
    return store.appended("blocks").select("id", "hash", "coinbase", "blksize")


def value_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Bulk-load the block files, then tell the spread of values in every numeric column from the kept summaries."""
    from blockledger.plans.load import bulk_load

    store = _new_store(spark, folder)
    bulk_load(store, source_blocks.file_chain(tables.read_block_files(spark, folder), store.table("blocks")))
    return store.value_quantiles()


def accounts_after_load(spark: SparkSession, folder: str) -> DataFrame:
    """Balances after a bulk load, from the per-load balance deltas the store keeps.

    Each load appended the received and debited sums of its own rows, so this
    equals ``accounts`` over the enlarged tables. The sums of tables from an
    earlier loader are worked out on reading, until the store is compacted.
    """
    from blockledger.plans.load import bulk_load

    store = _new_store(spark, folder)
    chain = source_blocks.file_chain(tables.read_block_files(spark, folder), store.table("blocks"))
    bulk_load(store, chain, collect_statistics=False)
    return store.accounts()


def load_node_folder(spark: SparkSession, folder: str, node_folder: str) -> DataFrame:
    """Load a node's own block files, masked or not, at all heights not stored; the appended blocks and their records' places."""
    from blockledger.plans.load import load_attempt
    from blockledger.sources.node_files import read_node_files

    store = _new_store(spark, folder)
    stored = store.table("blocks")
    found = source_blocks.file_chain(read_node_files(spark, node_folder), stored)
    fresh = found.resolution.active.join(stored.select(F.col("id").alias("height")), "height", "left_anti")
    load_attempt(store, source_blocks.on_chain(found.decoded, fresh), "node-folder")
    places = found.decoded.groupBy("hash").agg(F.min(F.struct("path", "offset")).alias("place"))
    return store.appended("blocks").join(places, "hash").select("id", "hash", "coinbase", "blksize", "place.*")


def resume_bulk_load(spark: SparkSession, folder: str) -> DataFrame:
    """A bulk load of the lower half of the heights, then one that goes on to the end; the appended blocks rows."""
    from blockledger.plans.load import bulk_load

    store = _new_store(spark, folder)
    chain = source_blocks.file_chain(tables.read_block_files(spark, folder), store.table("blocks"))
    start = coverage.resume_height(store.table("blocks")).first()[0]
    top = chain.resolution.active.agg(F.max("height")).first()[0]
    bulk_load(store, chain, end=start if top is None else (start + max(start, top + 1)) // 2, collect_statistics=False)
    bulk_load(store, chain)
    return store.appended("blocks").select("id", "hash", "coinbase", "blksize")


def first_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load the block files into an empty store; each block with the rows that it added."""
    from blockledger.plans.load import bulk_load
    from blockledger.plans.store import Store
    from blockledger.session import new_work_dir

    store = Store(spark, new_work_dir(spark, "store"))
    store.create_tables()
    chain = source_blocks.first_chain(tables.read_block_files(spark, folder), tables.read_block_feed(spark, folder))
    bulk_load(store, chain)
    return reports.rows_per_block(store.table("blocks"), chain.nested, store.table("outputs"))


def import_database_dump(spark: SparkSession, dump_folder: str) -> DataFrame:
    """Fill an empty store from a database's text dump, one folder per table; each block with its rows in the store.

    Nothing is imported if a line is malformed. SQL users then find the tables and the ``accounts`` view.
    """
    from blockledger import schema as S
    from blockledger.plans.load import import_tables
    from blockledger.plans.store import Store
    from blockledger.session import new_work_dir
    from blockledger.sources.dump import read_dumped_table

    store = Store(spark, new_work_dir(spark, "store"))
    import_tables(store, {name: read_dumped_table(spark, f"{dump_folder}/{name}", s) for name, s in S.STORE_SCHEMAS.items()})
    store.register_views()
    return reports.stored_rows_per_block(
        *[store.table(name) for name in ["blocks", "trxs"]], **{name: store.table(name) for name in ["outputs", "inputs", "spent"]})


def compact_store(spark: SparkSession, folder: str) -> DataFrame:
    """Bulk-load the block files, then rewrite the live tables in the store's layout; rows per table."""
    from blockledger.operators import layout
    from blockledger.plans.load import bulk_load

    store = _new_store(spark, folder)
    bulk_load(store, source_blocks.file_chain(tables.read_block_files(spark, folder), store.table("blocks")))
    store.compact()
    names = ["blocks", "trxs", "outputs", "inputs", "spent"]
    return reports.rows_per_table({n: store.table(n) for n in names}, {"trxs": "block_id", **layout.BUCKET_COLUMNS})


def backfill_missing_heights(spark: SparkSession, folder: str) -> DataFrame:
    """Fill missing heights below the tip, ten per cycle; the heights loaded."""
    from blockledger.plans.load import backfill

    store = _new_store(spark, folder)
    chain = source_blocks.file_chain(tables.read_block_files(spark, folder), store.table("blocks"))
    return backfill(store, chain, tables.read_block_feed(spark, folder)).loaded


def _follow(spark: SparkSession, folder: str):
    from blockledger.session import new_work_dir
    from blockledger.streaming.follow import feed_stream, follow

    store = _new_store(spark, folder)
    # The pattern matches the table whether it is one file or a folder of part files.
    stream = feed_stream(spark, f"{folder}/block_feed.parque[t]")
    follow(store, stream, new_work_dir(spark, "follow-checkpoint"))
    return store


def follow_block_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the landed responses into the store; the blocks rows appended."""
    return _follow(spark, folder).appended("blocks").select("id", "hash", "coinbase", "blksize")


def repair_reorgs(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the landed responses into the store, then replace the blocks that the chain abandoned; the heights replaced."""
    from blockledger.plans.reorgs import repair_reorgs as repair

    return repair(_follow(spark, folder), tables.read_block_feed(spark, folder))


def spent_after_follow(spark: SparkSession, folder: str) -> DataFrame:
    """The spent table once the feed has streamed in: stored rows plus every
    micro-batch's incremental spent rows, equal to the full join over the
    enlarged tables."""
    return _follow(spark, folder).table("spent")


def follow_unspent(spark: SparkSession, folder: str) -> DataFrame:
    """Unspent outputs and inputs waiting for their output, kept current while the feed streams in."""
    return unspent.open_report(_follow(spark, folder).open_rows())


def follow_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Balances kept current per micro-batch while the feed streams in."""
    return _follow(spark, folder).accounts()


# ---------------------------------------------------------------- layout and export

def trxs_range_layout(spark: SparkSession, folder: str) -> DataFrame:
    """Write trxs partitioned by height range; report rows per written range."""
    from blockledger.operators import layout
    from blockledger.session import new_work_dir

    path = new_work_dir(spark, "trxs-by-range")
    trxs = tables.read_trxs(spark, folder)
    layout.write_trxs_by_range(trxs, path)
    # A fixed schema, since an empty table leaves no file to infer one from.
    return layout.range_report(spark.read.schema(trxs.schema.add("range_start", "long")).parquet(path))


def hash_bucket_layout(spark: SparkSession, folder: str, rows_per_bucket: int | None = None) -> DataFrame:
    """Bucket outputs and spent on tx_hash and inputs on in_hash; report each table.

    The number of buckets, 8 or more, follows the larger table's rows.

    ``spent`` is rebuilt from the bucketed outputs and inputs with no shuffle
    and written bucketed too.
    """
    import uuid

    from blockledger.operators import layout
    from blockledger.session import new_work_dir

    t = _store(spark, folder)
    buckets = layout.bucket_count(max(t["outputs"].count(), t["inputs"].count()), rows_per_bucket or layout.ROWS_PER_BUCKET)
    root = new_work_dir(spark, "bucketed")
    tag = uuid.uuid4().hex[:12]
    outputs = layout.write_bucketed(t["outputs"], f"outputs_{tag}", f"{root}/outputs", "tx_hash", buckets,
                                    ["tx_hash", "index"])
    inputs = layout.write_bucketed(t["inputs"], f"inputs_{tag}", f"{root}/inputs", "in_hash", buckets,
                                   ["in_hash", "in_index"])
    spent = layout.write_bucketed(layout.bucketed_spent(outputs, inputs), f"spent_{tag}", f"{root}/spent",
                                  "tx_hash", buckets, ["tx_hash", "index"])
    parts = [df.agg(F.count(F.lit(1)).alias("rows")).select(
        F.lit(name).alias("table_name"), F.lit(col).alias("bucket_column"),
        F.lit(buckets).alias("buckets"), "rows")
        for name, df, col in [("outputs", outputs, "tx_hash"), ("inputs", inputs, "in_hash"),
                              ("spent", spent, "tx_hash")]]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def lookup_clustering(spark: SparkSession, folder: str) -> DataFrame:
    """Rewrite each table sorted on its main lookup column, with bloom filters.

    Reports, per written file, its rows and the range of the sort column, the
    ranges a lookup uses to skip files and row groups.
    """
    from blockledger.operators import layout
    from blockledger.session import new_work_dir

    t = _store(spark, folder)
    sources = {"outputs": t["outputs"], "inputs": t["inputs"], "trxs": t["trxs"],
               "spent": ledger.spent_outputs(t["outputs"], t["inputs"])}
    root = new_work_dir(spark, "clustered")
    reports_ = []
    for table, (sort_column, blooms) in layout.CLUSTERING.items():
        path = f"{root}/{table}"
        layout.write_clustered(sources[table], path, sort_column, blooms)
        written = spark.read.parquet(path)
        key = F.col(sort_column)
        if isinstance(written.schema[sort_column].dataType, type(t["trxs"].schema["hash"].dataType)):
            key = F.lower(F.hex(key))
        reports_.append(written.groupBy(F.input_file_name().alias("file")).agg(
            F.count(F.lit(1)).alias("rows"), F.min(key).alias("min_key"), F.max(key).alias("max_key"))
            .select(F.lit(table).alias("table_name"), F.lit(sort_column).alias("sort_column"),
                    F.lit(",".join(blooms)).alias("bloom_columns"), "file", "rows", "min_key", "max_key"))
    out = reports_[0]
    for r in reports_[1:]:
        out = out.unionByName(r)
    return out


def table_statistics(spark: SparkSession, folder: str) -> DataFrame:
    """Per-column statistics of the stored tables, stored beside them."""
    from blockledger.operators import layout
    from blockledger.session import new_work_dir

    t = _store(spark, folder)
    stats = layout.table_statistics({"blocks": t["blocks"], "trxs": t["trxs"],
                                     "txouts": t["outputs"], "txins": t["inputs"]})
    path = new_work_dir(spark, "statistics")
    stats.coalesce(1).write.parquet(path)
    return spark.read.parquet(path)


def export_delimited_text(spark: SparkSession, folder: str) -> DataFrame:
    """Write one delimited text folder per stored table; the lines written."""
    from blockledger.operators import export
    from blockledger.session import new_work_dir

    t = _store(spark, folder)
    written = export.write_delimited({"blocks": t["blocks"], "trxs": t["trxs"],
                                      "outputs": t["outputs"], "inputs": t["inputs"]},
                                     new_work_dir(spark, "export"))
    return export.read_delimited(spark, written)


def wipe_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Register a store over the tables, then drop its view and tables.

    Reports each table's visible rows before and after, and whether its
    registered view was dropped.
    """
    store = _new_store(spark, folder)
    store.register_views()
    names = ["blocks", "trxs", "outputs", "inputs", "spent"]
    before = {n: store.table(n).agg(F.count(F.lit(1)).alias("rows_before")) for n in names}
    counts_before = {n: df.first()[0] for n, df in before.items()}
    dropped = set(store.wipe())
    rows = []
    for n in names:
        rows.append((n, counts_before[n], store.table(n).count(), n in dropped))
    rows.append(("accounts", None, None, "accounts" in dropped))
    return spark.createDataFrame(rows, "table_name STRING, rows_before BIGINT, rows_after BIGINT, dropped BOOLEAN")


def unavailable_heights(spark: SparkSession, folder: str) -> DataFrame:
    """Missing heights below the source tip that neither the files nor the feed hold."""
    from blockledger.plans.load import unavailable_heights as gaps

    blocks = tables.read_blocks(spark, folder)
    chain = source_blocks.file_chain(tables.read_block_files(spark, folder), blocks)
    return gaps(blocks, chain, tables.read_block_feed(spark, folder))
