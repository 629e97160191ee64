"""Loads into the store: rules, late funding, replays, resumes, violations, backfill."""

import collections
import hashlib
import re

import duckdb
import pytest
from pyspark.sql import functions as F

import bruteforce as bf
from blockledger import jobs, schema as S
from blockledger.operators import ledger
from blockledger.operators.chain import block_headers
from blockledger.operators.validate import LoadRejected
from blockledger.plans.blocks import decoded_block_files, file_chain, first_places
from blockledger.plans.load import backfill, bulk_load, load_attempt, load_batches
from blockledger.plans.store import Store
from blockledger.session import new_work_dir
from blockledger.sources import tables

NULL = (bytes(32), 0xFFFFFFFF)


def h(label: str) -> bytes:
    return hashlib.sha256(label.encode()).digest()


def tx(label, inputs, outputs):
    return {"txid": h(label), "size": 100,
            "inputs": [{"prev_txid": p, "prev_index": i} for p, i in inputs],
            "outputs": [{"value": v, "addresses": a, "kind": "made-up"} for v, a in outputs]}


# A made-up micro-chain: labels stand for hashes and addresses.
MICRO = {
    0: [tx("T0", [NULL], [(5000, ["A"])])],
    1: [tx("T1", [NULL], [(5000, ["B"])]),
        tx("T2", [(h("T0"), 0)], [(3000, ["C"]), (0, []), (1900, ["A"])])],
    2: [tx("T3", [NULL], [(5100, ["B"])]),
        tx("T4", [(h("T2"), 0)], [(2900, ["D", "E"])]),
        tx("T5", [(h("T4"), 0), (h("X"), 0)], [(2800, ["F"])])],
}


def micro_nested(spark, heights):
    rows = [(height, h(f"blk{height}"), h(f"blk{height - 1}") if height else bytes(32), 500, MICRO[height])
            for height in heights]
    return spark.createDataFrame(rows, S.NESTED_BLOCK)


def empty_store(spark):
    return Store(spark, new_work_dir(spark, "test-store"))


def spent_rows(store):
    return collections.Counter((bytes(r.tx_hash), r["index"], r.address, int(r.value))
                               for r in store.table("spent").collect())


def balances(df):
    return {r.address: int(r.value) for r in df.collect()}


EXPECTED_SPENT = collections.Counter({(h("T0"), 0, "A", 5000): 1, (h("T2"), 0, "C", 3000): 1,
                                      (h("T4"), 0, "D", 2900): 1, (h("T4"), 0, "E", 2900): 1})


def test_micro_chain_default_rules(spark):
    store = empty_store(spark)
    load_attempt(store, micro_nested(spark, [0, 1, 2]), "micro")
    trxs = {bytes(r.hash): r.ins for r in store.table("trxs").collect()}
    assert [trxs[h(f"T{i}")] for i in range(6)] == [0, 0, 1, 0, 1, 2]
    assert store.table("outputs").count() == 8
    assert store.table("inputs").count() == 4
    assert spent_rows(store) == EXPECTED_SPENT
    assert balances(store.accounts()) == {"A": 1900, "C": 0, "D": 0, "E": 0}
    assert balances(store.accounts(include_unspent=True)) == {"A": 1900, "C": 0, "D": 0, "E": 0,
                                                              "B": 10100, "F": 2800}
    by_input = {(bytes(r.tx_hash), r["index"]): (r.address, int(r.value)) for r in
                ledger.spent_by_input(store.table("outputs"), store.table("inputs")).collect()}
    assert by_input == {(h("T2"), 0): ("A", 5000), (h("T4"), 0): ("C", 3000), (h("T5"), 0): ("D", 2900)}


def test_late_funding_in_any_arrival_order(spark):
    store = empty_store(spark)
    for height in [2, 0, 1]:
        load_attempt(store, micro_nested(spark, [height]), f"h{height}")
    assert spent_rows(store) == EXPECTED_SPENT
    assert balances(store.accounts()) == {"A": 1900, "C": 0, "D": 0, "E": 0}


def test_interrupted_attempt_is_invisible(spark):
    store = empty_store(spark)
    load_attempt(store, micro_nested(spark, [0]), "h0")

    def crash(stage):
        raise RuntimeError("made-up crash before blocks")

    with pytest.raises(RuntimeError):
        load_attempt(store, micro_nested(spark, [1, 2]), "h12", interrupt=crash)
    assert store.table("blocks").count() == 1
    assert store.table("trxs").count() == 1
    assert spent_rows(store) == collections.Counter()
    load_attempt(store, micro_nested(spark, [1, 2]), "h12-again")
    assert spent_rows(store) == EXPECTED_SPENT


@pytest.mark.parametrize("broadcast_bytes", [0, 1 << 20])
def test_tables_are_exact_after_each_batch_of_one_load(spark, broadcast_bytes):
    store = empty_store(spark)
    order = {2: 0, 0: 1, 1: 2}
    batch = F.element_at(F.create_map(*[F.lit(x) for pair in order.items() for x in pair]), F.col("height").cast("int"))
    seen = []

    def look(stage):
        seen.append((store.table("blocks").count(), spent_rows(store), balances(store.accounts())))

    loads = load_batches(store, micro_nested(spark, [0, 1, 2]).withColumn("batch", batch), [2, 0, 1], "micro", look, broadcast_bytes)
    within_top = collections.Counter({(h("T4"), 0, "D", 2900): 1, (h("T4"), 0, "E", 2900): 1})
    assert seen == [(0, {}, {}), (1, within_top, {"D": 0, "E": 0}), (2, within_top, {"D": 0, "E": 0})]
    assert spent_rows(store) == EXPECTED_SPENT
    assert balances(store.accounts()) == {"A": 1900, "C": 0, "D": 0, "E": 0}
    assert len(set(loads)) == 3


def test_headers_and_the_choice_of_responses_read_no_transactions(spark, small_dir):
    def columns_read(df):
        plan = df._jdf.queryExecution().executedPlan().toString()
        return [line.split("ReadSchema: ")[1] for line in plan.splitlines() if "ReadSchema: " in line]

    headers = columns_read(block_headers(decoded_block_files(tables.read_block_files(spark, small_dir))))
    responses = columns_read(first_places(tables.read_block_feed(spark, small_dir)))
    assert headers == ["struct<hash:binary,prev_hash:binary,n_tx:int>"]
    assert responses and all("tx" not in schema for schema in responses)


def test_violations_write_nothing(spark):
    store = empty_store(spark)
    bad = micro_nested(spark, [0]).withColumn(
        "txs", F.transform("txs", lambda t: t.withField("size", F.lit(0))))
    with pytest.raises(LoadRejected, match="txsize_not_positive"):
        load_attempt(store, bad, "bad")
    assert store._read("trxs").count() == 0


def _union_spent(spark, folder, store):
    outputs = [(int(r.value), r["index"], r.address, bytes(r.tx_hash)) for r in store.table("outputs").collect()]
    inputs = [(bytes(r.tx_hash), r["index"], bytes(r.in_hash), r.in_index) for r in store.table("inputs").collect()]
    return collections.Counter(bf.spent(outputs, inputs)), outputs, inputs


def _store_over(spark, folder):
    return Store(spark, new_work_dir(spark, "test-store"), base=tables.read_store_tables(spark, folder))


def test_bulk_load_then_spent_equals_full_join(spark, small_dir):
    store = _store_over(spark, small_dir)
    resume = store.table("blocks").agg(F.max("id")).first()[0] + 1
    bulk_load(store, file_chain(tables.read_block_files(spark, small_dir), store.table("blocks")))
    expected = {r.id for r in jobs.blocks_rows(spark, small_dir).collect() if r.id >= resume}
    appended = [r.id for r in store.appended("blocks").collect()]
    assert sorted(appended) == sorted(expected)
    want, outputs, _ = _union_spent(spark, small_dir, store)
    assert spent_rows(store) == collections.Counter((t, i, a, v) for t, i, a, v in want.elements())
    assert balances(store.accounts()) == bf.accounts(outputs, list(want.elements()))
    # The registered job loads the same heights into a store of its own.
    assert balances(jobs.accounts_after_load(spark, small_dir)) == bf.accounts(outputs, list(want.elements()))


def block_keys(df):
    return sorted((r.id, bytes(r.hash), bytes(r.coinbase), r.blksize) for r in df.collect())


def test_resume_after_stop_equals_single_load(spark, small_dir):
    store = _store_over(spark, small_dir)
    chain = file_chain(tables.read_block_files(spark, small_dir), store.table("blocks"))
    attempts = []

    def crash_in_second_batch(stage):
        attempts.append(stage)
        if len(attempts) == 2:
            raise RuntimeError("made-up crash inside a batch")

    with pytest.raises(RuntimeError):
        bulk_load(store, chain, batch_blocks=2, interrupt=crash_in_second_batch)
    bulk_load(store, chain, batch_blocks=4)
    assert bulk_load(store, chain) == []
    single = block_keys(jobs.bulk_load_block_files(spark, small_dir))
    assert block_keys(store.appended("blocks")) == single
    assert block_keys(jobs.resume_bulk_load(spark, small_dir)) == single
    want, _, _ = _union_spent(spark, small_dir, store)
    assert spent_rows(store) == want


def table_rows(store):
    return {t: collections.Counter(map(str, store.table(t).collect())) for t in S.STORE_SCHEMAS}


def test_compaction_keeps_all_rows_and_later_loads_build_on_it(spark):
    store = empty_store(spark)
    load_attempt(store, micro_nested(spark, [2]), "h2")

    def crash(stage):
        raise RuntimeError("made-up crash before blocks")

    with pytest.raises(RuntimeError):
        load_attempt(store, micro_nested(spark, [0]), "h0", interrupt=crash)
    reader, before = Store(spark, store.root), table_rows(store)
    store.compact()
    assert store.compacted and store.appended("trxs").count() == 0
    assert table_rows(store) == table_rows(reader) == table_rows(Store(spark, store.root)) == before
    load_attempt(store, micro_nested(spark, [0, 1]), "h01")
    assert spent_rows(store) == EXPECTED_SPENT
    before = table_rows(store)
    store.compact()
    store.compact()
    assert table_rows(store) == before
    assert balances(store.accounts()) == {"A": 1900, "C": 0, "D": 0, "E": 0}
    store.collect_statistics()
    _check_statistics(store)
    found = store.table("outputs").where(F.col("tx_hash") == F.lit(h("T4")))
    assert "SelectedBucketsCount: 1 out of 8" in found._jdf.queryExecution().toString()
    assert found.count() == 2
    store.wipe()
    assert store.table("trxs").count() == Store(spark, store.root).table("trxs").count() == 0


def test_first_load_counts_the_rows_of_every_block(spark, small_dir):
    got = {r.id: r for r in jobs.first_load(spark, small_dir).collect()}
    nested = {r.id: r for r in jobs.blocks_rows(spark, small_dir).collect()}
    assert got and all(bytes(r.hash) == bytes(nested[i].hash) for i, r in got.items() if i in nested)
    store = {t: spark.table(t).collect() for t in ("trxs", "outputs", "inputs", "spent")}
    for table, rows in store.items():
        assert sum(r[f"n_{table}"] for r in got.values()) == len(rows)
    assert collections.Counter(r.block_id for r in store["trxs"]) == {i: r.n_trxs for i, r in got.items()}


def test_new_spent_rows_complete_the_stored_ones(spark, small_dir):
    store = _store_over(spark, small_dir)
    old = spent_rows(store)
    chain = file_chain(tables.read_block_files(spark, small_dir), store.table("blocks"))
    bulk_load(store, chain, start=0)

    def counted(df):
        return collections.Counter((bytes(r.tx_hash), r["index"], r.address, int(r.value)) for r in df.collect())

    delta = counted(jobs.incremental_spent_delta(spark, small_dir))
    assert delta and old + delta == spent_rows(store)
    assert counted(jobs.late_funding_repair(spark, small_dir)) <= delta


def test_backfill_cycles(spark, small_dir):
    store = _store_over(spark, small_dir)
    chain = file_chain(tables.read_block_files(spark, small_dir), store.table("blocks"))
    result = backfill(store, chain, tables.read_block_feed(spark, small_dir))
    loaded = sorted((r.id, r.cycle, r.source) for r in result.loaded.collect())
    ids = [i for i, _, _ in loaded]
    assert [c for _, c, _ in loaded] == [1 + k // 10 for k in range(len(ids))]
    files = {r.height for r in chain.resolution.active.collect()}
    assert all((src == "files") == (i in files) for i, _, src in loaded)
    tip = spark.read.parquet(f"{small_dir}/block_feed.parquet").agg(F.max("height")).first()[0]
    stored = {r.id for r in spark.read.parquet(f"{small_dir}/blocks.parquet").collect()}
    missing = {x for x in range(tip + 1) if x not in stored}
    unavailable = {r.id for r in result.unavailable.collect()}
    assert set(ids) | unavailable == missing and not set(ids) & unavailable
    assert {r.id for r in store.appended("blocks").collect()} == set(ids)
    want, _, _ = _union_spent(spark, small_dir, store)
    assert spent_rows(store) == want


def _check_statistics(store):
    stats = {(r.table_name, r.column_name): r for r in store.statistics().collect()}
    rows = {t: store.table(t).collect() for t in ("blocks", "trxs", "outputs", "inputs", "spent")}
    for (table, column), s in stats.items():
        values = [r[column] for r in rows[table]]
        present = [v for v in values if v is not None]
        assert s.row_count == len(values)
        assert s.null_count == len(values) - len(present)
        distinct = len({bytes(v) if isinstance(v, (bytes, bytearray)) else v for v in present})
        assert abs(s.distinct_estimate - distinct) <= 0.05 * max(distinct, 1)
        if present and not isinstance(present[0], (bytes, bytearray, str, bool)):
            assert (s.min_value, s.max_value) == (str(min(present)), str(max(present)))


def test_statistics_after_load_merge_per_load_summaries(spark, small_dir):
    store = _store_over(spark, small_dir)
    bulk_load(store, file_chain(tables.read_block_files(spark, small_dir), store.table("blocks")), batch_blocks=3)
    _check_statistics(store)


def test_statistics_summarize_each_load_once_across_collections(spark, small_dir):
    store = _store_over(spark, small_dir)
    chain = file_chain(tables.read_block_files(spark, small_dir), store.table("blocks"))
    start = store.table("blocks").agg(F.max("id")).first()[0] + 1
    first = bulk_load(store, chain, end=start + 2, batch_blocks=1)
    _check_statistics(store)
    assert store.summarize_new_loads() == []
    rest = bulk_load(store, chain, batch_blocks=2)
    assert first and rest
    _check_statistics(store)
    summarized = {r.load_id for r in store.appended("column_stats").select("load_id").distinct().collect()}
    assert summarized == set(first) | set(rest)
    # The base tables were summarised once, at the first collection.
    assert spark.read.parquet(store.path("_base_stats_commits")).count() == 1


def test_only_the_last_compaction_has_catalog_entries(spark):
    store = empty_store(spark)
    before = {t.name for t in spark.catalog.listTables()}
    load_attempt(store, micro_nested(spark, [0, 1]), "micro")
    for _ in range(2):
        store.compact()
        assert len({t.name for t in spark.catalog.listTables()} - before) == 3
    assert store.table("outputs").count() == 4
    store.wipe()
    assert {t.name for t in spark.catalog.listTables()} <= before


def test_compacted_tables_are_read_in_part_by_height_and_address(spark):
    store, other = empty_store(spark), 395_000
    load_attempt(store, micro_nested(spark, [0, 1]), "low")
    load_attempt(store, micro_nested(spark, [2]).withColumn("height", F.lit(other).cast("bigint")), "high")

    def heights(start, end):
        return sorted(r.block_id for r in store.trxs_between(start, end).collect())

    def check():
        assert [heights(0, 1), heights(1, other), heights(1, other + 1), heights(2, 2)] == [[0], [1, 1], [1, 1, other, other, other], []]

    check()
    store.compact()
    check()
    scan = store.trxs_between(1, 2)._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"PartitionFilters: \[[^\]]*range_start#\d+L? <= 0", scan)
    load_attempt(store, micro_nested(spark, [0]).withColumn("height", F.lit(7).cast("bigint")), "later")
    assert heights(1, 8) == [1, 1, 7]
    for table, column in [("outputs", "address"), ("spent", "address"), ("inputs", "tx_hash")]:
        files = f"{store.compacted.removeprefix('file:')}/{table}/*.parquet"
        filters = duckdb.sql(f"SELECT path_in_schema, bloom_filter_offset IS NOT NULL FROM parquet_metadata('{files}')").fetchall()
        assert {name for name, has in filters if has} == {column}
