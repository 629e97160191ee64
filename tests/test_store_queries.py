"""Store reports against their reference SQL, run by DuckDB over the same files."""

import collections
import decimal
import os

import duckdb
import pytest

import bruteforce as bf
from blockledger import jobs
from blockledger.operators import coverage, export, flows, layout, ledger, lookup, reports, validate
from blockledger.sources import tables

CASES = {
    "source_tip": (jobs.source_tip, coverage.SOURCE_TIP_SQL),
    "resume_height": (jobs.resume_height, coverage.RESUME_HEIGHT_SQL),
    "missing_heights": (jobs.missing_heights, coverage.MISSING_HEIGHTS_SQL),
    "missing_count": (jobs.missing_count, coverage.MISSING_COUNT_SQL),
    "missing_first_ten": (jobs.missing_first_ten, coverage.MISSING_FIRST_TEN_SQL),
    "missing_runs": (jobs.missing_runs, coverage.MISSING_RUNS_SQL),
    "blocks_in_range": (jobs.blocks_in_range, coverage.BLOCKS_IN_RANGE_SQL),
    "table_row_counts": (jobs.table_row_counts, reports.TABLE_ROW_COUNTS_SQL),
    "lookup_outputs_by_address": (jobs.lookup_outputs_by_address, lookup.LOOKUP_OUTPUTS_BY_ADDRESS_SQL),
    "lookup_spent_by_address": (jobs.lookup_spent_by_address, lookup.LOOKUP_SPENT_BY_ADDRESS_SQL),
    "lookup_trxs_by_hash": (jobs.lookup_trxs_by_hash, lookup.LOOKUP_TRXS_BY_HASH_SQL),
    "lookup_outputs_by_tx": (jobs.lookup_outputs_by_tx, lookup.LOOKUP_OUTPUTS_BY_TX_SQL),
    "lookup_inputs_by_funding_tx": (jobs.lookup_inputs_by_funding_tx, lookup.LOOKUP_INPUTS_BY_FUNDING_TX_SQL),
    "spent_outputs": (jobs.spent_outputs, ledger.SPENT_OUTPUTS_SQL),
    "spent_by_input": (jobs.spent_by_input, ledger.SPENT_BY_INPUT_SQL),
    "received_by_address": (jobs.received_by_address, ledger.RECEIVED_BY_ADDRESS_SQL),
    "debited_by_address": (jobs.debited_by_address, ledger.DEBITED_BY_ADDRESS_SQL),
    "unspent_outputs": (jobs.unspent_outputs, ledger.UNSPENT_OUTPUTS_SQL),
    "dangling_inputs": (jobs.dangling_inputs, ledger.DANGLING_INPUTS_SQL),
    "load_rule_by_height": (jobs.load_rule_by_height, reports.LOAD_RULE_BY_HEIGHT_SQL),
    "validate_rows": (jobs.validate_rows, validate.VALIDATE_ROWS_SQL),
    "repeated_txids": (jobs.repeated_txids, reports.REPEATED_TXIDS_SQL),
    "addressless_outputs": (jobs.addressless_outputs, reports.ADDRESSLESS_OUTPUTS_SQL),
    "multi_address_outputs": (jobs.multi_address_outputs, reports.MULTI_ADDRESS_OUTPUTS_SQL),
    "balance_history": (jobs.balance_history, flows.BALANCE_HISTORY_SQL),
    "coin_age_history": (jobs.coin_age_history, flows.COIN_AGE_HISTORY_SQL),
    "trxs_range_layout": (jobs.trxs_range_layout, layout.TRXS_RANGE_LAYOUT_SQL),
    "export_delimited_text": (jobs.export_delimited_text, export.EXPORT_DELIMITED_TEXT_SQL),
}


def norm(v):
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v).hex()
    if isinstance(v, decimal.Decimal):
        return int(v)
    return v


def duck(folder, sql):
    con = duckdb.connect()
    for t in ["blocks", "trxs", "txouts", "txins", "block_feed"]:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(folder, t + '.parquet')}')")
    return collections.Counter(tuple(norm(v) for v in r) for r in con.execute(sql).fetchall())


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, request, which, name):
    folder = request.getfixturevalue(which)
    job, sql = CASES[name]
    got = collections.Counter(tuple(norm(v) for v in r) for r in job(spark, folder).collect())
    assert got == duck(folder, sql)


def test_accounts_is_a_registered_view(spark, small_dir):
    jobs.accounts(spark, small_dir)
    assert spark.sql("SELECT count(*) FROM accounts").first()[0] > 0


def test_statistics_are_exact_counts_and_close_distincts(spark, odd_dir):
    stats = {(r.table_name, r.column_name): r for r in jobs.table_statistics(spark, odd_dir).collect()}
    con = duckdb.connect()
    for table, cols in [("trxs", ["hash", "ins", "block_id", "txdata"]), ("txouts", ["address", "value"])]:
        path = os.path.join(odd_dir, table + ".parquet")
        for c in cols:
            rows, nulls, ndv, lo, hi = con.execute(
                f'SELECT count(*), count(*) - count("{c}"), count(DISTINCT "{c}"), '
                f'CAST(min("{c}") AS VARCHAR), CAST(max("{c}") AS VARCHAR) FROM read_parquet(\'{path}\')'
            ).fetchall()[0]
            s = stats[(table, c)]
            assert (s.row_count, s.null_count) == (rows, nulls)
            assert abs(s.distinct_estimate - ndv) <= 0.05 * max(ndv, 1)
            if c in ("ins", "block_id", "value"):
                assert (s.min_value, s.max_value) == (lo, hi)
    assert stats[("trxs", "txdata")].min_value is None
    assert stats[("trxs", "txdata")].distinct_estimate == 0


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_balances_equal_sums_over_plain_rows(spark, request, folder):
    folder = request.getfixturevalue(folder)
    outputs = [(int(r.value), r["index"], r.address, bytes(r.tx_hash)) for r in tables.read_outputs(spark, folder).collect()]
    inputs = [(bytes(r.tx_hash), r["index"], bytes(r.in_hash), r.in_index) for r in tables.read_inputs(spark, folder).collect()]
    spent = bf.spent(outputs, inputs)
    received, debited = collections.Counter(), collections.Counter()
    for value, _, address, _ in outputs:
        received[address] += value
    for _, _, address, value in spent:
        debited[address] += value
    assert {r.address: int(r.value) for r in jobs.accounts(spark, folder).collect()} == bf.accounts(outputs, spent)
    assert {r.address: int(r.value) for r in jobs.accounts_all(spark, folder).collect()} == {a: v - debited[a] for a, v in received.items()}


def test_the_spent_table_is_replaced_and_seen_by_other_sessions(spark, small_dir):
    first = jobs.spent_outputs(spark, small_dir).count()
    before = sorted(t.name for t in spark.catalog.listTables())
    jobs.spent_outputs(spark, small_dir)
    assert sorted(t.name for t in spark.catalog.listTables()) == before and before.count("spent") == 1
    assert spark.newSession().table("spent").count() == first > 0


def test_a_spent_table_of_someone_else_is_left_alone(spark, small_dir):
    spark.sql("DROP TABLE IF EXISTS spent")
    spark.range(3).write.saveAsTable("spent")
    with pytest.raises(ValueError, match="managed"):
        jobs.spent_outputs(spark, small_dir)
    assert spark.table("spent").count() == 3
    spark.sql("DROP TABLE spent")
