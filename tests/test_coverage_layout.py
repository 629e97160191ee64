"""Gap search, ranks, range layout, row checks, export text and plan shapes."""

import os
import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from blockledger import jobs, schema as S
from blockledger.operators import coverage, export, flatten, layout, ledger, lookup, validate


def _blocks(spark, ids):
    return spark.createDataFrame([(i, bytes([i % 256]) * 32, bytes(32), 100) for i in ids], S.BLOCKS)


def _ids(df, col="id"):
    return sorted(r[col] for r in df.collect())


@pytest.mark.parametrize("stored,tip,resume,missing,runs", [
    ([], 2, 0, [0, 1, 2], [(0, 2, 3)]),
    ([0, 1, 4, 7], 9, 8, [2, 3, 5, 6, 8, 9], [(2, 3, 2), (5, 6, 2), (8, 9, 2)]),
    ([0, 1, 2], 2, 3, [], []),
    ([3, 3, 5], 4, 6, [0, 1, 2, 4], [(0, 2, 3), (4, 4, 1)]),
    ([1, 2], None, 3, [], []),
])
def test_gaps(spark, stored, tip, resume, missing, runs):
    blocks = _blocks(spark, stored)
    assert coverage.resume_height(blocks).first()[0] == resume
    miss = coverage.missing_heights(blocks, tip)
    assert _ids(miss) == missing
    assert coverage.missing_count(miss).first()[0] == len(missing)
    assert sorted(tuple(r) for r in coverage.missing_runs(blocks, miss, tip).collect()) == runs


def test_first_ten_of_a_long_backlog(spark):
    miss = coverage.missing_heights(_blocks(spark, []), 24)
    assert coverage.missing_count(miss).first()[0] == 25
    assert [r.id for r in coverage.lowest(miss, 10).collect()] == list(range(10))


def test_ordinal_spans_buckets(spark):
    values = sorted(random.Random(7).sample(range(1_000_000), 3000))
    df = spark.createDataFrame([(v,) for v in values], "h BIGINT")
    got = sorted((r.h, r.ordinal) for r in coverage.with_ordinal(df, "h", bucket=1000).collect())
    assert got == [(v, i) for i, v in enumerate(values)]


def test_half_open_range(spark):
    blocks = _blocks(spark, [0, 1, 2, 5])
    assert _ids(coverage.blocks_in_range(blocks, 1, 5)) == [1, 2]


@pytest.mark.parametrize("height,start,end", [
    (0, 0, 200000), (199999, 0, 200000), (200000, 200000, 300000), (349999, 300000, 350000),
    (379999, 350000, 380000), (380000, 380000, 390000), (789999, 780000, 790000),
    (790000, 790000, None), (2_000_000, 790000, None), (None, None, None),
])
def test_range_edges(spark, height, start, end):
    row = spark.createDataFrame([(height,)], "h BIGINT").select(
        layout.range_start(F.col("h")).alias("s")).select("s", layout.range_end(F.col("s")).alias("e")).first()
    assert (row.s, row.e) == (start, end)


def test_violations_count_each_rule(spark):
    # Made-up rows, each breaking one rule.
    blocks = _blocks(spark, [1, 1, 2])
    trxs = spark.createDataFrame([(b"\x01", 1, 1, 0, False, None, 1), (b"\x02", 1, 1, 5, False, None, 1)], S.TRXS)
    outputs = spark.createDataFrame([(Decimal(5), 0, "a", b"\x01")], S.OUTPUTS)
    inputs = spark.createDataFrame([(b"\x01", 0, None, 0)], S.INPUTS)
    got = {(r.table_name, r.rule): r.violations for r in validate.violations(blocks, trxs, outputs, inputs).collect()}
    assert got == {("blocks", "duplicate_id"): 2, ("blocks", "null_column"): 0, ("trxs", "null_column"): 0,
                   ("trxs", "txsize_not_positive"): 1, ("txouts", "null_index"): 0, ("txins", "null_column"): 1}
    with pytest.raises(validate.LoadRejected):
        validate.require_valid(validate.violations(blocks, trxs, outputs, inputs))


def test_export_text_format(spark):
    trxs = spark.createDataFrame([(b"\x0a\xff", 0, 2, 1, True, None, 7)], S.TRXS)
    outputs = spark.createDataFrame([(Decimal(-5), 3, "addr|x", b"\x01")], S.OUTPUTS)
    assert export.delimited_lines("trxs", trxs).first().line == "\\\\x0AFF\t0\t2\t1\t7\ttrue"
    assert export.delimited_lines("outputs", outputs).first().line == "-5|3|addr|x|\\\\x01"


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_flattening_runs_without_python(spark):
    nested = spark.createDataFrame([], S.NESTED_BLOCK)
    for df in [flatten.trxs_rows(nested), flatten.outputs_rows(nested), flatten.inputs_rows(nested),
               flatten.blocks_rows(nested)]:
        plan = _plan(df)
        assert "Python" not in plan and "Arrow" not in plan


def test_address_lookup_is_pushed_to_the_scan(spark, small_dir):
    from blockledger.sources import tables
    df = lookup.find_address_rows(tables.read_outputs(spark, small_dir), "1A1zP1eP5QGefi2DMPTfTL5SLmv7DivfNa")
    assert "PushedFilters: [IsNotNull(address), EqualTo(address," in _plan(df)


def test_bucketed_spend_join_has_no_exchange(spark, small_dir, tmp_path):
    from blockledger.sources import tables
    outputs = layout.write_bucketed(tables.read_outputs(spark, small_dir), "t_outputs_b", str(tmp_path / "o"),
                                    "tx_hash", 4, ["tx_hash", "index"])
    inputs = layout.write_bucketed(tables.read_inputs(spark, small_dir), "t_inputs_b", str(tmp_path / "i"),
                                   "in_hash", 4, ["in_hash", "in_index"])
    joined = layout.bucketed_spent(outputs, inputs)
    # Tables this small would be broadcast; the layout is for tables that are not.
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = _plan(joined)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)
    assert "SortMergeJoin" in plan and "Exchange" not in plan
    plain = ledger.spent_outputs(tables.read_outputs(spark, small_dir), tables.read_inputs(spark, small_dir))
    assert sorted(map(tuple, joined.collect())) == sorted(map(tuple, plain.collect()))
    # One file per bucket, not one per writing task and bucket.
    files = [f for f in os.listdir(tmp_path / "o") if f.endswith(".parquet")]
    assert 0 < len(files) <= 4


def test_clustered_files_cover_disjoint_key_ranges(spark, small_dir):
    from blockledger import jobs
    from blockledger.sources import tables
    report = jobs.lookup_clustering(spark, small_dir).collect()
    by_table = {}
    for r in report:
        by_table.setdefault(r.table_name, []).append(r)
    assert set(by_table) == set(layout.CLUSTERING)
    for table, files in by_table.items():
        files.sort(key=lambda r: r.min_key)
        assert all(a.max_key <= b.min_key for a, b in zip(files, files[1:])), table
    assert sum(r.rows for r in by_table["outputs"]) == tables.read_outputs(spark, small_dir).count()
    assert sum(r.rows for r in by_table["trxs"]) == tables.read_trxs(spark, small_dir).count()


def test_layouts_take_empty_tables_and_size_their_buckets(spark, small_dir, tmp_path):
    for name in os.listdir(small_dir):
        if name != "trxs.parquet":
            os.symlink(os.path.join(small_dir, name), tmp_path / name)
    spark.read.parquet(f"{small_dir}/trxs.parquet").where("false").write.parquet(str(tmp_path / "trxs.parquet"))
    assert jobs.trxs_range_layout(spark, str(tmp_path)).count() == 0
    outputs = spark.read.parquet(f"{small_dir}/txouts.parquet").count()
    inputs = spark.read.parquet(f"{small_dir}/txins.parquet").count()
    per_bucket = max(outputs, inputs) // 12
    got = {r.table_name: (r.rows, r.buckets) for r in jobs.hash_bucket_layout(spark, small_dir, per_bucket).collect()}
    assert got["outputs"] == (outputs, 13) and got["inputs"] == (inputs, 13)
