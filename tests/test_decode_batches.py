"""Decoders hand on few transactions at a time, however many a batch of raw rows holds. Blocks are made up for the tests."""

import datetime
import tracemalloc

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from blockledger import schema as S
from blockledger.functions.script import classify_script
from blockledger.plans.store import Store
from blockledger.session import ARROW_BATCH_BYTES, ARROW_BATCH_SETTING, few_rows, written
from blockledger.sources import decode


def test_long_scripts_leave_no_trace_in_memory():
    tracemalloc.start()
    try:
        for n in range(200):
            assert classify_script(b"\x6a" + n.to_bytes(4, "big") + bytes(100_000)) == ("nulldata", [])
        assert tracemalloc.get_traced_memory()[0] < 1_000_000
    finally:
        tracemalloc.stop()


def test_written_rows_reach_python_in_small_batches(spark):
    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"size": [batch.nbytes]})

    before = spark.conf.get(ARROW_BATCH_SETTING)
    texts = spark.range(0, 40, 1, 1).select(F.expr("repeat('x', 1 << 20)").alias("text"))
    found = [r["size"] for r in written(texts.mapInArrow(sizes, "size long"), "sizes").collect()]
    assert sum(found) >= 40 << 20 and max(found) <= ARROW_BATCH_BYTES + (2 << 20)
    assert spark.conf.get(ARROW_BATCH_SETTING) == before


def test_small_tables_of_a_store_need_no_python_worker(spark, tmp_path):
    def needs_python(df):
        return "PythonRDD" in df._jdf.queryExecution().toRdd().toDebugString()

    assert needs_python(spark.createDataFrame([], S.OUTPUTS))
    assert not needs_python(Store(spark, str(tmp_path / "store"))._read("outputs"))
    rows = few_rows(spark, [(1, "a"), (None, None)], "epoch INT, folder STRING")
    assert not needs_python(rows) and [tuple(r) for r in rows.collect()] == [(1, "a"), (None, None)]
