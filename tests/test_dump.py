"""Import of a database's text dump. All rows are made up for the tests."""

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import types as T

from blockledger import schema as S
from blockledger.plans.load import import_tables
from blockledger.plans.store import Store
from blockledger.session import new_work_dir
from blockledger.sources.dump import read_dumped_table

MIXED = T.StructType().add("id", "long").add("text", "string").add("bytes", "binary").add("flag", "boolean").add("amount", "decimal(16,0)")
LINES = {
    "blocks": ["0\t\\\\x01\t\\\\x0a\t100", "1\t\\\\x02\t\\\\x0b\t100"],
    "trxs": ["\\\\x0a\t0\t1\t1\tt\t\\N\t0", "\\\\x0b\t0\t1\t1\tt\t\\N\t1", "\\\\x0c\t1\t1\t1\tf\t\\N\t1"],
    "outputs": ["50\t0\tmade-up-a\t\\\\x0a", "50\t0\tmade-up-a\t\\\\x0a", "40\t0\tmade-up-b\t\\\\x0c"],
    "inputs": ["\\\\x0c\t0\t\\\\x0a\t0"],
    "spent": ["\\\\x0a\t0\tmade-up-a\t50"] * 6,
}


def dumped(spark, lines):
    path = new_work_dir(spark, "test-dump")
    spark.createDataFrame([(line,) for line in lines], "line STRING").write.text(path)
    return path


def test_values_are_read_back_from_their_text(spark):
    rows = read_dumped_table(spark, dumped(spark, [
        "-5\ta\\\\tb\\tc\\n\\\\\t\\\\x00ff\tt\t1234567890123456", "\\N\t\\N\t\\N\t\\N\t\\N", "7\t\t\\\\x\tf\t0", "8\tx\ry\\r\\\\N\t\\\\x0a\tf\t1"]), MIXED)
    assert sorted(map(tuple, rows.collect()), key=str) == sorted([
        (-5, "a\\tb\tc\n\\", b"\x00\xff", True, 1234567890123456), (None,) * 5, (7, "", b"", False, 0), (8, "x\ry\r\\N", b"\n", False, 1)], key=str)
    assert read_dumped_table(spark, dumped(spark, []), MIXED).collect() == []


@pytest.mark.parametrize("line", ["", "1\ta\t\\\\x00\tt", "1\ta\t\\\\x00\tt\t5\t6", "1.0\ta\t\\\\x00\tt\t5", "1\ta\\q\t\\\\x00\tt\t5", "1\ta\\\t\\\\x00\tt\t5",
                                  "1\ta\t\\\\x0\tt\t5", "1\ta\t00\tt\t5", "1\ta\t\\\\x00\ttrue\t5", "1\ta\t\\\\x00\tt\t12345678901234567"])
def test_malformed_lines_fail(spark, line):
    with pytest.raises(PySparkException, match="malformed"):
        read_dumped_table(spark, dumped(spark, [line]), MIXED).collect()


def read_all(spark, lines):
    return {name: read_dumped_table(spark, dumped(spark, lines[name]), table) for name, table in S.STORE_SCHEMAS.items()}


def test_import_keeps_repeated_rows_and_matches_spends_anew(spark):
    store = Store(spark, new_work_dir(spark, "test-store"))
    import_tables(store, read_all(spark, LINES))
    assert {name: store.table(name).count() for name in S.STORE_SCHEMAS} == {"blocks": 2, "trxs": 3, "outputs": 3, "inputs": 1, "spent": 2}
    assert {r.address: int(r.value) for r in store.accounts(include_unspent=True).collect()} == {"made-up-a": 0, "made-up-b": 40}
    with pytest.raises(ValueError):
        import_tables(store, read_all(spark, LINES))


@pytest.mark.parametrize("table", S.STORE_SCHEMAS)
def test_a_malformed_line_leaves_the_store_empty(spark, table):
    store = Store(spark, new_work_dir(spark, "test-store"))
    with pytest.raises(PySparkException, match="malformed"):
        import_tables(store, read_all(spark, LINES | {table: [*LINES[table], "no row"]}))
    assert all(store.table(name).isEmpty() for name in S.STORE_SCHEMAS)
