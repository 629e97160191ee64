"""Quantiles from summaries kept per load, against the sorted values."""

import bisect

from blockledger import jobs, schema as S
from blockledger.plans.blocks import file_chain
from blockledger.plans.load import bulk_load
from blockledger.plans.store import Store
from blockledger.session import new_work_dir
from blockledger.sources import tables


def test_quantiles_after_several_loads_are_within_one_percent(spark, small_dir):
    store = jobs._new_store(spark, small_dir)
    chain = file_chain(tables.read_block_files(spark, small_dir), store.table("blocks"))
    bulk_load(store, chain, batch_blocks=2)
    assert store.committed_loads().count() > 1
    found = {}
    for r in store.value_quantiles().collect():
        found.setdefault((r.table_name, r.column_name), {})[r.percent] = r.value
    assert len(found) == 13
    for (table, column), values in found.items():
        exact = sorted(r[0] for r in store.table(table).select(column).collect() if r[0] is not None)
        assert sorted(values) == list(range(101))
        if not exact:
            assert set(values.values()) == {None}
            continue
        assert (values[0], values[100]) == (exact[0], exact[-1])
        assert [values[p] for p in range(101)] == sorted(values.values())
        for percent, value in values.items():
            below, up_to = bisect.bisect_left(exact, value), bisect.bisect_right(exact, value)
            assert below < up_to and 100 * up_to >= (percent - 1) * len(exact) and 100 * below <= (percent + 1) * len(exact)


def test_an_empty_store_has_no_values(spark):
    rows = Store(spark, new_work_dir(spark, "empty-store")).value_quantiles().collect()
    assert {r.value for r in rows} == {None} and {r.table_name for r in rows} == set(S.STORE_SCHEMAS)
