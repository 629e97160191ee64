"""What a store keeps open between loads, against full joins. The transactions are made up for the tests."""

import collections
import random

import bruteforce as bf
from blockledger import jobs, schema as S
from blockledger.operators.unspent import open_report
from blockledger.plans.load import load_batches
from blockledger.plans.store import Store
from blockledger.session import new_work_dir
from test_loads import NULL, h, micro_nested, spent_rows, tx


def rows_of(store):
    outputs = [(int(r.value), r["index"], r.address, bytes(r.tx_hash)) for r in store.table("outputs").collect()]
    inputs = [(bytes(r.tx_hash), r["index"], bytes(r.in_hash), r.in_index) for r in store.table("inputs").collect()]
    return outputs, inputs


def expected_open(outputs, inputs):
    spends, made = {(i[2], i[3]) for i in inputs}, {(o[3], o[1]) for o in outputs}
    return collections.Counter([("unspent", o[3], o[1], o[2], o[0]) for o in outputs if (o[3], o[1]) not in spends]
                               + [("waiting", i[2], i[3], None, None) for i in inputs if (i[2], i[3]) not in made and i[2:] != (bytes(32), -1)])


def open_counts(report):
    return collections.Counter({(r.state, bytes(r.tx_hash), r["index"], r.address, r.value and int(r.value)): r.n_rows for r in report.collect()})


def odd_chain(spark, seed):
    """Blocks with late funding, double spends, and transactions that are stored twice."""
    pick = random.Random(seed)
    txs = [tx(f"c{n}", [NULL], [(50, ["M"])]) for n in range(6)]
    for n in range(30):
        before = pick.choices(txs, k=pick.randrange(1, 3))
        txs.append(tx(f"t{n}", [(t["txid"], pick.randrange(3)) for t in before],
                      [(n + k, [["A"], ["B", "C"], []][pick.randrange(3)]) for k in range(pick.randrange(1, 4))]))
    rest = txs[6:]
    pick.shuffle(rest)
    blocks = [[txs[n], *rest[5 * n:5 * n + 5]] for n in range(6)]
    blocks[5] = [txs[0], *blocks[5], rest[2], rest[11]]
    return spark.createDataFrame([(n, h(f"odd{n}"), h(f"odd{n - 1}"), 500, block) for n, block in enumerate(blocks)], S.NESTED_BLOCK)


def test_loads_stay_exact_with_odd_transactions(spark):
    nested = odd_chain(spark, 1)
    store = Store(spark, new_work_dir(spark, "open-store"))
    load_batches(store, nested.where("height = 1").selectExpr("*", "0 AS batch"), [0], "first")
    store.track_open()
    for heights in ([4], [0, 3], [5], [2]):
        batches = {n: k for k, n in enumerate(heights)}
        part = nested.where(nested.height.isin(heights)).selectExpr("*", f"CASE WHEN height = {heights[0]} THEN 0 ELSE 1 END AS batch")
        load_batches(store, part, sorted(batches.values()), f"h{heights[0]}")
        outputs, inputs = rows_of(store)
        assert spent_rows(store) == collections.Counter(bf.spent(outputs, inputs))
        assert open_counts(open_report(store.open_rows())) == expected_open(outputs, inputs)
    # Another session on the same folder, a new snapshot and a compaction see the same.
    Store(spark, store.root).track_open()
    again = Store(spark, store.root)
    assert again.snapshot != store.snapshot
    again.compact()
    assert open_counts(open_report(again.open_rows())) == expected_open(outputs, inputs)


def test_a_load_whose_inputs_are_open_reads_no_stored_outputs_or_inputs(spark, monkeypatch):
    store = Store(spark, new_work_dir(spark, "open-store"))
    load_batches(store, micro_nested(spark, [0, 2]).selectExpr("*", "0 AS batch"), [0], "first")
    store.track_open()
    read, table = [], Store.table
    monkeypatch.setattr(Store, "table", lambda self, name: read.append(name) or table(self, name))
    load_batches(store, micro_nested(spark, [1]).selectExpr("*", "0 AS batch"), [0], "next")
    assert not {"outputs", "inputs"} & set(read)
    monkeypatch.undo()
    assert spent_rows(store) == collections.Counter(bf.spent(*rows_of(store)))


def test_followed_feed_keeps_both_states(spark, small_dir):
    store = jobs._follow(spark, small_dir)
    assert open_counts(open_report(store.open_rows())) == expected_open(*rows_of(store))
