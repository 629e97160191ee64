"""Following the landed node responses as a stream: batches, restarts, replays."""

import collections
import os
import tempfile
import time

import pyarrow.compute as pc
import pyarrow.parquet as pq

import bruteforce as bf
from blockledger import jobs
from blockledger.plans.store import Store
from blockledger.session import new_work_dir
from blockledger.sources import tables
from blockledger.streaming.follow import feed_stream, follow


def _split_feed(folder, parts):
    """Write the landed responses, in arrival order, as ``parts`` files of a new folder."""
    table = pq.read_table(os.path.join(folder, "block_feed.parquet"))
    # Arrival order breaks equal times by the lower-case hash, as the earliest-response rule does.
    keyed = table.append_column("_hash_key", pc.utf8_lower(table["hash"]))
    table = keyed.sort_by([("received_at", "ascending"), ("_hash_key", "ascending")]).drop_columns(["_hash_key"])
    target = tempfile.mkdtemp(prefix="feed-")
    step = -(-table.num_rows // parts)
    paths = []
    for k in range(parts):
        path = os.path.join(target, f"part-{k:03d}.parquet")
        paths.append((path, table.slice(k * step, step)))
    return target, paths


def _land(path, part, order):
    """Write one part and stamp it ``order`` seconds after a fixed start.

    The file source takes files by modification time, so parts written in
    quick succession get distinct, increasing times to land in order.
    """
    pq.write_table(part, path)
    stamp = LANDING_START + order
    os.utime(path, (stamp, stamp))


LANDING_START = int(time.time()) - 3600


def _expected_blocks(folder):
    feed = pq.read_table(os.path.join(folder, "block_feed.parquet")).to_pylist()
    stored = {r["id"] for r in pq.read_table(os.path.join(folder, "blocks.parquet")).to_pylist()}
    best = {}
    for r in feed:
        if r["height"] in stored:
            continue
        key = (r["received_at"], r["hash"].lower())
        if r["height"] not in best or key < best[r["height"]][0]:
            best[r["height"]] = (key, r)
    return {height: bytes.fromhex(r["hash"]) for height, (_, r) in best.items()}


def _store(spark, folder):
    return Store(spark, new_work_dir(spark, "stream-store"), base=tables.read_store_tables(spark, folder))


def test_batches_and_restart_equal_one_pass(spark, small_dir):
    target, parts = _split_feed(small_dir, 3)
    for k, (path, part) in enumerate(parts[:2]):
        _land(path, part, k)
    store = _store(spark, small_dir)
    checkpoint = new_work_dir(spark, "stream-checkpoint")
    follow(store, feed_stream(spark, target, max_files_per_trigger=1), checkpoint)
    first = store.appended("blocks").count()
    # The last file lands after the stream stopped; the restart picks it up.
    _land(parts[2][0], parts[2][1], 2)
    follow(store, feed_stream(spark, target, max_files_per_trigger=1), checkpoint)
    got = {r.id: bytes(r.hash) for r in store.appended("blocks").collect()}
    assert got == _expected_blocks(small_dir)
    assert first <= len(got)
    assert store.appended("blocks").count() == len(got)

    # A replay of every response from a fresh checkpoint adds nothing.
    follow(store, feed_stream(spark, target), new_work_dir(spark, "stream-checkpoint"))
    assert store.appended("blocks").count() == len(got)

    outputs = [(int(r.value), r["index"], r.address, bytes(r.tx_hash)) for r in store.table("outputs").collect()]
    inputs = [(bytes(r.tx_hash), r["index"], bytes(r.in_hash), r.in_index) for r in store.table("inputs").collect()]
    spent = bf.spent(outputs, inputs)
    got_spent = collections.Counter((bytes(r.tx_hash), r["index"], r.address, int(r.value))
                                    for r in store.table("spent").collect())
    assert got_spent == collections.Counter(spent)
    assert {r.address: int(r.value) for r in store.accounts().collect()} == bf.accounts(outputs, spent)
    # The registered job streams the same responses, unsplit, into a store of its own.
    followed = collections.Counter((bytes(r.tx_hash), r["index"], r.address, int(r.value))
                                   for r in jobs.spent_after_follow(spark, small_dir).collect())
    assert followed == collections.Counter(spent)


def test_feed_rows_follow_incremental_block_rules(spark, small_dir):
    target, parts = _split_feed(small_dir, 1)
    for k, (path, part) in enumerate(parts):
        _land(path, part, k)
    store = _store(spark, small_dir)
    follow(store, feed_stream(spark, target), new_work_dir(spark, "stream-checkpoint"))
    new_ids = {r.id for r in store.appended("blocks").collect()}
    trxs = store.appended("trxs").collect()
    assert {r.block_id for r in trxs} == new_ids
    # Loaded rows use the default rules: coinbases have no input row and ins = 0.
    assert all(r.ins == 0 for r in trxs if r.coinbase)
    assert store.appended("inputs").filter("in_index = -1").count() == 0


def test_feed_gives_the_same_as_one_file_and_as_a_folder(spark, small_dir, tmp_path):
    for name in os.listdir(small_dir):
        if name != "block_feed.parquet":
            os.symlink(os.path.join(small_dir, name), tmp_path / name)
    parts, files = _split_feed(small_dir, 3)
    for order, (path, part) in enumerate(files):
        _land(path, part, order)
    os.symlink(parts, tmp_path / "block_feed.parquet")
    rows = [sorted(map(repr, jobs.follow_block_feed(spark, folder).collect())) for folder in (small_dir, str(tmp_path))]
    assert rows[0] == rows[1] and rows[0]
