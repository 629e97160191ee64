"""Heights, stale blocks and flattened rows from node block files."""

import collections

import pytest

import bruteforce as bf
from blockledger import schema as S
from blockledger.operators import flatten
from blockledger.plans.blocks import file_chain


def _files(spark, folder):
    return [(r.path, bytes(r.content)) for r in
            spark.read.parquet(f"{folder}/block_files.parquet").collect()]


def _stored(spark, folder):
    return {bytes(r.hash): r.id for r in spark.read.parquet(f"{folder}/blocks.parquet").collect()}


def counter(rows):
    return collections.Counter(tuple(bytes(v) if isinstance(v, (bytes, bytearray)) else v for v in r)
                               for r in rows)


def cb_classify(script):
    from blockledger.functions.script import classify_script
    kind, addresses = classify_script(script)
    return kind, list(addresses)


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_random_forests_match_bruteforce(spark, seed):
    # Made-up header trees: random forks, equal-length rivals, several stored
    # anchors, and chains whose parent is unknown.
    from blockledger.operators.chain import resolve_chain
    import hashlib
    import random

    rng = random.Random(seed)

    def label(i):
        return hashlib.sha256(f"{seed}:{i}".encode()).digest()

    stored = {label(-k): 100 * k for k in range(1, 4)}
    headers = {}
    nodes = list(stored)
    for i in range(300):
        roll = rng.random()
        if roll < 0.03:
            parent = label(10_000 + i)  # unknown parent
        elif roll < 0.25:
            parent = rng.choice(nodes)  # a fork off any earlier block
        else:
            parent = nodes[-1]
        headers[label(i)] = parent
        nodes.append(label(i))
    df = spark.createDataFrame([(h, p, 1) for h, p in headers.items()], "hash BINARY, prev_hash BINARY, n_tx INT")
    blocks = spark.createDataFrame([(i, h, bytes(32), 1) for h, i in stored.items()], S.BLOCKS)
    got = {bytes(r.hash): r.height for r in resolve_chain(df, blocks).active.collect()}
    height, active = bf.resolve(headers, stored)
    assert got == {h: height[h] for h in active}
