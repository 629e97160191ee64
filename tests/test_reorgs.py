"""Replacing abandoned blocks, against loading only the kept ones. Blocks and responses are made up for the tests."""

import collections
import datetime
import random
import re

import pytest
from pyspark.sql import functions as F

from blockledger import schema as S
from blockledger.operators.chain import kept_blocks
from blockledger.plans.blocks import earliest_responses, feed_nested
from blockledger.plans.reorgs import repair_reorgs
from blockledger.sources.tables import with_place
from test_loads import h

START = datetime.datetime(2026, 3, 2)


def landed(spark, rows, folder):
    spark.createDataFrame(rows, S.BLOCK_FEED).repartition(2).write.parquet(folder)
    return with_place(spark.read.schema(S.BLOCK_FEED).parquet(folder))


def contents(store):
    return {t: collections.Counter(map(repr, store.table(t).select(*sorted(store.table(t).columns)).collect()))
            for t in ("blocks", "trxs", "outputs", "inputs", "spent")} | {"accounts": sorted(map(tuple, store.accounts(True).collect()))}


def plain_choice(rows):
    """The hash kept at each height, from the lowest up. ``rows``: height, hash, parent, minute."""
    at = collections.defaultdict(dict)
    for height, name, parent, minute in rows:
        at[height][name] = (parent, min(minute, at[height].get(name, (0, minute))[1]))

    def line(height, name):
        return max([1 + line(height + 1, n) for n, (p, _) in at[height + 1].items() if p == name], default=0) if height + 1 in at else 0

    kept = {}
    for height in sorted(list(at)):
        open_ones = [n for n, (p, _) in at[height].items() if p not in at.get(height - 1, {}) or p == kept[height - 1]]
        kept[height] = min(open_ones, key=lambda n: (-line(height, n), at[height][n][1], h(n)))
    return kept


def test_heights_far_apart_cost_no_more_than_close_ones(spark):
    far = 10**12
    rows = [(h("low"), 1, None, 0), (h("next"), 2, h("low"), 0), (h("other"), 2, h("low"), 1),
            (h("late"), far, None, 1), (h("early"), far, None, 0), (h("lost"), far + 1, h("late"), 0), (h("top"), far + 1, h("early"), 1)]
    candidates = spark.createDataFrame(rows, "hash binary, height long, parent binary, minute int")
    assert {bytes(r.hash) for r in kept_blocks(candidates, F.asc("minute")).collect()} == {h(n) for n in ("low", "next", "early", "top")}
