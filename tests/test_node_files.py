"""Node folders, header checks and the chain with the most work, against plain Python."""

import collections
import os
import random
import re
from decimal import Decimal

import pytest

import bruteforce as bf
from blockledger import jobs
from blockledger.operators.chain import most_work_chain
from blockledger.operators.proof import verified_blocks
from blockledger.sources import tables
from test_loads import h


@pytest.fixture(scope="module")
def files(spark, small_dir):
    return {r.path: bytes(r.content) for r in tables.read_block_files(spark, small_dir).collect()}


def test_every_block_of_the_files_is_right_and_carries_equal_work(spark, small_dir):
    assert all(r.ok for r in jobs.verify_blocks(spark, small_dir).collect())
    rows = jobs.most_work_chain(spark, small_dir).collect()
    assert {(bytes(r.hash), r.height) for r in rows if r.active} == {(bytes(r.hash), r.height) for r in jobs.assign_heights(spark, small_dir).collect()}
    assert {int(r.work) for r in rows} == {2 ** 256 // ((0xFFFF << 232) + 1)}


def plain_most_work(headers, stored):
    """``headers``: hash to (parent, work); ``stored``: hash to height."""
    height = dict(stored)
    while new := {x: height[p] + 1 for x, (p, _) in headers.items() if p in height and x not in height}:
        height.update(new)
    found = {x: height[x] for x in headers if x in height}

    def line(x):
        return headers[x][1] + max([line(c) for c in found if headers[c][0] == x], default=0)

    active = set()
    for at in sorted(set(found.values())):
        open_ones = [x for x in found if found[x] == at and (headers[x][0] in active or headers[x][0] in stored)]
        active |= {min(open_ones, key=lambda x: (-line(x), x))} if open_ones else set()
    return {(x, found[x], headers[x][1], line(x), x in active) for x in found}


def test_a_shorter_chain_with_more_work_wins(spark):
    pick, names, headers = random.Random(8), ["s3", "s4", "s7"], {}
    headers |= {h("long1"): (h("s4"), 1), h("long2"): (h("long1"), 1), h("long3"): (h("long2"), 1), h("short"): (h("s4"), 9)}
    for n in range(40):
        headers[h(f"n{n}")] = (h(pick.choice(names[-6:] + ["lost"])), pick.choice([1, 2, 7]))
        names.append(f"n{n}")
    stored = {h("s3"): 3, h("s4"): 4, h("s7"): 7}
    rows = [(x, p, Decimal(w)) for x, (p, w) in headers.items()]
    found = most_work_chain(spark.createDataFrame(rows + rows[:3], "hash binary, prev_hash binary, work decimal(38,0)"),
                            spark.createDataFrame([(x, i) for x, i in stored.items()], "hash binary, id long"))
    got = {(bytes(r.hash), r.height, int(r.work), int(r.line_work), r.active) for r in found.collect()}
    assert got == plain_most_work(headers, stored)
    assert h("long1") not in {row[0] for row in got if row[4]}


def test_the_planned_size_of_a_long_chain_stays_small(spark, capsys):
    names = [f"up{n}" for n in range(40)]
    rows = [(h(name), h(below), Decimal(1)) for below, name in zip(["s0", *names], names)]
    most_work_chain(spark.createDataFrame(rows, "hash binary, prev_hash binary, work decimal(38,0)"),
                    spark.createDataFrame([(h("s0"), 0)], "hash binary, id long")).explain("cost")
    plan = capsys.readouterr().out
    assert "sizeInBytes" in plan
    # Squared every round, the number of bytes would have thousands of digits.
    assert not re.search(r"E\+\d{3}", plan)
