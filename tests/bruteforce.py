"""Plain-Python versions of the jobs, for checking the Spark plans on small data.

They follow the job descriptions directly (recursion over parent links, loops
over rows) and share only the wire parser, which is itself checked against
published vectors.
"""

from __future__ import annotations

import collections
import sys
from blockledger.functions.script import classify_script

NULL_TXID = bytes(32)
NULL_INDEX = 0xFFFFFFFF


def resolve(headers: dict, stored: dict):
    """headers: hash → prev_hash; stored: hash → id. Returns (height, active)."""
    sys.setrecursionlimit(100000)
    height = {}

    def h(x):
        if x in height:
            return height[x]
        prev = headers[x]
        if prev in stored:
            height[x] = stored[prev] + 1
        elif prev in headers:
            ph = h(prev)
            height[x] = None if ph is None else ph + 1
        else:
            height[x] = None
        return height[x]

    for x in headers:
        h(x)
    children = collections.defaultdict(list)
    for x, p in headers.items():
        if p in headers:
            children[p].append(x)
    run = {}

    def r(x):
        if x not in run:
            run[x] = max([1 + r(c) for c in children[x]], default=0)
        return run[x]

    best = {}
    for x, hx in height.items():
        if hx is None:
            continue
        key = (-r(x), x)
        if hx not in best or key < best[hx][0]:
            best[hx] = (key, x)
    chosen = {v[1] for v in best.values()}
    active = {}

    def a(x):
        if x not in active:
            prev = headers[x]
            active[x] = x in chosen and (height.get(prev) is None or a(prev))
        return active[x]

    for x in headers:
        if height[x] is not None:
            a(x)
    return height, {x for x, v in active.items() if v}


def is_coinbase(tx) -> bool:
    return len(tx["inputs"]) == 1 and tx["inputs"][0] == (NULL_TXID, NULL_INDEX)


def signed(i: int) -> int:
    return i - (1 << 32) if i >= (1 << 31) else i


def flatten(blocks):
    """blocks: list of (height, record) → dict of table → list of row tuples."""
    out = collections.defaultdict(list)
    for height, rec in blocks:
        txs = rec["txs"]
        out["blocks"].append((height, rec["hash"], txs[0]["txid"], rec["size"]))
        for pos, tx in enumerate(txs):
            cb = is_coinbase(tx)
            out["trxs"].append((tx["txid"], 0 if cb else len(tx["inputs"]), len(tx["outputs"]), tx["size"],
                                cb, None, height))
            out["scan"].append((height, pos, tx["txid"], tx["size"], len(tx["inputs"]), len(tx["outputs"]),
                                pos == 0))
            for index, (value, script) in enumerate(tx["outputs"]):
                for address in classify_script(script)[1]:
                    out["outputs"].append((value, index, address, tx["txid"]))
            if not cb:
                for index, (prev_txid, prev_index) in enumerate(tx["inputs"]):
                    out["inputs"].append((tx["txid"], index, prev_txid, signed(prev_index)))
    return out


def spent(outputs, inputs):
    """Inner join on the outpoint, one row per matching pair."""
    by_outpoint = collections.Counter((i[2], i[3]) for i in inputs)
    rows = []
    for value, index, address, tx_hash in outputs:
        rows += [(tx_hash, index, address, value)] * by_outpoint.get((tx_hash, index), 0)
    return rows


def accounts(outputs, spent_rows, include_unspent=False):
    received = collections.defaultdict(int)
    debited = collections.defaultdict(int)
    for value, _, address, _ in outputs:
        received[address] += value
    for _, _, address, value in spent_rows:
        debited[address] += value
    keys = received if include_unspent else [a for a in received if a in debited]
    return {a: received[a] - debited.get(a, 0) for a in keys}
