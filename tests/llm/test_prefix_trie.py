"""The prefix trie against plain Python lists. All conversations are made up for the tests."""

import hashlib
import random
from collections import defaultdict

import pytest

from blockledger.llm.prefix_trie import prefix_trie


def expected(turns, plan):
    stored = defaultdict(list)
    for conv, turn, role, text in turns:
        stored[conv].append((turn is not None, turn or 0, role or "", text or ""))
    stored = {conv: [t[2:] for t in sorted(own)] for conv, own in stored.items()}
    whole = {c: tuple(stored.get(head, [])[:n] + stored.get(c, [])[n:]) for c, head, n in plan}
    members = defaultdict(list)
    for conv in sorted(whole):
        for depth in range(len(whole[conv]) + 1):
            members[whole[conv][:depth]].append(conv)

    def below(node):
        return [n for n in members if n[:len(node)] == node]

    def children(node):
        return [n for n in members if len(n) == len(node) + 1 and n[:-1] == node]

    return sorted((ids[0], len(node), members[node[:-1]][0] if node else None, len(ids), len(children(node)),
                   sum(not children(n) for n in below(node)),
                   sum((len(members[n]) - 1) * len(n[-1][1].encode()) for n in below(node) if n),
                   hashlib.sha256(",".join(str(c) for c in ids if whole[c] == node).encode()).hexdigest())
                  for node, ids in members.items())


def made_up(seed=2):
    pick = random.Random(seed)
    texts, roles = ["yes", "no", "é" * 5, "", None, "a longer text"], ["user", "assistant", None]
    turns = [(c, pick.choice([None, t, t]), pick.choice(roles), pick.choice(texts)) for c in range(60) for t in range(pick.randrange(7))]
    turns += [(c, t, "user", "the same") for c in (100, 101, 102, 110) for t in range(5)] + [(103, 0, "user", "x")] * 3
    ids = sorted({t[0] for t in turns})
    return turns, [(c, c - c % 5, pick.randrange(6)) for c in ids] + [(500, 100, 2), (501, 999, 3)]


SCHEMAS = "conv_id long, turn long, role string, text string", "conv_id long, head_of long, head_turns long"


# With the small prime two different prefixes share a fingerprint at first, so that new ones are drawn.
@pytest.mark.parametrize("prime", [(1 << 127) - 1, 199])
def test_nodes_equal_those_of_plain_lists(spark, prime):
    turns, plan = made_up()
    found = prefix_trie(spark.createDataFrame(turns, SCHEMAS[0]).repartition(3), spark.createDataFrame(plan, SCHEMAS[1]), prime)
    assert sorted(map(tuple, found.collect())) == expected(turns, plan)


def test_odd_plans(spark):
    turns = spark.createDataFrame([(None, 0, "user", "x"), (1, 0, "user", "x")], SCHEMAS[0])
    none, whole = (spark.createDataFrame(rows, SCHEMAS[1]) for rows in ([], [(1, None, 0), (None, 1, 1)]))
    assert prefix_trie(turns, none).count() == 0
    assert [(r.conv_id, r.depth, r.parent_conv_id) for r in prefix_trie(turns, whole).orderBy("depth").collect()] == [(1, 0, None), (1, 1, 1)]
    assert prefix_trie(turns.where("false"), whole).count() == 1
