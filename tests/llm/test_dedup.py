"""Line, near-duplicate and repeated-string removal against plain Python. All texts are made up for the tests."""

import hashlib
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from blockledger.llm import line_dedup, repeated_bytes, simhash
from blockledger.operators.components import components

BLANKS = " \t\n\x0b\f\r"
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def sha(text):
    return hashlib.sha256(text.encode() if isinstance(text, str) else text).hexdigest()


def line_rows():
    shared = "  This LINE is found in many documents\t"
    rows = [(i, f"own line number {i} of this text\n{shared if i % 2 else shared.lower()}\nÉté à la même heure pour tous\n") for i in range(12)]
    return rows + [
        (20, None), (21, ""), (22, "\n\n"), (23, shared), (24, "short\nshort"), (25, "été à la même heure pour tous\nx"),
        (26, f"{shared}\n{shared}\nend"), (27, "only twice in all documents here"), (28, "only twice in all documents here"),
        (28, "only twice in all documents here"), (29, "\u00a0This line is found in many documents")]


def expected_lines(rows):
    holders = defaultdict(set)
    for i, text in rows:
        for line in (text or "").split("\n"):
            holders[line.strip(BLANKS).translate(LOWER)].add(i)
    out = []
    for i, text in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(k := x.strip(BLANKS).translate(LOWER)) < 20 or len(holders[k]) < 3 or max(holders[k]) == i]
        out.append((i, len(lines), len(lines) - len(kept), "\n".join(kept)))
    return sorted(out)


@pytest.mark.parametrize("batches", [1, 5])
def test_repeated_lines_go_except_in_the_last_document(make_docs, batches):
    rows = line_rows()
    got = line_dedup.drop_repeated_lines(make_docs(rows), batches=batches).select("row.doc_id", "n_lines", "n_dropped", "kept_text")
    assert sorted(map(tuple, got.collect())) == expected_lines(rows)


def test_line_dedup_keeps_columns_and_takes_empty_tables_and_null_ids(make_docs):
    docs = make_docs([(None, "a line without a document id\nb"), (1, "x")])
    assert line_dedup.without_repeated_lines(docs).columns == docs.columns
    assert line_dedup.without_repeated_lines(docs).count() == 2
    assert line_dedup.without_repeated_lines(docs.where("false")).count() == 0


def test_line_runs_are_merged_by_level_and_hold_each_key_once(spark, tmp_path):
    runs = line_dedup.LineRuns(spark, str(tmp_path), fan_in=2)
    new = []
    for batch in range(5):
        lines = spark.createDataFrame([(k, k, 10 * batch + k) for k in (batch, batch + 1)], "h1 long, h2 long, doc_id long")
        new.append(sorted(r.h1 for r in runs.add(lines).collect()))
    assert new == [[0, 1], [2], [3], [4], [5]]
    assert sorted(r.h1 for r in runs.known().collect()) == list(range(6))
    assert all(len(level) < 2 for level in runs.levels)
    assert sorted((r.h1, r.last_doc) for r in runs.repeated(2).collect()) == [(k, 10 * k + k) for k in range(1, 5)]


def plain_fingerprint(text):
    words = (text or "").encode().lower().split()
    grams = [b" ".join(words[i:i + 4]) for i in range(max(len(words) - 3, 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(g, 42) for g in grams]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_near_duplicates_match_a_search_of_all_pairs(make_docs):
    pick = random.Random(3)
    vocabulary = [f"w{i}É" for i in range(300)]
    rows = [(900, None), (901, ""), (902, " \t"), (903, "One"), (904, "one"), (905, "one two three"), (905, "one two three")]
    for family in range(12):
        words = [pick.choice(vocabulary) for _ in range(400)]
        for copy in range(6):
            changed = list(words)
            for _ in range(copy):
                changed[pick.randrange(400)] = "new"
            rows.append((family * 10 + copy, " ".join(changed)))
    codes = [plain_fingerprint(t) for _, t in rows]
    label = [i for i, _ in rows]
    for _ in rows:
        label = [min(l for c, l in zip(codes, label) if (c ^ own).bit_count() <= 4) for own in codes]
    got = simhash.near_duplicates(make_docs(rows)).select("doc_id", "fingerprint", "component_id").collect()
    assert sorted(map(tuple, got)) == sorted((i, f"{c:016x}", l) for (i, _), c, l in zip(rows, codes, label))
    docs = make_docs(rows)
    kept = simhash.one_of_each(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == set(label)
    assert simhash.one_of_each(docs.where("false")).count() == 0


def test_vantage_point_search_finds_every_near_pair():
    random_codes = np.random.default_rng(5).integers(0, 1 << 63, 40, dtype=np.uint64)
    flips = np.random.default_rng(6).integers(0, 64, (40, 50, 6)).astype(np.uint64)
    codes = random_codes[:, None] ^ np.bitwise_xor.reduce(np.uint64(1) << flips, axis=2)
    codes = np.unique(codes)
    found = {tuple(sorted(p)) for a, b in simhash.near_pairs(codes, 4) for p in zip(a.tolist(), b.tolist())}
    away = np.bitwise_count(codes[:, None] ^ codes)
    assert found == {(a, b) for a, b in zip(*np.nonzero(away <= 4)) if a < b}


def test_components_of_chains_stars_and_loops(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, 100 + i) for i in range(1, 30)] + [(7, 7), (200, 201), (201, 200)]
    got = components(spark.createDataFrame(edges, "x long, y long"))
    assert {r.node: r.component for r in got.collect()} == (
        {i: 0 for i in range(1, 41)} | {100 + i: 100 for i in range(1, 30)} | {201: 200})


def expected_bytes(rows, length):
    texts = [(i, (t or "").encode()) for i, t in rows]
    seen = Counter(t[s:s + length] for _, t in texts for s in range(len(t) - length + 1))
    out = []
    for i, text in texts:
        covered = bytearray(len(text))
        for s in range(len(text) - length + 1):
            if seen[text[s:s + length]] > 1:
                covered[s:s + length] = b"\1" * length
        spans = [x for x in bytes(covered).split(b"\0") if x]
        out.append((i, len(text), sum(covered), len(spans), sha(bytes(b for b, c in zip(text, covered) if not c))))
    return sorted(out)


@pytest.mark.parametrize("task_runs", [3, 20_000])
def test_repeated_strings_match_a_count_of_all_strings(make_docs, task_runs):
    pick = random.Random(4)
    text = lambda letters, n: "".join(pick.choice(letters) for _ in range(n))
    passage, edge = text("abcdefé ", 260), text("pqrs", 200)
    rows = [(i, text("abcdefg ", pick.randrange(400)) + passage + text("xyz", 250)) for i in range(40)]
    rows += [(50, None), (51, ""), (52, "a" * 700), (53, "ab" * 200 + edge), (54, edge), (55, edge[:-1]), (56, rows[3][1]), (57, text("kl", 199)),
             (58, text("mno", 300)), (58, "other text under one id " + passage)]
    rows.append(rows[5])
    got = repeated_bytes.without_repeats(make_docs(rows), task_runs=task_runs).collect()
    assert sorted(map(tuple, got)) == expected_bytes(rows, 200)


def test_repeated_strings_of_empty_table(make_docs):
    assert repeated_bytes.without_repeats(make_docs([(1, "x")]).where("false")).count() == 0
    assert repeated_bytes.without_repeats(make_docs([(None, "x" * 300)])).select(F.sum("n_removed")).first()[0] == 300
