"""Formatting, tokens, rules, leaks and licenses. All texts, chat turns and test items are made up for the tests."""

import hashlib
import os
import random

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor

from blockledger.llm import byte_network, chat, decontaminate, encoding, licenses, quality_rules, token_counts
from blockledger.llm.pieces import Pieces, default_model, marked_words
from blockledger.llm.tables import read

ODD_TEXTS = [None, "", " ", "  two  blanks ", "\n\nlines\n", "▁ mark ▁", "tab\tnul\0end", "日本語 🙂é", "a" * 3000, "The cat sat on the mat. " * 40]


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_conversations_read_back_from_their_examples(spark):
    odd = r"\<|turn|> \\<\| <|end|> </s>" + "\n"
    turns = [(1, 0, "system", "be kind"), (1, 1, "user", odd), (1, 2, "assistant", odd), (1, 3, "user", "more"), (1, 4, "assistant", "ok"),
             (2, 0, "user", "no answer"), (3, 0, "assistant", None), (3, 1, None, "<|"), (4, None, "user", "x"), (4, 1, "assistant", "y"),
             (4, 1, "assistant", "y"), (5, 0, "user|<", "a\\"), (5, 1, "assistant", "\\")]
    df = spark.createDataFrame(turns, "conv_id long, turn int, role string, text string").repartition(3)
    want = {}
    for conv in {t[0] for t in turns}:
        own = [(r or "", t or "") for _, _, r, t in sorted((t for t in turns if t[0] == conv), key=lambda t: (t[1] is not None, t[1]))]
        loss = "".join(t for r, t in own if r == "assistant")
        want[conv] = (len(own), sha("".join(f"{r}\n{t}\n" for r, t in own)), len(loss), sha(loss))
    got = {r.conv_id: (r.n_turns, r.turns_sha256, r.loss_chars, r.loss_sha256) for r in chat.read_back(chat.chat_examples(df)).collect()}
    assert got == want
    examples = chat.chat_examples(df).where("conv_id = 1").orderBy("example").collect()
    assert len(examples) == 2
    assert examples[1].formatted.startswith(examples[0].formatted)
    assert examples[1].formatted[examples[1].loss_start - 1:][:examples[1].loss_length] == "ok"
    assert chat.read_back(chat.chat_examples(df.where("false"))).count() == 0


def test_encoding_decodes_to_the_same_text(make_docs):
    docs = make_docs(list(enumerate(ODD_TEXTS)))
    got = {r.doc_id: r for r in encoding.encode_documents(docs).collect()}
    assert [got[i].text for i in range(len(ODD_TEXTS))] == ODD_TEXTS
    assert got[0].token_ids is None and got[1].token_ids == []
    model = SentencePieceProcessor(model_file=default_model())
    assert model.decode(got[9].token_ids) == ODD_TEXTS[9]
    counts = {r.doc_id: r.n_tokens for r in token_counts.token_counts(docs).collect()}
    assert counts == {i: len(r.token_ids or []) for i, r in got.items()}


def best_score(word, pieces):
    best = [0.0] + [float("-inf")] * len(word)
    for end in range(1, len(word) + 1):
        for start in range(end):
            own = pieces.score.get(word[start:end], pieces.unknown if end - start == 1 else None)
            if own is not None:
                best[end] = max(best[end], best[start] + own)
    return best[-1]


def test_words_get_their_most_probable_pieces():
    pieces = Pieces(default_model())
    pick = random.Random(2)
    words = {" " * pick.randrange(3) + "".join(pick.choice("theranéß") for _ in range(pick.randrange(1, 14))) for _ in range(300)}
    spelt = {i: p for p, i in pieces.id.items()}
    for word, ids in encoding.encode_words(words, pieces).items():
        score = sum(pieces.score[spelt[i]] for i in ids if i in spelt)
        assert score + pieces.unknown * sum(c not in pieces.id for c in word) == pytest.approx(best_score(word, pieces))
    for text in filter(None, ODD_TEXTS):
        assert "".join(marked_words(text)) == " " + text


def plain_measures(text):
    words = (text or "").encode().split()
    grams = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    covered = {i + k for i, g in enumerate(grams) if grams.count(g) > 1 for k in range(3)}
    lines = [x for x in (text or "").encode().split(b"\n") if x.split()]
    joined = b"".join(words).decode()
    return (len(words), len(joined), sum(c in "#*$%&|<>" for c in joined), len(lines) - len(set(lines)), len(covered))


def test_measures_and_base_failures(make_docs):
    pick = random.Random(8)
    texts = ODD_TEXTS + [" ".join(pick.choice(["a", "b#", "çé", "d|", "e\nf", "\u00a0"]) for _ in range(n)) for n in (5, 49, 50, 60, 300)]
    got = quality_rules.judged(make_docs(list(enumerate(texts)))).select("row.doc_id", "m.*", "base_failed", "kept").collect()
    for r in got:
        want = plain_measures(texts[r.doc_id])
        assert tuple(r)[1:6] == want
        assert r.base_failed == (want[0] < 50 or 100 * want[4] > 50 * want[0])
        assert not (r.base_failed and r.kept)


def test_rules_keep_good_texts_and_drop_marked_up_junk(make_docs):
    pick = random.Random(9)
    prose = lambda mark: " ".join("".join(pick.choice("etaoinsr") for _ in range(pick.randrange(2, 9))) + mark for _ in range(120))
    docs = make_docs([(i, prose("###" if i % 8 == 0 else "")) for i in range(160)])
    kept = quality_rules.good_documents(docs)
    assert {r.doc_id for r in kept.collect()} == {i for i in range(160) if i % 8}
    assert kept.columns == docs.columns
    assert quality_rules.good_documents(docs.where("false")).count() == 0


def test_leaked_items_are_found_and_their_documents_dropped(spark, make_docs):
    pick = random.Random(10)
    words = lambda n: " ".join("".join(pick.choice("etaoinsrhl") for _ in range(pick.randrange(2, 9))) for _ in range(n))
    items = [(i, f"{words(20)}. {words(12)}?\n{words(9)}.") for i in range(40)] + [(90, None), (91, ""), (92, "too short"), (3, words(30))]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    rows = [(i, f"{words(300)} {items[i][1].upper() if i % 2 else items[i][1]} {words(pick.randrange(200))}") for i in range(20)]
    rows += [(100, words(800)), (101, None), (102, ""), (103, "too short"), (104, items[5][1].split("?")[0]), (105, items[6][1]), (106, " ".join(items[7][1].split()[:-9]))]
    docs = make_docs(rows)
    got = {(r.doc_id, r.item_id) for r in decontaminate.leaked_items(docs, benchmark).collect()}
    assert got == {(i, i) for i in range(20)} | {(105, 6)}
    assert {r.doc_id for r in decontaminate.without_leaks(docs, benchmark).collect()} == {100, 101, 102, 103, 104, 106}
    assert decontaminate.without_leaks(docs, benchmark.where("false")).count() == len(rows)


def test_items_with_one_changed_word_are_found():
    pick = random.Random(13)
    words = lambda n: ["".join(pick.choice("etaoinsrhl") for _ in range(pick.randrange(2, 9))) for _ in range(n)]
    plain = lambda words: " ".join(words).encode()
    items = [(words(30), words(n)) for n in (5, 6, 7, 8)]
    index = decontaminate.ItemIndex([(i, plain(q) + b". " + plain(a) + b".") for i, (q, a) in enumerate(items)])
    for i, (question, answer) in enumerate(items):
        whole = question + answer
        for at in range(len(whole)):
            for new in ([], ["changed"], [whole[at], "added"]):
                text = plain(words(50) + whole[:at] + new + whole[at + 1:] + words(50))
                assert index.leaks(text).keys() == {i}
        assert index.leaks(plain(words(50) + question + words(60))) == {}
        assert index.leaks(plain(words(50) + question + ["answer"] + answer + words(50))).keys() == {i}


def test_bounds_skip_no_item_that_scores(make_docs):
    pick = random.Random(11)
    text = lambda n: " ".join(pick.choice(["the", "of", "and", *(f"w{i}" for i in range(150))]) for _ in range(n)).encode()
    index = decontaminate.ItemIndex([(i, text(30)) for i in range(60)])
    for _ in range(200):
        words = text(2 * index.longest).split()
        scores = np.zeros(60)
        for t in set(words) & index.postings.keys():
            scores[index.postings[t][0]] += index.postings[t][1]
        assert index.retrieve([t for t in set(words) if t in index.postings]) == np.flatnonzero(scores >= 1 - 1e-9).tolist()
        if scores.max() >= 1:
            assert 0 in index.likely(words)


def test_license_notices_in_any_case_and_place(make_docs):
    pick = random.Random(12)
    filler = lambda n: " ".join("".join(pick.choice("etaoinsrhl") for _ in range(5)) for _ in range(n))
    notices = [(name, text) for name, texts in licenses.TEMPLATES.items() for text in texts]
    rows = [(i, f"{filler(pick.randrange(90))} {text.upper() if i % 2 else text}. {filler(pick.randrange(90))}") for i, (_, text) in enumerate(notices)]
    edited = notices[-1][1].replace("binary", "other")
    got = licenses.license_notices(make_docs(rows + [(100, None), (101, ""), (102, filler(500)), (103, edited), (104, "Licensed under")])).collect()
    found = {(r.doc_id, r.license) for r in got}
    assert {(i, name) for i, (name, _) in enumerate(notices)} <= found
    assert {i for i, _ in found} == set(range(len(notices))) | ({103} if any(i == 103 for i, _ in found) else set())
    assert all(r.containment >= 0.8 for r in got)


def test_each_notice_counts_for_its_own_license():
    gpl = "licensed under the GNU General Public License"
    free = "is free software; you can redistribute it and/or modify it under the terms of the GNU"
    by = "as published by the Free Software Foundation; either"
    texts = {
        "Licensed under CC BY-SA 4.0": {"CC-BY-SA-4.0"},
        "Licensed under CC BY-NC-SA 4.0.": {"CC-BY-NC-SA-4.0"},
        f"{gpl}, version 2": {"GPL-2.0"},
        f"{gpl}, version 3": {"GPL-3.0"},
        f"{gpl}, version 1": {"GPL"},
        f"{gpl}, version 2, and parts are {gpl}, version 3": {"GPL-2.0", "GPL-3.0"},
        f"{gpl}, version 2, {gpl}, version 2": {"GPL-2.0"},
        "licensed under the GNU Lesser General Public License, version 2.1": {"LGPL-2.1"},
        f"This library {free} Lesser General Public License {by} version 3 of the License": {"LGPL-3.0"},
        f"This program {free} Affero General Public License {by} version 3 of the License": {"AGPL-3.0"},
        f"This program {free} General Public License {by} version 2 of the License, or any later version": {"GPL-2.0"},
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.": {"MPL-2.0"},
    }
    found = licenses.TemplateIndex(licenses.TEMPLATES).find([f"Some words. {text}. The end.".encode() for text in texts])
    assert [{name for text, name, *_ in found if text == i} for i in range(len(texts))] == list(texts.values())
    assert all(first >= 2 for _, _, first, _ in found)


def test_network_learns_labels_of_documents_it_never_saw(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    docs, labels = read(spark, folder, "documents"), read(spark, folder, "labels")
    scores = byte_network.scored(docs, byte_network.learn_quality(docs, labels)).join(labels, "doc_id").where(byte_network.held_out(labels.doc_id))
    right = [(r.score >= byte_network.THRESHOLD) == bool(r.quality) for r in scores.collect()]
    assert sum(right) / len(right) > 0.9


def test_network_scores_every_text_and_survives_missing_labels(spark, make_docs):
    docs = make_docs([(i, t) for i, t in enumerate(ODD_TEXTS)] + [(50, "long text " * 20_000)])
    for rows in ([], [(i, 1, 0) for i in range(5)], [(1, None, None)], [(i, i % 2, 0) for i in range(10)]):
        labels = spark.createDataFrame(rows, "doc_id long, quality int, toxic int")
        scores = byte_network.scored(docs, byte_network.learn_quality(docs, labels)).collect()
        assert len(scores) == len(ODD_TEXTS) + 1 and all(0 <= r.score <= 1 for r in scores)


def plain_score(text, network):
    """The same network, byte by byte and chunk by chunk."""
    half, text = byte_network.HALF, list(text)
    halves = max(-(-len(text) // (half * byte_network.STRIDE)), 2)
    text += [0] * (halves * half * byte_network.STRIDE + byte_network.WIDTH - len(text))
    weights = network.filters.reshape(-1, byte_network.WIDTH, network.filters.shape[1])
    answers = [sum(byte_network.FEATURES[text[at * byte_network.STRIDE + k]] @ weights[:, k] for k in range(byte_network.WIDTH)) for at in range(halves * half)]
    chunks = [np.maximum(np.max(answers[at:at + 2 * half], 0) + network.bias, 0) for at in range(0, (halves - 1) * half, half)]
    return 1 / (1 + np.exp(-(np.mean(chunks, 0) @ network.weights + network.offset)))


def test_long_texts_that_are_bad_near_their_end_are_learnt_and_scored_whole(spark, monkeypatch):
    pick = random.Random(14)
    words = lambda n: " ".join("".join(pick.choice("etaoinsrhl") for _ in range(pick.randrange(2, 9))) for _ in range(n))
    texts = [words(900) + ("#$%& 0x7 " * 120 if i % 2 else words(190)) for i in range(160)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    network = byte_network.learn_quality(docs, docs.selectExpr("doc_id", "int(doc_id % 2 = 0) AS quality"))
    fresh = [words(900) + ("#$%& 0x7 " * 120 if i % 2 else words(190)) for i in range(20)]
    assert [network.score(t.encode()) > 0.5 for t in fresh] == [i % 2 == 0 for i in range(20)]
    for text in [b"", b"short", fresh[1][:3000].encode(), "é".encode() * 700]:
        assert abs(network.score(text) - plain_score(text, network)) < 1e-4
        with monkeypatch.context() as short:
            short.setattr(byte_network, "SEGMENT", 2 * byte_network.HALF * byte_network.STRIDE)
            assert abs(network.score(text) - plain_score(text, network)) < 1e-4
