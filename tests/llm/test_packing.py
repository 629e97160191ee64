"""Packing against the tokenizer's own ids. All texts are made up for the tests."""

import random
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from blockledger.llm import packing


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(packing.default_tokenizer())


def rows():
    pick = random.Random(5)
    words = ["Hello,", "it's", "WORLD.", "été", "3,14", "a.b", "...", "don't.", "<|endoftext|>", "ét", "Σας", "x1.", "naïve b", "日本語", "́"]
    return [(1, None), (2, ""), (3, " \n\t"), (4, "one"), (5, " ".join(words)), (6, "\n".join(pick.choices(words, k=9000))),
            (7, "a " * 2047), (7, "a " * 2047), (8, "a " * 2048), (None, "no id"), (9, "z" * 5000)]


def test_pieces_hold_every_id_once_at_powers_of_two(make_docs, tokenizer, tmp_path):
    written = packing.write_sequences(packing.sequences(make_docs(rows())), str(tmp_path / "sequences")).collect()
    assert len({r.sequence_id for r in written}) == len(written)
    parts = defaultdict(list)
    for r in written:
        assert r.length & (r.length - 1) == 0 and r.length <= packing.MAX_LENGTH and len(r.ids) == 4 * r.length
        parts[r.doc_id].append(r)
    for doc_id, text in {i: t for i, t in rows()}.items():
        expected = tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        copies = sum(i == doc_id for i, _ in rows())
        found = sorted(parts.pop(doc_id), key=lambda r: r.start)
        assert {r.doc_tokens for r in found} == {len(expected)}
        lengths = [r.length for r in found[::copies]]
        assert lengths == sorted(lengths, reverse=True) and len(set(lengths)) >= len(lengths) - len(expected) // 2048
        assert np.frombuffer(b"".join(r.ids for r in found[::copies]), "<u4").tolist() == expected
        assert [r.start for r in found[::copies]] == [sum(lengths[:k]) for k in range(len(lengths))]
    assert not parts


def test_parts_of_a_long_text_join_to_the_ids_of_the_whole(tokenizer, monkeypatch):
    monkeypatch.setattr(packing, "GROUP_BYTES", 50)
    texts = [rows()[5][1][:5000], "", None, "b " * 50]
    found = [np.frombuffer(ids, "<u4").tolist() for ids in packing.text_ids(pa.array(texts), tokenizer)]
    assert found == [tokenizer.encode(text or "", add_special_tokens=False).ids + [1] for text in texts]


def test_empty_table_and_checksums(spark, make_docs, tmp_path):
    assert packing.sequences(make_docs(rows()).where("false")).count() == 0
    make_docs([(1, "one two")]).write.parquet(str(tmp_path / "documents.parquet"))
    found = packing.packed_documents(spark, str(tmp_path)).collect()
    ids = np.array(Tokenizer.from_file(packing.default_tokenizer()).encode("one two").ids + [1], "<u4")
    assert [(r.start, r.length, r.ids_crc32, r.offset) for r in sorted(found, key=lambda r: r.start)] == [
        (0, 2, zlib.crc32(ids[:2].tobytes()), 0), (2, 1, zlib.crc32(ids[2:].tobytes()), 0)]
