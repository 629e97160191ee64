"""Sentence-piece vocabularies as unigram models, and the forward step both tokenising operators share."""

from __future__ import annotations

import os
import re

import numpy as np
from sentencepiece import SentencePieceProcessor

# A word carries the blanks before it. No piece spans the end of a word or a line break.
MARKED_WORDS = re.compile(r" *[^ \n]+| +|\n")
BYTE_PIECE = re.compile(r"<0x([0-9A-F]{2})>")


def default_model() -> str:
    """The sentence-piece model in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


class Pieces:
    """Pieces with log-probabilities. Blanks stand for the mark U+2581, which texts may hold themselves.

    A unigram model's scores are taken as they are. A merge-based model has
    whole numbers, the negative ranks of its merges; they become the
    probabilities that Zipf's law gives those ranks. Segmentation is then by the
    most probable path, not by merging, with the same pieces and ids.
    Characters without a piece are spelt in byte pieces.
    """

    def __init__(self, model_file: str):
        model = SentencePieceProcessor(model_file=model_file)
        ids = range(model.get_piece_size())
        names = [model.id_to_piece(i) for i in ids]
        usual = [i for i in ids if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
        scores = np.array([model.get_score(i) for i in usual], float)
        if (scores == np.round(scores)).all():
            chance = 1 / (2.7 - scores)
            scores = np.log(chance / chance.sum())
        self.score = {names[i].replace("▁", " "): s for i, s in zip(usual, scores.tolist())}
        self.id = {names[i].replace("▁", " "): i for i in usual}
        self.byte_id = {int(BYTE_PIECE.fullmatch(names[i])[1], 16): i for i in ids if model.is_byte(i)}
        if len(self.byte_id) < 256:
            raise ValueError(f"{model_file} has no byte pieces, so it can't spell every text")
        self.unknown = float(scores.min()) - 10
        # By its last two characters, how long a piece that ends there can be, longest first.
        lengths: dict[str, set[int]] = {}
        for piece in self.score:
            if len(piece) > 1:
                lengths.setdefault(piece[-2:], set()).add(len(piece))
        self.lengths = {tail: sorted(own, reverse=True) for tail, own in lengths.items()}
        self.bytes = [b""] * len(names)
        for piece, i in self.id.items():
            self.bytes[i] = piece.encode()
        for value, i in self.byte_id.items():
            self.bytes[i] = bytes([value])

    def best_last(self, text: str, end: int, forward: list[float]) -> tuple[float, int]:
        """Score of the best path to ``end`` and where its last piece starts; of equal paths the longest last piece.

        ``forward`` has the best scores up to every earlier place.
        """
        score = self.score.get
        best, start = float("-inf"), end
        for length in self.lengths.get(text[end - 2:end], ()) if end > 1 else ():
            if length <= end:
                own = score(text[end - length:end])
                if own is not None and forward[end - length] + own > best:
                    best, start = forward[end - length] + own, end - length
        single = forward[end - 1] + score(text[end - 1], self.unknown)
        return (single, end - 1) if single > best else (best, start)

    def spell(self, piece: str) -> list[int]:
        """A piece's id, or the byte ids of a character without one."""
        known = self.id.get(piece)
        return [known] if known is not None else [self.byte_id[b] for b in piece.encode()]


def marked_words(text: str) -> list[str]:
    """The words of a text with a blank put before it, each with its leading blanks; parts may be empty."""
    if not text:
        return []
    text = " " + text
    if "  " in text or "\0" in text:
        return MARKED_WORDS.findall(text)
    return text.replace("\n", "\0\n\0").replace(" ", "\0 ").split("\0")


def shared_length(word: str, other: str) -> int:
    """Characters that both words start with."""
    shared = 0
    for a, b in zip(word, other):
        if a != b:
            break
        shared += 1
    return shared
