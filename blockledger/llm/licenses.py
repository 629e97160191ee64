"""License notices in texts: MinHash bands retrieve templates for text windows, shingle containment verifies them.

Templates are cut into pieces of a power of two of five-word shingles, and each
size has its own windows over the whole text. Windows start every eighth of
their size, so one of them covers a piece but for a sixteenth at an end.
"""

from __future__ import annotations

import heapq
import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blockledger.llm.tables import grouped, plain_words, read

SHINGLE_WORDS = 5
CONTAINMENT = 0.8
# Chance that all bands miss a window as similar as a verified match can make it.
MISS = 1e-4
# Texts scanned together, in characters; it bounds a worker's memory.
GROUP_CHARS = 4 << 20


def gnu_notices(kind: str, version: str = "") -> list[str]:
    """Notices of a GNU license; without a version, those that name none or an unlisted one."""
    granted = f"licensed under the GNU {kind} Public License"
    free = (f"This program is free software: you can redistribute it and/or modify it under the terms of the GNU {kind}"
            " Public License{} as published by the Free Software Foundation")
    if not version:
        return [granted, free.format("")]
    return [f"{granted}, version {version}", f"{granted} v{version}", free.format(f" version {version}"),
            f"{free.format('')}, either version {version} of the License"]


def creative_commons(code: str, name: str) -> dict[str, list[str]]:
    """Notices of a Creative Commons license in its last two versions."""
    return {f"CC-{code}-{version}": [
        f"Licensed under CC {code.replace('-', ' ', 1)} {version}",
        f"licensed under a Creative Commons {name} {version} {scope} License",
        f"licensed under the Creative Commons {name} {version} {scope} License",
    ] for version, scope in (("3.0", "Unported"), ("4.0", "International"))}


# Notices by which licenses are granted in files and pages.
TEMPLATES = {
    "Apache-2.0": [
        "Licensed under the Apache License 2.0",
        "Licensed under the Apache License, Version 2.0",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance'
        " with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
    ],
    "MIT": [
        "Released under the MIT License",
        "Licensed under the MIT License",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated"
        ' documentation files (the "Software"), to deal in the Software without restriction',
    ],
    "GPL": gnu_notices("General"),
    "GPL-2.0": gnu_notices("General", "2"),
    "GPL-3.0": gnu_notices("General", "3"),
    "LGPL": gnu_notices("Lesser General"),
    "LGPL-2.1": gnu_notices("Lesser General", "2.1"),
    "LGPL-3.0": gnu_notices("Lesser General", "3"),
    "AGPL": gnu_notices("Affero General"),
    "AGPL-3.0": gnu_notices("Affero General", "3"),
    "MPL-2.0": [
        "Licensed under the Mozilla Public License 2.0",
        "Licensed under the Mozilla Public License, version 2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    ],
    "EPL-2.0": [
        "Licensed under the Eclipse Public License 2.0",
        "made available under the terms of the Eclipse Public License 2.0",
    ],
    "ISC": [
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby"
        " granted",
    ],
    "Unlicense": ["This is free and unencumbered software released into the public domain"],
    "CC0-1.0": ["Licensed under CC0 1.0 Universal"],
    **creative_commons("BY", "Attribution"),
    **creative_commons("BY-SA", "Attribution-ShareAlike"),
    **creative_commons("BY-ND", "Attribution-NoDerivatives"),
    **creative_commons("BY-NC", "Attribution-NonCommercial"),
    **creative_commons("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
    **creative_commons("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"),
    "BSD": [
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that"
        " the following conditions are met",
    ],
}


def shingle_hashes(words: list[bytes]) -> np.ndarray:
    """A 64-bit hash of every run of SHINGLE_WORDS words."""
    own = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    total = np.zeros(max(len(words) - SHINGLE_WORDS + 1, 0), np.uint64)
    for i in range(SHINGLE_WORDS if len(total) else 0):
        total = (total ^ own[i:i + len(total)]) * np.uint64(0x9E3779B97F4A7C15)
        total ^= total >> np.uint64(29)
    return total


def window_minima(hashes: np.ndarray, size: int, step: int) -> np.ndarray:
    """The smallest hash of each window of ``size`` hashes, starting every ``step``; both are powers of two."""
    width = 1
    if step > 1:
        whole = len(hashes) // step * step
        hashes, width = hashes[:whole].reshape(-1, step).min(1), step
    while width < size:
        hashes = np.minimum(hashes[:-(width // step)], hashes[width // step:])
        width *= 2
    return hashes


def closest(places: np.ndarray, hashes: np.ndarray) -> slice:
    """The shortest run of ``places`` that has each of their ``hashes``."""
    missing, inside, start, best = len(np.unique(hashes)), Counter(), 0, (math.inf, 0, 0)
    own = hashes.tolist()
    for end, new in enumerate(own):
        missing -= not inside[new]
        inside[new] += 1
        while inside[own[start]] > 1:
            inside[own[start]] -= 1
            start += 1
        if not missing:
            best = min(best, (int(places[end] - places[start]), start, end + 1))
    return slice(*best[1:])


class TemplateIndex:
    """MinHash band keys of the templates' pieces, by window size. A band is one hash."""

    def __init__(self, templates: dict[str, list[str]]):
        hashed = [(name, shingle_hashes(plain_words(text.encode()))) for name, texts in templates.items() for text in texts]
        self.names = [name for name, _ in hashed]
        self.wanted = [np.unique(hashes) for _, hashes in hashed]
        self.length = [len(hashes) for _, hashes in hashed]
        self.bands: dict[int, int] = {}
        sizes = [1 << int(math.log2(n)) for n in self.length]
        for n, size in zip(self.length, sizes):
            # The least similarity of a piece and its nearest window, when CONTAINMENT of the template is there.
            spared = math.floor(n * (1 - CONTAINMENT)) + size // 16
            bands = math.ceil(math.log(MISS) / math.log(1 - (size - spared) / (size + spared))) if spared else 1
            self.bands[size] = max(self.bands.get(size, 1), bands)
        self.retrieved: dict[int, list[dict[int, set[int]]]] = {s: [{} for _ in range(n)] for s, n in self.bands.items()}
        for at, ((_, hashes), size) in enumerate(zip(hashed, sizes)):
            for start in {0, len(hashes) - size}:
                for table, key in zip(self.retrieved[size], self.keys(hashes[start:start + size], size)):
                    table.setdefault(int(key[0]), set()).add(at)

    def keys(self, hashes: np.ndarray, size: int) -> Iterator[np.ndarray]:
        """The MinHash of all windows for each band."""
        for band in range(self.bands[size]):
            mixed = hashes * np.uint64((2 * band + 1) * 0xD6E8FEB86659FD93 % (1 << 64))
            yield window_minima(mixed ^ (mixed >> np.uint64(32)), size, max(size // 8, 1))

    def find(self, texts: list[bytes | None]) -> list[tuple[int, str, int, float]]:
        """Text number, license, word where its first notice starts, and best containment."""
        split = [plain_words(text) for text in texts]
        ends = np.cumsum([len(words) for words in split])
        hashes = shingle_hashes([word for words in split for word in words])
        text_of = np.repeat(np.arange(len(split)), [len(words) for words in split])
        # A shingle that runs on into the next text belongs to none.
        text_of = np.where(text_of[:len(hashes)] == text_of[SHINGLE_WORDS - 1:], text_of[:len(hashes)], -1) if len(hashes) else text_of
        found: dict[tuple[int, str], tuple[int, float]] = {}
        near = set()
        for size, tables in self.retrieved.items():
            step = max(size // 8, 1)
            padded = np.concatenate((hashes, np.full(size + step, ~np.uint64(0))))
            for table, keys in zip(tables, self.keys(padded, size)):
                known = np.sort(np.fromiter(table, np.uint64, len(table)))
                hits = np.flatnonzero(known[np.searchsorted(known, keys).clip(max=len(known) - 1)] == keys)
                near |= {(template, at * step) for at in hits.tolist() for template in table[int(keys[at])]}
        # The best match of a place goes first, of equals the longest, then the densest; others then need places of their own.
        taken: set[int] = set()
        todo: list[tuple[float, int, int, int, int, list[int]]] = []

        def add(template: int, text: int, own: np.ndarray) -> None:
            count = len(np.unique(hashes[own]))
            share = count / len(self.wanted[template])
            if share >= CONTAINMENT:
                span = own[closest(own, hashes[own])]
                heapq.heappush(todo, (-share, -count, int(span[-1] - span[0]), template, text, own.tolist()))

        for template, at in near:
            first = max(at - self.length[template], 0)
            places = first + np.flatnonzero(np.isin(hashes[first:at + 2 * self.length[template]], self.wanted[template]))
            for text in set(text_of[places].tolist()) - {-1}:
                add(template, text, places[text_of[places] == text])
        while todo:
            share, _, _, template, text, places = heapq.heappop(todo)
            own = np.array([place for place in places if place not in taken], np.int64)
            if len(own) == len(places):
                span = closest(own, hashes[own])
                taken.update(own[span].tolist())
                key = text, self.names[template]
                start, best = found.get(key, (own[span][0], -share))
                found[key] = min(own[span][0], start), max(-share, best)
                own = np.delete(own, span)
            add(template, text, own)
        starts = ends - [len(words) for words in split]
        return [(text, name, int(start - starts[text]), best) for (text, name), (start, best) in sorted(found.items())]


def license_notices(docs: DataFrame, templates: dict[str, list[str]] | None = None) -> DataFrame:
    """doc_id, ``license``, ``first_word`` (from 0) and ``containment`` for each license noticed in a document.

    Where notices of several licenses match one place, it counts for the one with the highest containment.
    Case and punctuation don't matter. Null and empty texts have no notices;
    repeated rows give repeated results. Templates need at least
    ``SHINGLE_WORDS`` words.
    """
    index = docs.sparkSession.sparkContext.broadcast(TemplateIndex(templates or TEMPLATES))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for texts in grouped(batch.column(1), GROUP_CHARS):
                hits = [(batch.column(0)[at + text].as_py(), *rest) for text, *rest in index.value.find(texts)]
                if hits:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(x) for x in zip(*hits)], ["doc_id", "license", "first_word", "containment"])
                at += len(texts)

    return docs.select("doc_id", F.col("text").cast("binary").alias("text")).mapInArrow(
        scan, "doc_id long, license string, first_word long, containment double")


def licensed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The license notices in all documents."""
    return license_notices(read(spark, sf_dir, "documents"))
