"""License notices in documents.

Every text is read in overlapping windows of words. A window's shingles are
summarised by MinHash values in bands; a window and a license template that
agree in a whole band are compared exactly. The bands are set so that a window
holding a whole notice is retrieved almost surely, and the comparison then
measures containment: the share of the template's shingles that the text holds
around the match. Shingles with a digit must all be there, as they tell one version
of a license from another. Where several templates match the same words, the one
held best counts, and then the longest. Short notices have few shingles, so windows come in several
lengths, one for each length class of the templates.

Templates are few and fixed, so tasks hold their bands; documents are read
once and nothing but the matches leaves a task.

Edge cases: a null or empty text matches nothing; repeated notices in a text
count once for each license; an empty table gives an empty result. Other
columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from pairscore.llm import texts
from pairscore.llm.inputs import documents

#: License notices as they stand in documents, in lower case and without punctuation.
TEMPLATES = {
    "AGPL-3.0": "gnu affero general public license version 3",
    "Apache-2.0": "licensed under the apache license version 2.0",
    "Apache-2.0 notice": "licensed under the apache license version 2.0 the license you may not use this file except in compliance with the license you may obtain a copy of the license at",
    "BSD-2-Clause": "under the bsd 2-clause license",
    "BSD-3-Clause": "under the bsd 3-clause license",
    "BSD notice": "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met",
    "CC-BY-4.0": "licensed under cc by 4.0",
    "CC-BY-NC-4.0": "licensed under cc by-nc 4.0",
    "CC-BY-SA-4.0": "licensed under cc by-sa 4.0",
    "CC0-1.0": "dedicated to the public domain under cc0 1.0",
    "GPL-2.0": "gnu general public license version 2",
    "GPL-3.0": "gnu general public license version 3",
    "GPL notice": "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation",
    "ISC notice": "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted",
    "LGPL-3.0": "gnu lesser general public license version 3",
    "MIT": "under the mit license",
    "MIT notice": "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files the software to deal in the software without restriction",
    "MPL-2.0": "subject to the terms of the mozilla public license version 2.0",
}

#: Words in a shingle, and the least share of a template's shingles in a match.
SHINGLE = 2
MIN_CONTAINMENT = 0.8
#: Bands of MinHash values. A window is at most twice as long as its templates
#: and starts at every second word, so one that holds a whole notice shares at
#: least 45% of all shingles with it: 24 bands of one value then all miss with
#: probability 0.55^24, under one in a million.
BANDS = 24

_PUNCTUATION = np.zeros(256, dtype=bool)
_PUNCTUATION[list(b"\"'(),;:!?*#[]{}<>|`~")] = True


def _bands() -> tuple[np.ndarray, np.ndarray]:
    draws = np.random.default_rng(5).integers(1, 2**63, size=(2, BANDS), dtype=np.uint64)
    return draws[0] * np.uint64(2) + np.uint64(1), draws[1]


def _shingles(text: bytes) -> tuple[np.ndarray, texts.Words]:
    """Hashes of word pairs of a cleaned text, and its words."""
    data = np.frombuffer(text, dtype=np.uint8)
    words = texts.Words(data, np.array([0, len(data)]))
    return texts.windows(words.hashes(), SHINGLE), words


class _Template:
    def __init__(self, name: str, text: str):
        self.name = name.removesuffix(" notice")
        hashes, words = _shingles(text.encode())[0], text.split()
        self.shingles = np.unique(hashes)
        versions = [any(c.isdigit() for c in "".join(words[k : k + SHINGLE])) for k in range(len(hashes))]
        self.versions = np.unique(hashes[versions])
        self.n_words = len(text.split())


def _clean(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Lower case, punctuation as spaces; a full stop stays only inside a word."""
    data = np.where(_PUNCTUATION[data], np.uint8(32), texts.lower_ascii(data))
    stop = data == 46
    if stop.any():
        after = np.append(data[1:], np.uint8(32))
        after[offsets[1:][offsets[1:] > 0] - 1] = 32  # the next byte is another document's
        data[stop & ((after <= 32) | (after == 46))] = 32
    return data


def _apart(found: dict[tuple[int, int], tuple], known: list[_Template]) -> list[tuple]:
    """One match for each place, and one for each license of a document."""
    kept: list[tuple] = []
    for (document, k), match in sorted(found.items(), key=lambda item: (item[0][0], -item[1][0], -known[item[0][1]].n_words)):
        first, end = match[1], match[1] + match[2]
        others = [(name, at, at + n) for (d, name), (_, at, n) in kept if d == document]
        if all(known[name].name != known[k].name and (end <= start or stop <= first) for name, start, stop in others):
            kept.append(((document, k), match))
    return kept


def find(docs: DataFrame, templates: dict[str, str] | None = None, min_containment: float = MIN_CONTAINMENT) -> DataFrame:
    """Documents with the licenses they name: containment, the first matching
    word and the number of words of the best match."""
    known = [_Template(name, text) for name, text in (templates or TEMPLATES).items()]
    classes = sorted({1 << (t.n_words - 1).bit_length() for t in known})
    kinds = pa.schema([("doc_id", pa.int64()), ("license", pa.string()), ("containment", pa.float64()), ("first_word", pa.int64()), ("n_words", pa.int64())])
    multiply, add = _bands()

    def values(hashes: np.ndarray, band: int) -> np.ndarray:
        mixed = (hashes ^ add[band]) * multiply[band]
        return mixed ^ (mixed >> np.uint64(29))

    every = np.unique(np.concatenate([t.shingles for t in known]))
    lowest = {k: [values(t.shingles, band).min() for band in range(BANDS)] for k, t in enumerate(known)}

    def candidates(hashes: np.ndarray) -> list[tuple[int, int, int]]:
        """Starts and lengths of windows that share a band with a template."""
        found: set[tuple[int, int, int]] = set()
        # A band can only agree through a shingle of the template, so only
        # stretches around such shingles are looked at.
        near = np.zeros(len(hashes) + 1, dtype=np.int64)
        hits = np.flatnonzero(every[np.minimum(np.searchsorted(every, hashes), len(every) - 1)] == hashes)
        np.add.at(near, np.maximum(hits - classes[-1], 0), 1)
        np.add.at(near, np.minimum(hits + classes[-1], len(hashes)), -1)
        place = np.flatnonzero(np.cumsum(near[:-1]) > 0)
        hashes = hashes[place]
        padded = np.concatenate([hashes, np.zeros(classes[-1], dtype=np.uint64)])
        for band in range(BANDS):
            low, width = values(padded, band), 1
            for length in classes:
                size = length - SHINGLE + 1
                while width * 2 <= size:  # minimum over a window by doubling
                    low = np.minimum(low[:-width], low[width:])
                    width *= 2
                window = np.minimum(low[: len(hashes) : 2], low[size - width :: 2][: (len(hashes) + 1) // 2])
                mine = [k for k, t in enumerate(known) if length // 2 < t.n_words <= length]
                quick = np.zeros(1 << 16, dtype=bool)  # most windows fail on their upper bits
                quick[[int(lowest[k][band]) >> 48 for k in mine]] = True
                for at in np.flatnonzero(quick[window >> np.uint64(48)]):
                    found.update((int(place[2 * at]), length, k) for k in mine if window[at] == lowest[k][band])
        return sorted(found)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in texts.chunks(batches, most=1 << 20):
            data, offsets = texts.text_bytes(batch.column("text"))
            words = texts.Words(_clean(data, offsets), offsets)
            hashes = texts.windows(words.hashes(), SHINGLE)
            ids, best = batch.column("doc_id").to_pylist(), {}
            for at, length, k in candidates(hashes):
                # A window may begin in one document and hold a notice of the next.
                last = min(len(ids), int(np.searchsorted(words.first, at + length, side="left")))
                for document in range(int(np.searchsorted(words.first, at, side="right")) - 1, last):
                    # The notice may reach a little beyond the window on either side.
                    low = max(int(words.first[document]), at - 2)
                    high = min(int(words.first[document + 1]), at + length + 2)
                    inside = hashes[low : max(low, high - SHINGLE + 1)]
                    held = np.isin(inside, known[k].shingles)
                    share = len(np.unique(inside[held])) / len(known[k].shingles)
                    if share >= min_containment and np.isin(known[k].versions, inside).all() and share > best.get((document, k), (0,))[0]:
                        places = np.flatnonzero(held)
                        best[document, k] = (share, low + places[0] - words.first[document], places[-1] - places[0] + SHINGLE)
            rows = _apart(best, known)
            yield texts.record_batch(
                kinds,
                doc_id=[ids[d] for (d, _), _ in rows],
                license=[known[k].name for (_, k), _ in rows],
                containment=[v[0] for _, v in rows],
                first_word=[int(v[1]) for _, v in rows],
                n_words=[int(v[2]) for _, v in rows],
            )

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, license string, containment double, first_word long, n_words long")


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """License notices in the ``documents`` table."""
    return find(documents(spark, data_dir))
