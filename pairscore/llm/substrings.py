"""Removing long substrings that also occur earlier in the corpus.

Texts are UTF-8 bytes. A byte goes when it lies in a string of 100 bytes that
also starts earlier, in a document with a smaller number or further left in the
same one. :mod:`pairscore.llm.repeats` finds where that is in question; here
each shard of those stretches is put into suffix order, where equal strings
are neighbours.

Suffixes are compared by their polynomial prefix hashes: a binary search finds
how far two suffixes agree, so a comparison takes a logarithmic number of steps
however long the common part is. Mergesort uses these comparisons for all
suffixes of a level at once, starting from suffixes ordered by their first
eight bytes. Neighbours that agree by their hashes are compared by their bytes
before they count as equal. Stretches that equal an earlier one as a whole are
known by their 64-bit hashes alone and don't reach this comparison.

Edge cases: null, empty and short texts keep everything; a byte run such as a
long line of dashes keeps its first 100 bytes; matches never cross documents; an
empty table gives an empty result. Other columns are ignored.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from pairscore.llm import repeats, texts
from pairscore.llm.inputs import documents

WINDOW = 100

#: A fixed random number for every byte.
_SYMBOLS = np.random.default_rng(23).integers(1, 2**63, size=256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BYTES = np.argsort(_SYMBOLS)


def _read(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = texts.text_bytes(column)
    return _SYMBOLS[data], offsets


KIND = repeats.Kind(read=_read, window=WINDOW, anchor=40, within=True)


def _agreement(hashes: repeats.PrefixHashes, x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """How many bytes two suffixes share, up to the window's length."""
    low, high = np.zeros(len(x), dtype=np.int64), np.full(len(x), WINDOW)
    while (low < high).any():
        middle = (low + high + 1) // 2
        same = hashes(x, x + middle) == hashes(y, y + middle)
        low, high = np.where(same, middle, low), np.where(same, high, middle - 1)
    return low


def suffix_order(data: np.ndarray, hashes: repeats.PrefixHashes, suffixes: np.ndarray) -> np.ndarray:
    """Suffixes (each at least a window long) ordered by their first window."""

    def before(x: np.ndarray, y: np.ndarray, or_same: np.ndarray) -> np.ndarray:
        shared = _agreement(hashes, x, y)
        at = np.minimum(shared, WINDOW - 1)
        return np.where(shared == WINDOW, or_same, data[x + at] < data[y + at])

    key = np.zeros(len(suffixes), dtype=np.uint64)
    for shift in range(8):
        key = key << np.uint64(8) | data[suffixes + shift]
    order = np.argsort(key, kind="stable")
    suffixes, key = suffixes[order], key[order]
    edge = np.flatnonzero(np.append(True, key[1:] != key[:-1]))
    size = np.diff(np.append(edge, len(key)))
    block, room = np.repeat(edge, size), np.repeat(size, size)
    place = np.arange(len(key)) - block
    width = 1
    while (room > width).any():  # merge runs of equal beginnings pairwise
        mine = np.flatnonzero(room > width)
        run = place[mine] // width
        other = (run ^ 1) * width
        low = np.minimum(other, room[mine])
        start, high = low.copy(), np.minimum(other + width, room[mine])
        while (low < high).any():  # how many of the other run come first
            middle = (low + high) // 2
            active = np.flatnonzero(low < high)
            theirs = suffixes[block[mine[active]] + middle[active]]
            first = before(theirs, suffixes[mine[active]], run[active] % 2 == 1)
            low[active] = np.where(first, middle[active] + 1, low[active])
            high[active] = np.where(first, high[active], middle[active])
        to = block[mine] + (run & ~1) * width + place[mine] % width + low - start
        merged = suffixes.copy()
        merged[to] = suffixes[mine]
        suffixes, width = merged, width * 2
    return suffixes


def match(stretches: pa.Table) -> pa.Table:
    """Windows of a shard's stretches that also start earlier."""
    stretches = stretches.sort_by([("doc_id", "ascending"), ("start", "ascending")])
    symbols = np.concatenate([np.frombuffer(x.as_buffer(), np.uint64) for x in stretches.column("symbols").combine_chunks()])
    ids, starts, n = (stretches.column(c).to_numpy() for c in ("doc_id", "start", "n"))
    data = _BYTES[np.searchsorted(_SYMBOLS[_BYTES], symbols)].astype(np.uint8)
    lengths = n - 1 + WINDOW
    first = np.cumsum(lengths) - lengths
    owner = np.repeat(np.arange(len(n)), n)
    inside = np.arange(len(owner)) - np.repeat(np.cumsum(n) - n, n)
    hashes = repeats.PrefixHashes(symbols)
    order = suffix_order(data, hashes, first[owner] + inside)
    joined = _agreement(hashes, order[1:], order[:-1]) == WINDOW
    for start in range(0, len(joined), 1 << 16):  # equal hashes, so also equal bytes?
        some = np.flatnonzero(joined[start : start + (1 << 16)]) + start
        reach = np.arange(WINDOW)
        joined[some] = (data[order[some + 1][:, None] + reach] == data[order[some][:, None] + reach]).all(axis=1)
    heads = np.flatnonzero(np.append(True, ~joined))
    # Stretches are in order of their place, so the smallest suffix is the earliest.
    earliest = np.repeat(np.minimum.reduceat(order, heads), np.diff(np.append(heads, len(order))))
    later = np.sort(order[order > earliest])
    # Neighbours make one run. Windows of two stretches are never neighbours here.
    heads = np.flatnonzero(np.diff(later, prepend=-2) != 1)
    runs = later[heads]
    of = np.searchsorted(first, runs, side="right") - 1
    return pa.table({"doc_id": ids[of], "start": starts[of] + runs - first[of], "n": np.diff(np.append(heads, len(later)))})


def report(docs: DataFrame) -> DataFrame:
    """Per document: its bytes, the removed ones and their runs, and a digest of the rest."""
    spans = repeats.repeated_windows(docs, KIND, match)
    rows = repeats.with_rows(docs.select("doc_id", "text"), spans, "left").select("doc_id", "text", "starts", "ns")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in texts.chunks(batches):
            data, offsets = texts.text_bytes(batch.column("text"))
            gone = repeats.covered_symbols((batch.column("starts"), batch.column("ns")), offsets, WINDOW)
            begins = gone.copy()
            begins[1:] &= ~gone[:-1]
            heads = offsets[:-1][offsets[:-1] < len(gone)]
            begins[heads] = gone[heads]
            digests = [hashlib.sha256(data[a:b][~gone[a:b]]).hexdigest() for a, b in zip(offsets[:-1], offsets[1:])]
            columns = [np.diff(offsets), texts.per_document(gone, offsets), texts.per_document(begins, offsets)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *map(pa.array, columns), pa.array(digests, pa.string())], names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"]
            )

    return rows.mapInArrow(run, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string")


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """What removing repeated substrings does to the ``documents`` table."""
    return report(documents(spark, data_dir))
