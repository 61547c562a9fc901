"""Removing passages of many words that repeat across documents.

A word goes when it lies in a window of 50 words that also occurs in a
document with a smaller number. :mod:`pairscore.llm.repeats` finds where that
is in question; here each shard of those stretches gets a compressed index,
and the stretches are read through it.

The index is an FM-index: the Burrows-Wheeler transform of the shard's words
in a wavelet matrix of packed bits. Backward search extends a match to the left
one word at a time. A window is searched from its end; as soon as the words read
so far occur in no earlier document, no window that holds them can match, and
the search moves past them. So text that doesn't repeat is left after a few
words, and intervals that reach the whole window are reported.

Edge cases: null, empty and short texts keep everything; equal documents keep
only the one with the smallest number whole; repeats inside one document don't
count; an empty table gives an empty result. Other columns are kept by
:func:`without_repeated_passages`.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pairscore.llm import repeats, texts
from pairscore.llm.inputs import documents

WINDOW = 50


def _read(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    words = texts.Words(*texts.text_bytes(column))
    return words.hashes(), words.first


KIND = repeats.Kind(read=_read, window=WINDOW, anchor=16, within=False)


class Index:
    """An FM-index over word numbers (0 separates stretches) that also tells the
    smallest document in a range of suffixes."""

    def __init__(self, text: np.ndarray, document: np.ndarray):
        n = len(text)
        rank, reach = text.astype(np.int64), 1
        while reach < WINDOW:  # order the suffixes by their first words, twice as many each time
            after = np.zeros(n, dtype=np.int64)
            after[: n - reach] = rank[reach:] + 1
            rank = np.unique(rank * (n + 2) + after, return_inverse=True)[1]
            reach *= 2
            if reach * 2 >= WINDOW > reach:
                self.matched_until = self._matched_until(rank, reach, document)
        suffixes = np.argsort(rank, kind="stable")
        self.n = n
        self.before = np.searchsorted(np.sort(text), np.arange(text.max() + 2))
        last = text[suffixes - 1]
        self.levels = []
        for bit in reversed(range(max(1, int(text.max()).bit_length()))):
            ones = (last >> bit) & 1
            packed = np.packbits(np.pad(ones.astype(np.uint8), (0, 64 + -n % 64)), bitorder="little").view(np.uint64)
            counts = np.concatenate([[0], np.cumsum(np.bitwise_count(packed), dtype=np.int64)])
            zeros = n - int(ones.sum())
            self.levels.append((bit, packed, counts, zeros))
            last = np.concatenate([last[ones == 0], last[ones == 1]])
        self.heads = self._follow(np.arange(text.max() + 1), np.zeros(text.max() + 1, dtype=np.int64))
        self.lowest = [document[suffixes]]
        while 2 << (len(self.lowest) - 1) <= n:
            half = 1 << (len(self.lowest) - 1)
            self.lowest.append(np.minimum(self.lowest[-1][:-half], self.lowest[-1][half:]))

    @staticmethod
    def _matched_until(rank: np.ndarray, reach: int, document: np.ndarray) -> np.ndarray:
        """For every place, the next one whose window is in no smaller document.

        A window is known by the ranks of its first and its last words.
        """
        after = np.zeros(len(rank), dtype=np.int64)
        after[: len(rank) - (WINDOW - reach)] = rank[WINDOW - reach :] + 1
        names = np.unique(rank * (len(rank) + 2) + after, return_inverse=True)[1]
        smallest = np.full(names.max() + 1, np.iinfo(np.int64).max)
        np.minimum.at(smallest, names, document)
        stops = np.where(smallest[names] < document, len(rank), np.arange(len(rank)))
        return np.minimum.accumulate(stops[::-1])[::-1]

    def _follow(self, word: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Positions ``at`` carried down the wavelet matrix along each word's bits."""
        for bit, packed, counts, zeros in self.levels:
            block, inside = at >> 6, (at & 63).astype(np.uint64)
            ones = counts[block] + np.bitwise_count(packed[block] & ((np.uint64(1) << inside) - np.uint64(1)))
            at = np.where((word >> bit) & 1, zeros + ones, at - ones)
        return at

    def extend(self, word: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The suffixes that start with ``word`` followed by those from low to high."""
        shift = self.before[word] - self.heads[word]
        return self._follow(word, low) + shift, self._follow(word, high) + shift

    def smallest_document(self, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        level = np.frexp((high - low).astype(np.float64))[1] - 1
        result = np.empty(len(low), dtype=np.int64)
        for k in np.unique(level):
            mine = level == k
            table = self.lowest[k]
            result[mine] = np.minimum(table[low[mine]], table[high[mine] - (1 << int(k))])
        return result


def match(stretches: pa.Table) -> pa.Table:
    """Windows of a shard's stretches that also start in a smaller document."""
    parts = [np.frombuffer(x.as_buffer(), np.uint64) for x in stretches.column("symbols").combine_chunks()]
    ids, starts = stretches.column("doc_id").to_numpy(), stretches.column("start").to_numpy()
    lengths = np.array([len(x) + 1 for x in parts])
    first = np.cumsum(lengths) - lengths
    text = np.zeros(lengths.sum(), dtype=np.int64)
    inside = np.ones(len(text), dtype=bool)
    inside[first + lengths - 1] = False
    text[inside] = np.unique(np.concatenate(parts), return_inverse=True)[1] + 1
    index = Index(text, np.repeat(ids, lengths))

    found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
    which = np.arange(len(parts))
    window, stop = first.copy(), first + lengths - 1
    at, low, high = window + WINDOW, np.zeros(len(parts), np.int64), np.full(len(parts), index.n)
    while len(which):
        at = at - 1
        low, high = index.extend(text[at], low, high)
        occurs = high > low
        occurs[occurs] = index.smallest_document(low[occurs], high[occurs]) < ids[which[occurs]]
        whole = occurs & (at == window)
        # A match is followed to the right as far as it goes.
        beyond = np.minimum(index.matched_until[window], stop[which] - WINDOW + 1)
        if whole.any():
            found.append((which[whole], window[whole], beyond[whole] - window[whole]))
        again = whole | ~occurs
        window = np.where(whole, beyond, np.where(occurs, window, at + 1))
        at, low, high = np.where(again, window + WINDOW, at), np.where(again, 0, low), np.where(again, index.n, high)
        going = window + WINDOW <= stop[which]
        if not going.all():
            which, window, at, low, high = which[going], window[going], at[going], low[going], high[going]
    who, where, n = (np.concatenate(x) for x in zip(*found)) if found else (np.zeros(0, np.int64),) * 3
    return pa.table({"doc_id": ids[who], "start": starts[who] + where - first[who], "n": n})


def _kept(batches: Iterator[pa.RecordBatch], make) -> Iterator[pa.RecordBatch]:
    """Call ``make`` with each batch, its texts' kept words joined by a space,
    their numbers of words, and of removed words."""
    for batch in texts.chunks(batches):
        data, offsets = texts.text_bytes(batch.column("text"))
        words = texts.Words(data, offsets)
        gone = repeats.covered_symbols((batch.column("starts"), batch.column("ns")), words.first, WINDOW)
        removed = texts.per_document(gone, words.first)
        raw = data.tobytes()
        kept = []
        for d in range(batch.num_rows):
            if removed[d]:
                mine = np.flatnonzero(~gone[words.first[d] : words.first[d + 1]]) + words.first[d]
                kept.append(b" ".join([raw[a:b] for a, b in zip(words.starts[mine], words.ends[mine])]))
            else:
                kept.append(b" ".join(raw[offsets[d] : offsets[d + 1]].split()))
        yield make(batch, kept, words.counts, removed)


def report(docs: DataFrame) -> DataFrame:
    """Per document: its words, the removed ones, and a digest of the rest."""
    spans = repeats.repeated_windows(docs, KIND, match)
    rows = repeats.with_rows(docs.select("doc_id", "text"), spans, "left").select("doc_id", "text", "starts", "ns")

    def make(batch: pa.RecordBatch, kept: list[bytes], n_words: np.ndarray, removed: np.ndarray) -> pa.RecordBatch:
        digests = pa.array([hashlib.sha256(x).hexdigest() for x in kept], pa.string())
        return pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(n_words), pa.array(removed), digests], names=["doc_id", "n_words", "n_removed", "kept_sha256"])

    return rows.mapInArrow(lambda batches: _kept(batches, make), "doc_id long, n_words long, n_removed long, kept_sha256 string")


def without_repeated_passages(docs: DataFrame) -> DataFrame:
    """The documents with repeated passages cut out of their texts.

    Texts without such passages stay as they are; in the others, the kept words
    are joined by one space. Documents of which nothing is left are dropped.
    """
    spans = repeats.repeated_windows(docs, KIND, match)
    rows, names = repeats.with_rows(docs, spans, "left").drop("of_doc"), docs.columns

    def make(batch: pa.RecordBatch, kept: list[bytes], n_words: np.ndarray, removed: np.ndarray) -> pa.RecordBatch:
        old = batch.column("text").to_pylist()
        new = pa.array([k.decode() if n else t for k, n, t in zip(kept, removed, old)], pa.string())
        batch = batch.set_column(batch.schema.get_field_index("text"), "text", new)
        return batch.select(names).filter(pa.array((removed == 0) | (removed < n_words)))

    return rows.mapInArrow(lambda batches: _kept(batches, make), docs.schema)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What removing repeated passages does to the ``documents`` table."""
    return report(documents(spark, data_dir))
