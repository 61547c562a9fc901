"""Flat-array views of text batches for use inside tasks.

Spark hands a task its rows as Arrow batches. These helpers look at the text
column of a batch as one byte array with document offsets, so splitting into
words, hashing words and hashing word windows are a few array operations for
all documents of a batch instead of a loop over rows.

A word is a maximal run of bytes outside space and U+0009 to U+000D. Those
bytes never occur inside a multi-byte UTF-8 character, so splitting bytes and
splitting characters agree. A null text has no bytes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Bytes of text handled at once; one longer document is handled alone.
CHUNK_BYTES = 4 << 20
#: And at most so many documents.
CHUNK_ROWS = 4096

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_KEEP = np.array([(1 << (8 * n)) - 1 for n in range(8)] + [2**64 - 1], dtype=np.uint64)
_MULTIPLY = np.uint64(0x9E3779B97F4A7C15)
_STEP = np.uint64(0xD6E8FEB86659FD93)


def chunks(batches: Iterator[pa.RecordBatch], column: str = "text", most: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches into slices of at most ``most`` bytes of text (one document at
    least) and :data:`CHUNK_ROWS` documents."""
    for batch in batches:
        if not batch.num_rows:
            continue
        ends = np.cumsum(_lengths(batch.column(batch.schema.get_field_index(column))))
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + most, side="right")))
            stop = min(stop, start + CHUNK_ROWS)
            yield batch.slice(start, stop - start)
            start = stop


def _lengths(column: pa.Array) -> np.ndarray:
    offsets = text_bytes(column)[1]
    return np.diff(offsets)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts, one after the other, and each text's offsets."""
    if column.null_count:
        column = column.fill_null("" if pa.types.is_string(column.type) or pa.types.is_large_string(column.type) else b"")
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    _, offset_buffer, data_buffer = column.buffers()
    offsets = np.frombuffer(offset_buffer, dtype=np.int64 if wide else np.int32)
    offsets = offsets[column.offset : column.offset + len(column) + 1].astype(np.int64)
    if data_buffer is None or offsets[-1] == offsets[0]:
        return np.zeros(0, dtype=np.uint8), offsets - offsets[0]
    return np.frombuffer(data_buffer, dtype=np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def lower_ascii(data: np.ndarray) -> np.ndarray:
    return _LOWER[data]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values; different values stay different."""
    values = values ^ (values >> np.uint64(32))
    values = values * _STEP
    values ^= values >> np.uint64(32)
    values *= _STEP
    values ^= values >> np.uint64(32)
    return values


class Words:
    """The words of a batch of texts.

    ``starts`` and ``ends`` are byte positions in ``data``; ``first[d]`` to
    ``first[d + 1]`` are the words of document ``d``.
    """

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        self.data = data
        self.offsets = offsets
        inside = ~_SPACE[data]
        if len(data):
            edge = np.zeros(len(data) + 1, dtype=bool)
            edge[offsets] = True
            begins = inside.copy()
            begins[1:] &= ~inside[:-1] | edge[1:-1]
            stops = inside.copy()
            stops[:-1] &= ~inside[1:] | edge[1:-1]
            self.starts = np.flatnonzero(begins)
            self.ends = np.flatnonzero(stops) + 1
        else:
            self.starts = self.ends = np.zeros(0, dtype=np.int64)
        self.inside = inside
        self.first = np.searchsorted(self.starts, offsets)
        self.counts = np.diff(self.first)

    def __len__(self) -> int:
        return len(self.starts)

    def document(self) -> np.ndarray:
        """The document number of every word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def hashes(self, data: np.ndarray | None = None) -> np.ndarray:
        """A 64-bit hash of every word's bytes.

        Eight bytes are read at a time, so words of up to eight bytes never
        collide with each other. ``data`` replaces the bytes hashed, such as
        their lower-case form.
        """
        data = self.data if data is None else data
        lengths = self.ends - self.starts
        padded = np.concatenate([data, np.zeros(8, dtype=np.uint8)])
        eight = np.ndarray((len(padded) - 7,), dtype="<u8", buffer=padded, strides=(1,))
        hashed = mix((eight[self.starts] & _KEEP[np.minimum(lengths, 8)]) ^ (lengths.astype(np.uint64) * _MULTIPLY))
        rest = np.flatnonzero(lengths > 8)
        at = 8
        while len(rest):
            if at > 256:  # few words are this long: hash each of them whole
                for word in rest:
                    hashed[word] = _long_hash(data[self.starts[word] : self.ends[word]])
                break
            left = lengths[rest] - at
            part = eight[self.starts[rest] + at] & _KEEP[np.minimum(left, 8)]
            hashed[rest] = mix(hashed[rest] * _MULTIPLY + part)
            at += 8
            rest = rest[left > 8]
        return hashed


def _long_hash(data: np.ndarray) -> int:
    import hashlib

    return int.from_bytes(hashlib.blake2b(data.tobytes(), digest_size=8).digest(), "little")


def windows(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash of every run of ``size`` consecutive words (across documents too:
    callers keep the runs that end inside their document)."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.zeros(0, dtype=np.uint64)
    total = hashes[:n].copy()
    for shift in range(1, size):
        total *= _MULTIPLY
        total += hashes[shift : shift + n]
    return mix(total)


def whole_windows(words: Words, size: int) -> np.ndarray:
    """For every word: whether ``size`` words starting there lie in its document."""
    last = np.repeat(words.first[1:], words.counts)
    return np.arange(len(words)) + size <= last


def per_document(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sums of ``values`` between consecutive positions in ``first``."""
    total = np.concatenate([[0], np.cumsum(values, dtype=np.int64 if values.dtype.kind in "biu" else np.float64)])
    return total[first[1:]] - total[first[:-1]]


def record_batch(schema: pa.Schema, **columns) -> pa.RecordBatch:
    """A batch of the given arrays in the schema's order and types."""
    arrays = []
    for field in schema:
        value = columns[field.name]
        if isinstance(value, (pa.Array, pa.ChunkedArray)):
            arrays.append(value.cast(field.type) if value.type != field.type else value)
        else:
            arrays.append(pa.array(value, type=field.type))
    return pa.RecordBatch.from_arrays(arrays, schema=schema)
