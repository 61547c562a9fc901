"""Finding long passages that repeat anywhere in a corpus.

Both removal of repeated substrings and of repeated word windows ask the same:
which windows of a fixed length also start earlier? This module narrows the
corpus down to the few places where that is in question, and leaves those to a
matcher that sees them in shards of bounded size.

Every window contains the short run of symbols with the smallest hash in it,
its anchor. Neighbouring windows with one anchor form a stretch. Equal windows
have equal anchors, so:

* an anchor that occurs once is done, which settles nearly all of the corpus;
* a stretch that is equal to an earlier one as a whole is covered as a whole,
  which settles the inside of all copies however many there are;
* the first of each group of equal stretches meets the other different
  stretches of its anchor in a shard, and the matcher compares their windows.

An anchor with more different stretches than a shard may hold (a short passage
in very many documents) has its windows aggregated by hash instead, so no
group has to fit into one task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pairscore.llm import texts
from pairscore.sources.storage import save_table

#: Symbols of stretches in a shard, and different stretches of one anchor that a
#: matcher compares.
SHARD_SYMBOLS = 1 << 20
ANCHOR_STRETCHES = 2000

_ODD = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


class PrefixHashes:
    """Polynomial hashes of every run of symbols in constant time."""

    def __init__(self, symbols: np.ndarray):
        n = len(symbols)
        powers = np.full(n + 1, _ODD, dtype=np.uint64)
        back = np.full(n + 1, _INVERSE, dtype=np.uint64)
        powers[0] = back[0] = 1
        np.cumprod(powers, out=powers)
        self.back = np.cumprod(back)
        self.total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(symbols * powers[:n], dtype=np.uint64)])

    def __call__(self, start: np.ndarray | slice, stop: np.ndarray | slice) -> np.ndarray:
        return texts.mix((self.total[stop] - self.total[start]) * self.back[start])


@dataclass(frozen=True)
class Kind:
    """What the symbols of a text are and when a window counts as repeated."""

    #: Symbols (64-bit) of all texts of a column, and each text's offsets.
    read: Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]
    window: int
    anchor: int
    #: Whether an earlier place in the same document counts, or only another document.
    within: bool


def _smallest(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every run of ``width`` values."""
    reach = 1
    while reach * 2 <= width:
        values = np.minimum(values[:-reach], values[reach:])
        reach *= 2
    return np.minimum(values[: len(values) - (width - reach)], values[width - reach :]) if reach < width else values


def stretches(symbols: np.ndarray, offsets: np.ndarray, kind: Kind) -> dict[str, np.ndarray]:
    """Runs of windows with one anchor: document, first window, number of
    windows, hashes of the anchor and of the whole stretch, and whether the
    anchor comes twice in it."""
    n_windows = len(symbols) - kind.window + 1
    if n_windows <= 0:
        return {k: np.zeros(0, np.int64) for k in ("document", "start", "n")} | {k: np.zeros(0, np.uint64) for k in ("anchor", "whole")} | {"twice": np.zeros(0, bool)}
    hashes = PrefixHashes(symbols)
    width = kind.window - kind.anchor + 1
    grams = hashes(slice(0, len(symbols) - kind.anchor + 1), slice(kind.anchor, None))
    lowest = _smallest(grams, width)
    owner = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    inside = owner[:n_windows] == owner[kind.window - 1 :]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1] | (lowest[1:] != lowest[:-1])
    first = np.flatnonzero(begins)
    stops = inside.copy()
    stops[:-1] &= ~inside[1:] | (lowest[1:] != lowest[:-1])
    n = np.flatnonzero(stops) + 1 - first
    # An anchor that keeps returning is cut into stretches of bounded length.
    pieces = -(-n // width)
    piece = np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    n = np.minimum(np.repeat(n, pieces) - piece * width, width)
    first = np.repeat(first, pieces) + piece * width
    twice = np.repeat(pieces > 1, pieces)
    if kind.within:
        highest = ~_smallest(~np.concatenate([np.zeros(width - 1, np.uint64), np.where(inside, lowest, 0), np.zeros(width - 1, np.uint64)]), width)
        anchors = np.flatnonzero(grams == highest[: len(grams)])
        close = (grams[anchors[1:]] == grams[anchors[:-1]]) & (np.diff(anchors) < width)
        twice[np.searchsorted(first, np.maximum(anchors[1:][close] - width + 1, 0), side="right") - 1] = True
        twice[np.searchsorted(first, anchors[:-1][close], side="right") - 1] = True
    document = owner[first]
    return {
        "document": document, "start": first - offsets[document], "n": n, "anchor": lowest[first],
        "whole": hashes(first, first + n - 1 + kind.window), "twice": twice,
    }


def with_rows(docs: DataFrame, rows: DataFrame, how: str) -> DataFrame:
    """Join documents with one saved row for each of some of them.

    The rows hold arrays that grow with the texts, so both sides are shuffled
    and no process has to hold all rows.
    """
    return docs.join(rows.hint("merge"), F.col("doc_id") == F.col("of_doc"), how)


def _spans(rows: DataFrame) -> DataFrame:
    """Per document the starts and lengths of its runs; those that touch are merged."""
    ordered = Window.partitionBy("doc_id").orderBy("start")
    reached = F.max(F.col("start") + F.col("n")).over(ordered.rowsBetween(Window.unboundedPreceding, -1))
    marked = rows.withColumn("apart", F.coalesce(F.col("start") > reached, F.lit(True)).cast("long"))
    runs = marked.withColumn("run", F.sum("apart").over(ordered.rowsBetween(Window.unboundedPreceding, 0))).groupBy("doc_id", "run")
    merged = runs.agg(F.min("start").alias("start"), (F.max(F.col("start") + F.col("n")) - F.min("start")).alias("n"))
    pairs = F.sort_array(F.collect_list(F.struct("start", "n")))
    grouped = merged.groupBy(F.col("doc_id").alias("of_doc")).agg(pairs.alias("pairs"))
    return grouped.select("of_doc", F.col("pairs.start").alias("starts"), F.col("pairs.n").alias("ns"))


def repeated_windows(docs: DataFrame, kind: Kind, match: Callable[[pa.Table], pa.Table]) -> DataFrame:
    """Per document with repeated windows (``of_doc``): runs of such windows, as
    arrays of their first symbols and their numbers."""
    schema = "anchor long, whole long, doc_id long, start long, n long, twice boolean"

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in texts.chunks(batches):
            found = stretches(*kind.read(batch.column("text")), kind)
            ids = batch.column("doc_id").to_numpy()[found["document"]]
            yield pa.RecordBatch.from_arrays(
                [pa.array(x) for x in (found["anchor"].view(np.int64), found["whole"].view(np.int64), ids, found["start"], found["n"], found["twice"])],
                names=["anchor", "whole", "doc_id", "start", "n", "twice"],
            )

    every = docs.select("doc_id", "text").mapInArrow(find, schema)
    counts = every.groupBy("anchor").agg(F.count("*").alias("times"), F.max("twice").alias("again"))
    shared = counts.where("times > 1 or again").select(F.col("anchor").alias("shared"))
    met = save_table(every.join(shared, F.col("anchor") == F.col("shared")).drop("shared"), "repeat-stretches")

    # A stretch equal to an earlier one is covered; the first of each remains.
    firsts = met.groupBy("anchor", "whole").agg(F.min(F.struct("doc_id", "start", "n")).alias("first"), F.max("twice").alias("again"))
    firsts = save_table(firsts, "repeat-firsts")
    place = F.struct("doc_id", "start")
    earlier = F.struct("first.doc_id", "first.start") < place if kind.within else F.col("first.doc_id") < F.col("doc_id")
    named = firsts.select(F.col("anchor").alias("a"), F.col("whole").alias("w"), "first")
    sided = met.join(named, (F.col("anchor") == F.col("a")) & (F.col("whole") == F.col("w"))).drop("a", "w").withColumn("covered", earlier)
    sided = save_table(sided.drop("first"), "repeat-sided")
    covered = sided.where("covered").select("doc_id", "start", "n")

    different = firsts.groupBy(F.col("anchor").alias("a")).agg(F.count("*").alias("stretches"), F.max("again").alias("any_again"))
    open_ones = sided.where("not covered").join(different.where("stretches > 1" + (" or any_again" if kind.within else "")), F.col("anchor") == F.col("a"))
    in_question = save_table(open_ones.select("anchor", "stretches", "doc_id", "start", "n"), "repeat-open")
    size = in_question.agg(F.coalesce(F.sum(F.col("n") + kind.window), F.lit(0))).first()[0]
    shards = int(size) // SHARD_SYMBOLS + 1

    wanted = in_question.groupBy(F.col("doc_id").alias("of_doc")).agg(F.collect_list(F.struct("start", "n", "anchor", "stretches")).alias("wanted"))
    texts_of = with_rows(docs.select("doc_id", "text"), save_table(wanted, "repeat-wanted"), "inner").select("doc_id", "text", "wanted")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The symbols of each stretch in question."""
        for batch in texts.chunks(batches):
            symbols, offsets = kind.read(batch.column("text"))
            lists = batch.column("wanted")
            rows = lists.flatten()
            start, n, anchor, times = (rows.field(k).to_numpy() for k in range(4))
            document = np.repeat(np.arange(batch.num_rows), lists.value_lengths().to_numpy())
            at = offsets[document] + start
            raw = symbols.tobytes()
            parts = [raw[8 * a : 8 * b] for a, b in zip(at, at + n - 1 + kind.window)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(anchor), pa.array(times), pa.array(batch.column("doc_id").to_numpy()[document]), pa.array(start), pa.array(n), pa.array(parts, pa.binary())],
                names=["anchor", "stretches", "doc_id", "start", "n", "symbols"],
            )

    cuts = save_table(texts_of.mapInArrow(cut, "anchor long, stretches long, doc_id long, start long, n long, symbols binary"), "repeat-cuts")
    shard = F.pmod(F.xxhash64("anchor"), F.lit(shards)).alias("shard")
    few = cuts.where(F.col("stretches") <= ANCHOR_STRETCHES).select(shard, "doc_id", "start", "n", "symbols")
    matched = few.groupBy("shard").applyInArrow(match, "doc_id long, start long, n long")
    many = _by_window(cuts.where(F.col("stretches") > ANCHOR_STRETCHES), kind)
    return save_table(_spans(covered.unionByName(matched).unionByName(many)), "repeat-spans")


def _by_window(cuts: DataFrame, kind: Kind) -> DataFrame:
    """Repeated windows of very common anchors, by aggregating window hashes."""

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, start, n, symbols in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "start", "n", "symbols"))):
                hashed = PrefixHashes(np.frombuffer(symbols, np.uint64))(slice(0, n), slice(kind.window, None))
                yield pa.RecordBatch.from_arrays([pa.array(hashed.view(np.int64)), pa.array(np.full(n, ids)), pa.array(start + np.arange(n))], names=["hash", "doc_id", "start"])

    windows = cuts.select("doc_id", "start", "n", "symbols").mapInArrow(spread, "hash long, doc_id long, start long")
    first = windows.groupBy(F.col("hash").alias("h")).agg(F.min(F.struct("doc_id", "start")).alias("first"))
    earlier = F.col("first") < F.struct("doc_id", "start") if kind.within else F.col("first.doc_id") < F.col("doc_id")
    return windows.join(first, F.col("hash") == F.col("h")).where(earlier).select("doc_id", "start", F.lit(1).cast("long").alias("n"))


def covered_symbols(spans: tuple[pa.Array, pa.Array], offsets: np.ndarray, window: int) -> np.ndarray:
    """Whether each symbol lies in a repeated window."""
    starts, ns = spans
    document = np.repeat(np.arange(len(starts)), starts.value_lengths().fill_null(0).to_numpy())
    low = offsets[document] + starts.flatten().to_numpy()
    edges = np.zeros(offsets[-1] + 1, dtype=np.int64)
    np.add.at(edges, low, 1)
    np.add.at(edges, low + ns.flatten().to_numpy() - 1 + window, -1)
    return np.cumsum(edges[:-1]) > 0
