"""Ranked lexical search of all documents by Block-Max MaxScore.

The index holds one row per shard, a few megabytes of neighbouring documents:
for every term the documents that hold it, in blocks of 64, packed into as few
bytes as a block needs. Each block also states its highest count of the term and
its shortest document, which bound what the term can add to a score there.

A search visits the shards in the tasks that read them. While it has ten
documents for a query, the lowest of their scores is the floor that others must
reach. Terms whose bounds together stay below the floor are optional: no document
scores enough by them alone, so only the lists of the other terms are walked.
The block bounds of the optional terms then rule out most documents found, and
only the blocks that can still matter are unpacked. Every task keeps its ten best
documents of a query, and Spark ranks those of all tasks.

Terms are compared by a 64-bit hash, which is exact up to eight bytes. Scores are
64-bit integers, so they are the same in any order of adding.

Edge cases: a null text or one without a term holds nothing and doesn't count as a
document; rows without ``doc_id`` are left out; repeated rows are documents of their
own; rows of one ``item_id`` are one query with the terms of all; a query without
known terms finds nothing; empty tables give an empty result; other columns are
ignored.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pairscore.llm import texts
from pairscore.llm.inputs import benchmark, documents
from pairscore.sources.storage import save_table

#: Documents returned for each query.
BEST = 10
#: Documents in a block of a list.
BLOCK = 64
#: Queries that are sent to the tasks at once; more are searched in turn.
QUERIES = 10_000

_TERM = np.zeros(256, dtype=bool)
_TERM[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True

_SHARD = (
    "n_docs long, n_terms long, doc_ids binary, lengths binary, terms binary, sizes binary,"
    " first binary, most binary, shortest binary, doc_bytes binary, count_bytes binary, docs binary, counts binary"
)
_FOUND = "item_id long, doc_id long, score long"


def _schema(columns: str) -> pa.Schema:
    kinds = {"long": pa.int64(), "binary": pa.binary()}
    return pa.schema([(name, kinds[kind]) for name, kind in (column.split() for column in columns.split(","))])


def terms_of(column: pa.Array) -> texts.Words:
    """The terms of a batch of texts: runs of letters, digits and all characters
    beyond ASCII, with A to Z in lower case."""
    data, offsets = texts.text_bytes(column)
    return texts.Words(np.where(_TERM[data], texts.lower_ascii(data), np.uint8(32)), offsets)


def _pack(values: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The values of every block in as few bytes each as its highest value needs."""
    if not len(values):
        return np.zeros(0, dtype=np.uint8), np.zeros(0, dtype=np.uint8)
    highest = np.maximum.reduceat(values, starts)
    widths = (1 + (highest > 0xFF) + (highest > 0xFFFF) + (highest > 0xFFFFFF)).astype(np.uint8)
    each = np.repeat(widths, np.diff(starts, append=len(values)))
    at = np.cumsum(each, dtype=np.int64) - each
    packed = np.zeros(int(each.sum(dtype=np.int64)), dtype=np.uint8)
    for k in range(int(widths.max())):
        wide = each > k
        packed[at[wide] + k] = values[wide] >> (8 * k) & 0xFF
    return packed, widths


def _unpack(packed: np.ndarray, starts: np.ndarray, widths: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The values of some blocks, one after the other."""
    each = np.repeat(widths, counts)
    within = np.arange(len(each)) - np.repeat(np.cumsum(counts) - counts, counts)
    at = np.repeat(starts, counts) + within * each
    values = packed[at].astype(np.int64)
    for k in range(1, int(widths.max(initial=1))):
        wide = each > k
        values[wide] |= packed[at[wide] + k].astype(np.int64) << (8 * k)
    return values


def _index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in texts.chunks(batches):
        words = terms_of(batch.column("text"))
        terms, term = np.unique(words.hashes(), return_inverse=True)
        # Postings in order of term and document, with the count of the term.
        key, tf = np.unique(term * batch.num_rows + words.document(), return_counts=True)
        term, doc = np.divmod(key, batch.num_rows)
        sizes = np.bincount(term, minlength=len(terms))
        rank = np.arange(len(key)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        starts = np.flatnonzero(rank % BLOCK == 0)
        first = doc[starts]
        docs, doc_bytes = _pack(doc - np.repeat(first, np.diff(starts, append=len(key))), starts)
        counts, count_bytes = _pack(tf, starts)
        ends = (np.maximum.reduceat(tf, starts), np.minimum.reduceat(words.counts[doc], starts)) if len(key) else (tf, tf)
        arrays = {
            "doc_ids": batch.column("doc_id").to_numpy(zero_copy_only=False).astype("<i8"), "lengths": words.counts.astype("<i8"),
            "terms": terms.astype("<u8"), "sizes": sizes.astype("<i4"), "first": first.astype("<i4"), "most": ends[0].astype("<i8"),
            "shortest": ends[1].astype("<i8"), "doc_bytes": doc_bytes, "count_bytes": count_bytes, "docs": docs, "counts": counts,
        }
        yield texts.record_batch(
            _schema(_SHARD), n_docs=[int((words.counts > 0).sum())], n_terms=[len(words)], **{name: [a.tobytes()] for name, a in arrays.items()}
        )


def index(docs: DataFrame) -> DataFrame:
    """The saved index of all documents, one row per shard."""
    return save_table(docs.where("doc_id IS NOT NULL").select("doc_id", "text").mapInArrow(_index, _SHARD), "search-index")


class Corpus:
    """Documents and terms of the whole corpus, which set what a term adds to a score."""

    def __init__(self, n_docs: int, n_terms: int):
        self.n_docs, self.n_terms = n_docs, n_terms

    def weight(self, df: int) -> int:
        return math.floor(1000 * math.log((2 * self.n_docs + 2) / (2 * df + 1)))

    def damping(self, lengths: np.ndarray) -> np.ndarray:
        """Longer documents need more occurrences for the same score."""
        if len(lengths) and 90 * int(lengths.max()) * self.n_docs >= 2**63:
            lengths = lengths.astype(object)
        return (10 + 90 * lengths * self.n_docs // max(self.n_terms, 1)).astype(np.int64)


def _share(tf: np.ndarray, damping: np.ndarray) -> np.ndarray:
    """What a term of weight 1 adds to the score of a document."""
    return 1_000_000_000 * tf // (1000 * tf + 8 * damping)


class Shard:
    """The lists of one shard. A list is the number of its term in the shard."""

    def __init__(self, row: dict[str, bytes], corpus: Corpus):
        read = lambda name, kind: np.frombuffer(row[name], dtype=kind)
        self.doc_ids, self.terms = read("doc_ids", "<i8"), read("terms", "<u8")
        self.damping = corpus.damping(read("lengths", "<i8"))
        self.first = read("first", "<i4")
        self.packed = [(read(name, "u1"), read(f"{name[:-1]}_bytes", "u1")) for name in ("docs", "counts")]
        sizes = read("sizes", "<i4").astype(np.int64)
        blocks = -(-sizes // BLOCK)
        self.blocks = np.concatenate([[0], np.cumsum(blocks)])
        self.counts = np.full(self.blocks[-1], BLOCK)
        self.counts[self.blocks[1:] - 1] = sizes - (blocks - 1) * BLOCK
        self.starts = [np.cumsum(widths * self.counts) - widths * self.counts for _, widths in self.packed]
        self.bounds = _share(read("most", "<i8"), corpus.damping(read("shortest", "<i8")))
        self.bound = np.maximum.reduceat(self.bounds, self.blocks[:-1]) if len(sizes) else self.bounds
        self.walked: dict[int, tuple[np.ndarray, np.ndarray]] = {}

    def find(self, terms: np.ndarray) -> np.ndarray:
        """The list of every term, or -1."""
        if not len(self.terms):
            return np.full(len(terms), -1)
        at = np.minimum(np.searchsorted(self.terms, terms), len(self.terms) - 1)
        return np.where(self.terms[at] == terms, at, -1)

    def unpack(self, blocks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The documents of some blocks and what the term adds to each."""
        counts = self.counts[blocks]
        docs, tf = (_unpack(data, starts[blocks], widths[blocks], counts) for (data, widths), starts in zip(self.packed, self.starts))
        docs += np.repeat(self.first[blocks], counts)
        return docs, _share(tf, self.damping[docs])

    def walk(self, term: int) -> tuple[np.ndarray, np.ndarray]:
        """A whole list; several queries may need it."""
        if term not in self.walked:
            self.walked[term] = self.unpack(np.arange(self.blocks[term], self.blocks[term + 1]))
        return self.walked[term]

    def block_of(self, term: int, docs: np.ndarray) -> np.ndarray:
        """The block of the list that would hold each document, or -1."""
        begin, end = self.blocks[term], self.blocks[term + 1]
        at = np.searchsorted(self.first[begin:end], docs, side="right") - 1
        return np.where(at < 0, -1, begin + at)

    def search(self, terms: np.ndarray, weights: np.ndarray, floor: int) -> tuple[np.ndarray, np.ndarray]:
        """Documents that score at least ``floor``, and their scores."""
        lists = self.find(terms)
        lists, weights = lists[lists >= 0], weights[lists >= 0]
        most = self.bound[lists] * weights
        order = np.argsort(most, kind="stable")
        lists, weights, most = lists[order], weights[order], np.cumsum(most[order])
        optional = int(np.searchsorted(most, floor))
        score = np.zeros(len(self.doc_ids), dtype=np.int64)
        for term, weight in zip(lists[optional:], weights[optional:]):
            docs, share = self.walk(int(term))
            score[docs] += weight * share
        found = np.flatnonzero(score)
        for k in range(optional - 1, -1, -1):
            found = found[score[found] + most[k] >= floor]
            if not len(found):
                break
            block = self.block_of(lists[k], found)
            bound = np.where(block < 0, 0, self.bounds[block]) * weights[k]
            possible = score[found] + bound + (most[k - 1] if k else 0) >= floor
            found, block = found[possible], block[possible]
            needed = np.unique(block[block >= 0])
            if len(needed):
                docs, share = self.unpack(needed)
                at = np.minimum(np.searchsorted(docs, found), len(docs) - 1)
                score[found] += np.where(docs[at] == found, share[at], 0) * weights[k]
        found = found[score[found] >= floor]
        return self.doc_ids[found], score[found]


def _shards(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for k in range(batch.num_rows):
            yield {name: batch.column(name)[k].as_py() for name in batch.schema.names}


def _frequencies(shards: DataFrame, terms: np.ndarray) -> dict[int, int]:
    """In how many documents each of the ``terms`` occurs."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(terms), dtype=np.int64)
        for row in _shards(batches):
            own, sizes = np.frombuffer(row["terms"], dtype="<u8"), np.frombuffer(row["sizes"], dtype="<i4")
            if len(own):
                at = np.minimum(np.searchsorted(own, terms), len(own) - 1)
                total += np.where(own[at] == terms, sizes[at], 0)
        held = np.flatnonzero(total)
        yield texts.record_batch(_schema("term long, df long"), term=held, df=total[held])

    counted = shards.select("terms", "sizes").mapInArrow(run, "term long, df long").groupBy("term").agg(F.sum("df").alias("df"))
    return {int(terms[row.term]): row.df for row in counted.collect()}


def _search(shards: DataFrame, queries: dict[int | None, list[int]], corpus: Corpus, best: int) -> DataFrame:
    """Each task's best documents for every query."""
    terms = np.unique(np.array([term for query in queries.values() for term in query], dtype=np.uint64))
    weights = {term: corpus.weight(df) for term, df in _frequencies(shards, terms).items()}
    known = []
    for item, query in queries.items():
        held = [term for term in query if weights.get(term)]
        if held:
            known.append((item, np.array(held, dtype=np.uint64), np.array([weights[term] for term in held], dtype=np.int64)))
    asked = shards.sparkSession.sparkContext.broadcast(known)  # at most QUERIES of them

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        nothing = np.zeros(0, dtype=np.int64)
        found = [(nothing, nothing)] * len(asked.value)
        for row in _shards(batches):
            shard = Shard(row, corpus)
            for k, (_, terms, weights) in enumerate(asked.value):
                ids, scores = found[k]
                more_ids, more_scores = shard.search(terms, weights, int(scores[-1]) if len(scores) == best else 1)
                if len(more_ids):
                    ids, scores = np.concatenate([ids, more_ids]), np.concatenate([scores, more_scores])
                    order = np.lexsort([ids, -scores])[:best]
                    found[k] = ids[order], scores[order]
        for (item, _, _), (ids, scores) in zip(asked.value, found):
            yield texts.record_batch(_schema(_FOUND), item_id=[item] * len(ids), doc_id=ids, score=scores)

    return shards.mapInArrow(run, _FOUND)


def _query_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in texts.chunks(batches):
        words = terms_of(batch.column("text"))
        item = batch.column("item_id").take(pa.array(words.document()))
        yield texts.record_batch(_schema("item_id long, term long"), item_id=item, term=words.hashes().view(np.int64))


def search(shards: DataFrame, items: DataFrame, best: int = BEST, at_once: int = QUERIES) -> DataFrame:
    """The ``best`` documents of an :func:`index` for the text of every item:
    ``item_id, rank, doc_id, score``, equal scores by ``doc_id``."""
    n_docs, n_terms = shards.agg(F.sum("n_docs"), F.sum("n_terms")).first()
    corpus = Corpus(n_docs or 0, n_terms or 0)
    asked = items.select("item_id", "text").mapInArrow(_query_terms, "item_id long, term long").groupBy("item_id").agg(F.collect_set("term").alias("terms"))
    asked = save_table(asked, "search-queries")
    parts = -(-asked.count() // at_once) or 1
    found = None
    for part in range(parts):
        rows = asked.where(F.pmod(F.xxhash64("item_id"), F.lit(parts)) == part).collect()
        queries = {row.item_id: [term % 2**64 for term in row.terms] for row in rows}
        hits = save_table(_search(shards, queries, corpus, best), "search-hits")
        found = hits if found is None else found.unionByName(hits)
    by_score = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    ranked = found.withColumn("rank", F.row_number().over(by_score)).where(F.col("rank") <= best)
    return ranked.select("item_id", "rank", "doc_id", "score")


def benchmark_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents of the ``documents`` table that rank highest for each benchmark item."""
    return search(index(documents(spark, data_dir)), benchmark(spark, data_dir))
