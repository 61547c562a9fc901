"""Near-duplicate documents by the Jaccard similarity of their word shingles.

Two documents are linked when at least 80% of their distinct five-word
shingles are common. If shingles are put in any fixed order, linked documents
share one among the first fifth of their shingles, their prefixes. So only
documents that meet in a prefix can be linked, and they must meet under every
order: one order finds the candidates with a join on prefix shingles, others
are applied to each pair, and only what passes all of them is compared exactly.
In between, a bitmap of each set bounds from below how many shingles a pair
doesn't share; most chance meetings end there and need no text.

Shingles that many documents share, such as those of a common passage, come
last in every order, so they rarely get into a prefix. They are found as
repeats inside a task's documents and added up. Which shingles are found
changes the work, never the result.

Texts with equal shingle sets are one class and are compared once. Inside a
group that shares a prefix shingle, all members are first compared with one
leader, the one with the least text of its own, and each document first with
one of its leaders. Only members that this leaves in different components are
compared with each other, and only where the shingle stands early enough in both
orders to leave room for what linked documents share. A large group of near
copies thus costs one comparison for each copy and shingle instead of all pairs.

Edge cases: a null text or one without words has an empty set and is linked
with nothing; a text with fewer words than a shingle has its whole sequence as
the only shingle; equal texts are linked; an empty table gives an empty
result. Other columns are ignored here and kept by :func:`first_of_each`.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pairscore.llm import texts
from pairscore.llm.components import components
from pairscore.llm.inputs import documents
from pairscore.sources.storage import save_table

SHINGLE = 5
#: Percentage of two documents' shingles that linked documents have in common.
PERCENT = 80
#: So many of the most widely shared shingles come last in the orders (2 MB).
COMMON = 1 << 18
#: Bits in a set's bitmap. Each shingle flips one, so two bitmaps differ in at
#: most as many bits as the sets in shingles.
BITS = 2048
#: Further orders that a pair must meet under.
ORDERS = (0x5851F42D4C957F2D, 0x14057B7EF767814F)


def shingle_sets(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of every text, ascending, and each text's offsets."""
    data, offsets = texts.text_bytes(column)
    words = texts.Words(data, offsets)
    hashes = words.hashes(texts.lower_ascii(data))
    document = words.document()
    runs = texts.windows(hashes, SHINGLE)
    whole = np.flatnonzero(texts.whole_windows(words, SHINGLE)[: len(runs)])
    keys, owner = runs[whole], document[whole]
    short = np.flatnonzero((words.counts > 0) & (words.counts < SHINGLE))
    if len(short):
        own = [texts.windows(hashes[words.first[d] : words.first[d + 1]], int(words.counts[d]))[0] ^ np.uint64(words.counts[d]) for d in short]
        keys, owner = np.concatenate([keys, np.array(own, dtype=np.uint64)]), np.concatenate([owner, short])
    order = np.argsort(keys)
    order = order[np.argsort(owner[order], kind="stable")]
    keys, owner = keys[order], owner[order]
    first = np.ones(len(keys), dtype=bool)
    first[1:] = (keys[1:] != keys[:-1]) | (owner[1:] != owner[:-1])
    keys, owner = keys[first], owner[first]
    return keys, np.searchsorted(owner, np.arange(len(column) + 1))


def _signatures(keys: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Two 64-bit sums over each set; equal sets have equal ones."""
    found = []
    for salt in ORDERS:
        total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(texts.mix(keys ^ np.uint64(salt)), dtype=np.uint64)])
        found.append((total[first[1:]] - total[first[:-1]]).view(np.int64))
    return found[0], found[1]


def _shared_here(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in texts.chunks(batches, most=2 * texts.CHUNK_BYTES):
        keys, first = shingle_sets(batch.column("text"))
        sizes = np.diff(first)
        _, distinct = np.unique(np.stack([sizes, *_signatures(keys, first)], axis=1), axis=0, return_index=True)
        once = np.zeros(len(sizes), dtype=bool)  # copies of a text say nothing about shared passages
        once[distinct] = True
        shingles, counts = np.unique(keys[np.repeat(once, sizes)], return_counts=True)
        often = counts > 1
        yield pa.RecordBatch.from_arrays([pa.array(shingles[often].view(np.int64)), pa.array(counts[often])], names=["shingle", "n"])


def common_shingles(docs: DataFrame) -> np.ndarray:
    """The most widely shared shingles, at most :data:`COMMON`, ascending."""
    counts = docs.select("text").mapInArrow(_shared_here, "shingle long, n long").groupBy("shingle").agg(F.sum("n").alias("n"))
    top = counts.where("n > 3").orderBy(F.desc("n"), "shingle").limit(COMMON).select("shingle").toPandas()
    return np.sort(top["shingle"].to_numpy(dtype=np.int64).view(np.uint64))


def _is_common(keys: np.ndarray, common: np.ndarray) -> np.ndarray:
    if not len(common):
        return np.zeros(len(keys), dtype=bool)
    return common[np.minimum(np.searchsorted(common, keys), len(common) - 1)] == keys


def _bitmaps(keys: np.ndarray, owner: np.ndarray, n: int) -> pa.Array:
    cells, flips = np.unique(owner * BITS + (texts.mix(keys) >> np.uint64(64 - 11)).astype(np.int64), return_counts=True)
    bits = np.zeros(n * BITS, dtype=bool)
    bits[cells[flips % 2 == 1]] = True
    return pa.FixedSizeBinaryArray.from_buffers(pa.binary(BITS // 8), n, [None, pa.py_buffer(np.packbits(bits))]).cast(pa.binary())


def prefix_length(sizes: np.ndarray) -> np.ndarray:
    return np.where(sizes > 0, sizes + (-PERCENT * sizes) // 100 + 1, 0)


def prefixes(docs: DataFrame, common: np.ndarray) -> DataFrame:
    """Every document's set size, signatures, bitmap, and prefix under the first order."""
    shared = docs.sparkSession.sparkContext.broadcast(common)
    kinds = pa.schema([("doc_id", pa.int64()), ("n", pa.int64()), ("sign_a", pa.int64()), ("sign_b", pa.int64()), ("bits", pa.binary()), ("prefix", pa.list_(pa.int64()))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in texts.chunks(batches):
            keys, first = shingle_sets(batch.column("text"))
            sizes = np.diff(first)
            owner = np.repeat(np.arange(len(sizes)), sizes)
            late = np.argsort(owner * 2 + _is_common(keys, shared.value), kind="stable")  # keys ascend inside
            place = np.arange(len(keys)) - first[owner]
            length = prefix_length(sizes)
            ends = np.concatenate([[0], np.cumsum(length)]).astype(np.int32)
            chosen = keys[late][place < length[owner]].view(np.int64)
            sign_a, sign_b = _signatures(keys, first)
            lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(chosen))
            yield texts.record_batch(kinds, doc_id=batch.column("doc_id"), n=sizes, sign_a=sign_a, sign_b=sign_b, bits=_bitmaps(keys, owner, len(sizes)), prefix=lists)

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, n long, sign_a long, sign_b long, bits binary, prefix array<long>")


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in texts.chunks(batches):
        keys, first = shingle_sets(batch.column("text"))
        raw = keys.tobytes()
        sets = pa.array([raw[8 * a : 8 * b] for a, b in zip(first[:-1], first[1:])], pa.binary())
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), sets], names=["id", "shingles"])


def linked(ours: np.ndarray, theirs: np.ndarray, common: np.ndarray) -> bool:
    """Whether two shingle sets meet in their prefixes under every order, and
    then have enough in common."""
    for salt in ORDERS:
        heads = []
        for keys in (ours, theirs):
            length = int(prefix_length(np.array(len(keys))))
            ranks = texts.mix(keys ^ np.uint64(salt)) >> np.uint64(1) | (_is_common(keys, common).astype(np.uint64) << np.uint64(63))
            heads.append(np.partition(ranks, length - 1)[:length])
        if not np.intersect1d(*heads).size:
            return False
    both = np.intersect1d(ours, theirs, assume_unique=True).size
    return 100 * both >= PERCENT * (len(ours) + len(theirs) - both)


def _may_be_linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs whose bitmaps differ in no more bits than linked sets may differ."""
    for batch in batches:
        x, y = (np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint64).reshape(-1, BITS // 64) for c in ("bits_a", "bits_b"))
        size = batch.column("n_a").to_numpy() + batch.column("n_b").to_numpy()
        apart = np.bitwise_count(x ^ y).sum(axis=1, dtype=np.int64)
        yield batch.select(["a", "b"]).filter(pa.array((100 + PERCENT) * apart <= (100 - PERCENT) * size))


def _verify(pairs: DataFrame, every: DataFrame, docs: DataFrame, common: np.ndarray) -> DataFrame:
    """The pairs that are linked."""
    shared = pairs.sparkSession.sparkContext.broadcast(common)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = [
                linked(np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64), shared.value)
                for x, y in zip(batch.column("ours"), batch.column("theirs"))
            ]
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    for side in ("a", "b"):
        pairs = pairs.join(every.select(F.col("doc_id").alias(side), F.col("n").alias(f"n_{side}"), F.col("bits").alias(f"bits_{side}")), side)
    likely = save_table(pairs.mapInArrow(_may_be_linked, "a long, b long"), "near-likely")
    # Candidates grow with the corpus, so they meet their texts in a shuffle.
    ids = likely.select(F.explode(F.array("a", "b")).alias("id")).distinct().hint("merge")
    texts_of = docs.select("doc_id", "text").join(ids, F.col("doc_id") == F.col("id"), "left_semi")
    sets = save_table(texts_of.mapInArrow(_sets, "id long, shingles binary"), "near-sets")
    ours = sets.select(F.col("id").alias("a"), F.col("shingles").alias("ours"))
    theirs = sets.select(F.col("id").alias("b"), F.col("shingles").alias("theirs"))
    both = likely.join(ours, "a").join(theirs, "b").select("a", "b", "ours", "theirs")
    return save_table(both.mapInArrow(run, "a long, b long"), "near-links")


def _may_meet(n: str, place: str, other_n: str, other_place: str) -> Column:
    """Whether two sets can be linked if this is the first shingle they share:
    all they have in common then stands from here on in both."""
    left = F.least(F.col(n) - F.col(place), F.col(other_n) - F.col(other_place))
    return (100 + PERCENT) * left >= PERCENT * (F.col(n) + F.col(other_n))


def _pairs(x: str, y: str) -> list[Column]:
    return [F.least(x, y).alias("a"), F.greatest(x, y).alias("b")]


def _apart(pairs: DataFrame, found: DataFrame) -> DataFrame:
    """The pairs that aren't yet in one component."""
    for side in ("a", "b"):
        of = found.select(F.col("node").alias(side), F.col("component").alias(f"in_{side}"))
        pairs = pairs.join(of, side, "left").withColumn(f"in_{side}", F.coalesce(f"in_{side}", side))
    return pairs.where("in_a <> in_b").select("a", "b")


def classes(docs: DataFrame) -> DataFrame:
    """Per document: its set size and the smallest document reachable by links."""
    common = common_shingles(docs)
    every = save_table(prefixes(docs, common), "near-prefixes")
    signed = ["n", "sign_a", "sign_b"]
    # One document stands for each set, the smallest. Aggregated tables are saved
    # before they are joined, so that a join can split a frequent key.
    firsts = save_table(every.where("n > 0").groupBy(*signed).agg(F.min("doc_id").alias("id")), "near-firsts")
    keyed = every.select(F.col("doc_id").alias("id"), "n", F.posexplode("prefix").alias("place", "shingle"))
    shared = save_table(keyed.groupBy("shingle").count().where("count > 1").select("shingle"), "near-shared")
    met = save_table(keyed.join(shared, "shingle").join(firsts.select("id"), "id", "left_semi"), "near-met")
    # The member with the fewest rarer shingles leads: it has the least text of its own.
    groups = met.groupBy("shingle").agg(F.count("*").alias("members"), F.min(F.struct("place", "id", "n")).alias("leader"))
    groups = save_table(groups.where("members > 1").select("shingle", "leader"), "near-groups")
    met = save_table(met.join(groups, "shingle"), "near-candidates")

    fits = _may_meet("n", "place", "leader.n", "leader.place") & (F.col("id") != F.col("leader.id"))
    led = save_table(met.where(fits).groupBy("id", "leader.id").agg(F.min("leader.place").alias("place")).toDF("id", "leader", "place"), "near-led")
    to_leader = led.select(*_pairs("id", "leader")).distinct()
    nearest = led.groupBy("id").agg(F.min(F.struct("place", "leader")).alias("first")).select(*_pairs("id", "first.leader")).distinct()
    links = _verify(nearest, every, docs, common)
    others = _apart(to_leader, components(links)).join(nearest, ["a", "b"], "left_anti")
    links = links.unionByName(_verify(others, every, docs, common))

    # Members that their leaders leave apart are compared with each other.
    found = components(links)
    placed = met.join(found, F.col("id") == F.col("node"), "left").select("shingle", "id", "n", "place", F.coalesce("component", "id").alias("component"))
    split = placed.groupBy("shingle").agg(F.count("*").alias("members"), F.min("component").alias("low"), F.max("component").alias("high"))
    apart = save_table(placed.join(split.where("members > 2 and low < high").select("shingle"), "shingle"), "near-apart")
    other = apart.select("shingle", *(F.col(c).alias(f"{c}_2") for c in ("id", "n", "place", "component")))
    rest = apart.join(other, "shingle").where((F.col("id") < F.col("id_2")) & (F.col("component") != F.col("component_2")) & _may_meet("n", "place", "n_2", "place_2"))
    rest = rest.select(F.col("id").alias("a"), F.col("id_2").alias("b")).distinct().join(to_leader, ["a", "b"], "left_anti")
    rest = save_table(rest, "near-rest")
    if not rest.isEmpty():
        found = components(links.unionByName(_verify(rest, every, docs, common)))

    whole = every.join(firsts.withColumnsRenamed({c: f"{c}_1" for c in signed}), [F.col(c) == F.col(f"{c}_1") for c in signed], "left")
    whole = whole.join(found, F.col("id") == F.col("node"), "left")
    return whole.select("doc_id", F.col("n").alias("n_shingles"), F.coalesce("component", "id", "doc_id").alias("component_id"))


def first_of_each(docs: DataFrame) -> DataFrame:
    """The first document of every class, with all its columns."""
    first = classes(docs).where("doc_id = component_id").select("doc_id")
    return docs.join(first, "doc_id", "left_semi")


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate classes of the ``documents`` table."""
    return classes(documents(spark, data_dir))
