"""Mixing sources to target weights.

How many words of every source a training mix takes is fixed first: sources
share a multiple of the corpus by weight, and a source that would be repeated
too often stops at its cap, its excess going to the others.

The words are then dealt to output shards. The documents of a source stand in
a random but repeatable order and their words form one long line, passed more
than once where the target exceeds the source. The line is cut into blocks of
equally many words. A splitting tree decides which shard gets how many blocks
of which source: at every node the exact block counts are divided between the
two halves of its shards by a multivariate hypergeometric draw, as if the
blocks had been shuffled and dealt. A shard's draws depend only on the seed
and on the path to it, so every shard finds its own blocks without the others,
no shuffle of the whole corpus decides anything, and reruns agree. Inside a
shard, pieces of documents are ordered by a hash.

Edge cases: a null or empty text has no words and is never taken; a null
source is a source of its own and comes last; an empty table, or one without
words, gives an empty mix. Documents may repeat their text or carry other
columns; ``doc_id`` tells them apart.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pairscore.llm import texts
from pairscore.llm.inputs import documents
from pairscore.sources.storage import save_table

#: Weights of the sources in code point order, repeated as needed.
WEIGHTS = (3, 1, 2)
#: The mix holds this share of all words, and no source more than so many times.
SHARE = 1.5
MAX_PASSES = 2
#: Words in a block, and blocks in an output shard on average.
BLOCK_WORDS = 65536
SHARD_BLOCKS = 64
#: Documents whose order is worked out together.
BUCKET_DOCS = 1024
SEED = 17


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kinds = pa.schema([("doc_id", pa.int64()), ("source", pa.string()), ("size", pa.int64())])
    for batch in texts.chunks(batches):
        words = texts.Words(*texts.text_bytes(batch.column("text")))
        yield texts.record_batch(kinds, doc_id=batch.column("doc_id"), source=batch.column("source"), size=words.counts)


def sizes(docs: DataFrame) -> DataFrame:
    """Words of every whole text."""
    return docs.select("doc_id", "source", "text").mapInArrow(_count_words, "doc_id long, source string, size long")


def targets(sized: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = SHARE, passes: int = MAX_PASSES) -> DataFrame:
    """Per source its number (in code point order, null last), size and target.

    Sources fill up in the order of cap per weight: once those before it are
    full, a source is full too if its part of the rest reaches its cap. The
    windows run over one row for each source.
    """
    per_source = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    in_order = Window.orderBy(F.col("source").asc_nulls_last())
    number = (F.row_number().over(in_order) - 1).alias("source_no")
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.col("source_no") % len(weights) + 1).cast("int"))
    numbered = per_source.select("*", number).withColumn("weight", weight.cast("double"))
    numbered = numbered.withColumn("cap", F.col("source_size") * float(passes))
    everything = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    filling = Window.orderBy(F.col("cap") / F.col("weight"), "source_no")
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    here_on = filling.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    left = share * F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(before), F.lit(0.0))
    level = numbered.withColumn("level", left / F.sum("weight").over(here_on))
    # From the first source that isn't full on, all take that source's level.
    open_level = F.min(F.when(F.col("level") * F.col("weight") < F.col("cap"), F.struct(F.col("cap") / F.col("weight"), "level")))
    target = F.least("cap", F.coalesce(open_level.over(everything)["level"] * F.col("weight"), F.col("cap")))
    return level.select("source", "source_no", "source_size", target.alias("target"))


def _order_key() -> Column:
    return F.xxhash64("doc_id", F.lit(SEED))


def word_lines(sized: DataFrame, per_source: DataFrame) -> DataFrame:
    """Where each document's words stand in its source's line.

    Positions are sums over the documents before it in hash order: first over
    whole buckets of that order, then inside a bucket, so no task sorts a
    whole source.
    """
    n_buckets = sized.count() // BUCKET_DOCS + 1
    # The order key is a uniform hash: its upper 31 bits name the bucket.
    bucket = F.shiftright(F.shiftrightunsigned(F.col("key"), 33) * F.lit(n_buckets).cast("long"), 31)
    keyed = sized.where("size > 0").withColumn("key", _order_key()).withColumn("bucket", bucket)
    heads = keyed.groupBy("source", "bucket").agg(F.sum("size").alias("words"))
    so_far = Window.partitionBy("source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    heads = heads.select(
        F.col("source").alias("head_source"), F.col("bucket").alias("head_bucket"),
        F.coalesce(F.sum("words").over(so_far), F.lit(0)).alias("head"),
    )
    inside = Window.partitionBy("source", "bucket").orderBy("key", "doc_id").rowsBetween(Window.unboundedPreceding, -1)
    placed = keyed.withColumn("start", F.coalesce(F.sum("size").over(inside), F.lit(0)))
    placed = placed.join(heads, F.col("source").eqNullSafe(F.col("head_source")) & (F.col("bucket") == F.col("head_bucket")))
    known = per_source.select(F.col("source").alias("of_source"), "source_no", "source_size", "target")
    placed = placed.join(known, F.col("source").eqNullSafe(F.col("of_source")))
    return placed.select("doc_id", "source_no", "size", "source_size", "target", (F.col("start") + F.col("head")).alias("start"))


def split_blocks(counts: np.ndarray, shards: int, shard: int, seed: int = SEED) -> tuple[np.ndarray, np.ndarray]:
    """First block and number of blocks of every source in one shard.

    Walks the splitting tree from the root to the shard. Every node draws how
    many of its blocks go to its left half, with a generator seeded by the
    node, so all shards below it see the same draw.
    """
    first, counts = np.zeros_like(counts), counts.copy()
    low, high = 0, shards
    while high - low > 1:
        middle = (low + high) // 2
        total = int(counts.sum())
        draws = np.random.default_rng([seed, low, high])
        take = total * (middle - low) // (high - low)
        left = np.zeros_like(counts)
        for k, n in enumerate(counts):  # one source after the other, from what is left
            left[k] = draws.hypergeometric(n, total - n, take) if n and take else 0
            total, take = total - int(n), take - int(left[k])
        if shard < middle:
            counts, high = left, middle
        else:
            first, counts, low = first + left, counts - left, middle
    return first, counts


def deal_blocks(per_source: DataFrame, block_words: int = BLOCK_WORDS, shard_blocks: int = SHARD_BLOCKS) -> DataFrame:
    """One row for each block of the mix: its source, number and output shard."""
    quota = F.ceil(F.round("target") / block_words).cast("long")
    rows = per_source.select("source_no", quota.alias("blocks")).orderBy("source_no").collect()  # one row for each source
    counts = np.array([row.blocks or 0 for row in rows], dtype=np.int64)
    shards = max(1, -(-int(counts.sum()) // shard_blocks))

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for shard in batch["id"]:
                first, mine = split_blocks(counts, shards, int(shard))
                block = np.concatenate([np.arange(a, a + n) for a, n in zip(first, mine)] or [np.zeros(0, dtype=np.int64)])
                yield pd.DataFrame({"block_source": np.repeat(np.arange(len(mine)), mine), "block": block, "shard": shard})

    return per_source.sparkSession.range(shards).mapInPandas(deal, "block_source int, block long, shard long")


def mix_pieces(docs: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The mix as pieces of documents, with the sizes and targets it follows.

    A piece is ``n_words`` words of a document from its word ``from_word`` on,
    in output shard ``shard``. Most pieces are whole documents; one that lies
    across the edge of a block is cut there.
    """
    sized = save_table(sizes(docs), "mix-sizes")
    per_source = save_table(targets(sized), "mix-targets")
    lines = word_lines(sized, per_source)
    passes = lines.withColumn("pass", F.explode(F.sequence(F.lit(0), F.lit(MAX_PASSES - 1))))
    passes = passes.withColumn("at", F.col("start") + F.col("pass") * F.col("source_size"))
    passes = passes.withColumn("stop", F.least(F.col("at") + F.col("size"), F.round("target").cast("long"))).where("at < stop")
    cut = passes.withColumn("in_block", F.explode(F.expr(f"sequence(at div {BLOCK_WORDS}, (stop - 1) div {BLOCK_WORDS})")))
    low = F.greatest("at", F.col("in_block") * BLOCK_WORDS)
    high = F.least("stop", (F.col("in_block") + 1) * BLOCK_WORDS)
    pieces = cut.select("doc_id", "source_no", "in_block", "pass", (low - F.col("at")).alias("from_word"), (high - low).alias("n_words"))
    blocks = deal_blocks(per_source)
    dealt = pieces.join(blocks, (F.col("source_no") == F.col("block_source")) & (F.col("in_block") == F.col("block")))
    order = F.xxhash64("doc_id", "pass", "from_word", F.lit(SEED)).alias("shard_order")
    return dealt.select("shard", order, "doc_id", "from_word", "n_words"), sized, per_source


def _cut_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in texts.chunks(batches):
        data, offsets = texts.text_bytes(batch.column("text"))
        words = texts.Words(data, offsets)
        raw, pieces = data.tobytes(), []
        starts, counts = batch.column("from_word").to_numpy(), batch.column("n_words").to_numpy()
        for d, (start, n) in enumerate(zip(starts, counts)):
            if n == words.counts[d]:
                pieces.append(raw[offsets[d] : offsets[d + 1]].decode())
            else:
                at = words.first[d] + start
                pieces.append(raw[words.starts[at] : words.ends[at + n - 1]].decode())
        yield batch.set_column(batch.schema.get_field_index("text"), "text", pa.array(pieces, pa.string()))


def mixed_documents(docs: DataFrame) -> DataFrame:
    """The mix itself: shard, order in the shard, and the pieces with their text."""
    pieces, _, _ = mix_pieces(docs)
    texts_of = docs.select(F.col("doc_id").alias("of_doc"), "text", "lang", "source")
    rows = pieces.join(texts_of, F.col("doc_id") == F.col("of_doc")).drop("of_doc")
    return rows.mapInArrow(_cut_words, rows.schema)


def mix_report(docs: DataFrame) -> DataFrame:
    """Per document: its size, its source's size and target, and the words the
    mix takes of it, repeats counted."""
    pieces, sized, per_source = mix_pieces(docs)
    taken = pieces.groupBy(F.col("doc_id").alias("taken_doc")).agg(F.sum("n_words").alias("taken"))
    of = per_source.withColumnRenamed("source", "of_source")
    rows = sized.join(of, F.col("source").eqNullSafe(F.col("of_source")))
    rows = rows.join(taken, F.col("doc_id") == F.col("taken_doc"), "left")
    return rows.select("doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken"))


def mixture_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the mix takes of every document of the ``documents`` table."""
    return mix_report(documents(spark, data_dir))
