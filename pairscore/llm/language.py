"""Language identification for documents that may mix languages.

Every learned language has byte trigram frequencies. A document is seen as
words drawn from a mixture of languages: a word's likelihood under a language
is the product over its trigrams, and expectation-maximisation estimates the
language proportions. Which languages take part is decided by penalised
likelihood (BIC): starting from the single best language, the one whose words
the mixture explains worst is added while the gain in log-likelihood exceeds
the price of another parameter.

Trigram counts are taken from all training documents and added up per task,
so one small row for each language and task is shuffled. The documents are
then scored in one pass without a shuffle.

Edge cases: a null text or one without a letter has language ``und`` and
score 0; training documents need a language and a text; with nothing to learn
from, every document is ``und``. Repeated rows simply count again. Other
columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pairscore.llm import texts
from pairscore.llm.inputs import documents

UNKNOWN = "und"
#: Trigrams are hashed to so many cells.
CELLS = 1 << 14
#: Steps of expectation-maximisation for each tried set of languages.
STEPS = 8
#: A word tells at most this much (natural log) for or against a language.
MOST_PER_WORD = 12.0

_LETTER = np.zeros(256, dtype=bool)
_LETTER[65:91] = _LETTER[97:123] = True


def _trigrams(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The cell of the trigram around every byte; white space is one symbol, which
    also stands before and after every text."""
    low = texts.lower_ascii(data).astype(np.uint32)
    low[low < 33] = 32
    padded = np.concatenate([[32], low, [32]]).astype(np.uint32)
    before, after = padded[:-2].copy(), padded[2:].copy()
    filled = np.diff(offsets) > 0
    before[offsets[:-1][filled]] = after[offsets[1:][filled] - 1] = 32
    key = (before * np.uint32(65599) + low) * np.uint32(65599) + after
    key ^= key >> np.uint32(15)
    key *= np.uint32(0x2C1B3C6D)
    return (key >> np.uint32(18)).astype(np.int64)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals: dict[str, np.ndarray] = {}
    for batch in texts.chunks(batches):
        data, offsets = texts.text_bytes(batch.column("text"))
        cells = _trigrams(data, offsets)
        inside = texts.Words(data, offsets).inside
        langs = batch.column("lang").to_pylist()
        for lang in set(langs):
            mine = np.repeat(np.array([x == lang for x in langs]), np.diff(offsets)) & inside
            found = np.bincount(cells[mine], minlength=CELLS)
            totals[lang] = totals[lang] + found if lang in totals else found
    if totals:
        counts = pa.array([x.astype("<i8").tobytes() for x in totals.values()], pa.binary())
        yield pa.RecordBatch.from_arrays([pa.array(list(totals), pa.string()), counts], names=["lang", "counts"])


def _add_up(table: pa.Table) -> pa.Table:
    total = np.zeros(CELLS, dtype=np.int64)
    for counts in table.column("counts").to_pylist():
        total += np.frombuffer(counts, dtype="<i8")
    return pa.table({"lang": table.column("lang").slice(0, 1), "counts": pa.array([total.tobytes()], pa.binary())})


def learn(training: DataFrame) -> dict[str, np.ndarray]:
    """Log probabilities of the trigram cells for every language.

    Tasks add up their own counts first; a second level keeps the groups that
    are added up for one language small however many tasks there were.
    """
    kind = "lang string, counts binary"
    counts = training.select("text", "lang").mapInArrow(_count, kind)
    counts = counts.withColumn("part", F.spark_partition_id() % 64).groupBy("lang", "part").applyInArrow(_add_up, kind)
    rows = counts.groupBy("lang").applyInArrow(_add_up, kind).orderBy("lang").collect()  # one row for each language
    found = {row.lang: np.frombuffer(bytes(row.counts), dtype="<i8") for row in rows}
    return {lang: np.log((n + 0.5) / (n.sum() + 0.5 * CELLS)).astype(np.float32) for lang, n in found.items() if n.sum()}


def _fit(odds: np.ndarray, share: np.ndarray, first: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Expectation-maximisation for all documents at once.

    ``odds`` has a word's likelihood for each language, ``share`` the starting
    proportions; languages with share 0 stay out. Returns the proportions, the
    log-likelihoods, and how much better than the mixture each language
    explains the words on average.
    """
    starts = first[:-1]
    for step in range(STEPS + 1):
        total = np.maximum(np.einsum("wl,wl->w", odds, np.repeat(share, counts, axis=0)), 1e-30)
        ratio = np.add.reduceat(odds / total[:, None], starts, axis=0) / counts[:, None]
        if step < STEPS:
            share = share * ratio
            share /= share.sum(axis=1, keepdims=True)
    return share, np.add.reduceat(np.log(total), starts), ratio


def proportions(log_odds: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Language proportions of documents with ``counts`` words each (one at least).

    ``log_odds`` has a row for each word: its log-likelihood by language.
    """
    n_langs = log_odds.shape[1]
    first = np.concatenate([[0], np.cumsum(counts)])
    best = np.add.reduceat(log_odds, first[:-1], axis=0).argmax(axis=1)
    odds = np.exp(log_odds - log_odds.max(axis=1, keepdims=True))
    share = np.zeros((len(counts), n_langs), dtype=np.float32)
    share[np.arange(len(counts)), best] = 1
    if n_langs == 1:
        return share
    alone = np.maximum(odds[np.arange(len(odds)), np.repeat(best, counts)], 1e-30)
    likelihood = np.add.reduceat(np.log(alone), first[:-1])
    ratio = np.add.reduceat(odds / alone[:, None], first[:-1], axis=0) / counts[:, None]
    trying = np.arange(len(counts))
    while len(trying):
        # The language that the mixture lacks most; if none is above 1, no set does better.
        lacking = np.where(share[trying] > 0, 0, ratio[trying])
        new = lacking.argmax(axis=1)
        useful = lacking.max(axis=1) > 1
        trying, new = trying[useful], new[useful]
        if not len(trying):
            break
        words = np.concatenate([np.arange(first[d], first[d + 1]) for d in trying])
        mine = np.concatenate([[0], np.cumsum(counts[trying])])
        start = share[trying] * 0.9
        start[np.arange(len(trying)), new] = 0.1
        tried, reached, left = _fit(odds[words], start, mine, counts[trying])
        better = reached - likelihood[trying] > 0.5 * np.log(np.maximum(counts[trying], 2))
        trying = trying[better]
        share[trying], likelihood[trying], ratio[trying] = tried[better], reached[better], left[better]
    return share


def _has_letter(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    found = texts.per_document(_LETTER[data], offsets) > 0
    for d in np.flatnonzero(~found & (texts.per_document(data > 127, offsets) > 0)):
        found[d] = any(map(str.isalpha, data[offsets[d] : offsets[d + 1]].tobytes().decode(errors="replace")))
    return found


def identify(docs: DataFrame, model: dict[str, np.ndarray]) -> DataFrame:
    """Main language, its share of the words, and all languages found in every text."""
    langs = list(model)
    table = np.stack([model[x] for x in langs], axis=1) if langs else np.zeros((CELLS, 0), dtype=np.float32)
    shared = docs.sparkSession.sparkContext.broadcast(table)  # languages times cells, 64 KB each
    kinds = pa.schema([("doc_id", pa.int64()), ("lang_pred", pa.string()), ("score", pa.float64()), ("languages", pa.list_(pa.string()))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in texts.chunks(batches, most=texts.CHUNK_BYTES // 4):
            data, offsets = texts.text_bytes(batch.column("text"))
            words = texts.Words(data, offsets)
            readable = np.flatnonzero(_has_letter(data, offsets) & (words.counts > 0)) if langs else np.zeros(0, dtype=np.int64)
            pred, score = np.full(batch.num_rows, UNKNOWN, dtype=object), np.zeros(batch.num_rows)
            every: list[list[str]] = [[] for _ in pred]
            if len(readable):
                seen = np.flatnonzero(np.isin(words.document(), readable))
                cells = _trigrams(data, offsets)
                edges = np.stack([words.starts[seen], words.ends[seen]], axis=1).ravel()
                logs = np.zeros((len(seen), len(langs)), dtype=np.float32)
                for k in range(len(langs)):
                    by_byte = np.append(shared.value[:, k][cells], np.float32(0))
                    logs[:, k] = np.add.reduceat(by_byte, edges)[::2]
                logs = np.maximum(logs - logs.max(axis=1, keepdims=True), -MOST_PER_WORD)
                share = proportions(logs, words.counts[readable])
                main = share.argmax(axis=1)
                pred[readable] = np.array(langs, dtype=object)[main]
                score[readable] = share[np.arange(len(main)), main]
                for d, row in zip(readable, share > 0.01):
                    every[d] = [langs[k] for k in np.flatnonzero(row)]
            yield texts.record_batch(kinds, doc_id=batch.column("doc_id"), lang_pred=pred, score=np.clip(score, 0, 1), languages=every)

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, lang_pred string, score double, languages array<string>")


def held_out() -> Column:
    """Every fourth document, by a checksum of its number, is kept from training."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2


def identified_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document, learned from labelled ones that aren't held out."""
    docs = documents(spark, data_dir)
    model = learn(docs.where(~held_out() & F.col("lang").isNotNull() & F.col("text").isNotNull()))
    found = identify(docs, model)
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score", "languages")
