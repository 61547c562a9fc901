"""Scoring documents with a gated recurrent language model.

The model reads a document word by word. A small gated recurrent unit carries
what it has read; from it come the probability of the next word's class and of
the word inside its class. Classes are runs of words of similar frequency, so
both softmaxes stay small. Words outside the model's vocabulary form a last
class, inside which a word's probability follows from its count in the
training texts. The state is carried from window to window, so a document's
score is the log probability of its complete text.

The corpus is encoded once: tasks number the words of a few megabytes of
documents and save the numbers together with that list of words. Counting
then shuffles each word once for each such part, not once for each occurrence.
The counts of the most frequent words are sent to every task; those of a part's
other words come back to it in a join when it is scored.

Training is truncated backpropagation in numpy, in every task on its own share
of a round's training documents from the same start; the replicas' weights are
averaged after each round, each weight summed in a grouped aggregation. Over all
rounds, each training document is read once.

Edge cases: a null or empty text is only the end token; repeated documents
count and are scored each time; without training documents every count is 0
and scores follow the untrained model; an empty table gives an empty result.
Other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pairscore.llm import texts
from pairscore.llm.inputs import documents
from pairscore.sources.storage import save_table

#: Words with weights of their own, words in a class, and the size of the state.
VOCABULARY = 2016
CLASS_WORDS = 48
STATE = 24
#: Words through which gradients flow back, and documents read side by side: while
#: training, and while scoring.
WINDOW = 16
LANES = 768
SCORED_LANES = 4096
#: Tokens between two weight updates, and tokens scored at once, if the documents
#: are long enough.
LEARNED_TOKENS = 1 << 12
SCORED_TOKENS = 1 << 14
#: Tokens of training documents that a task gathers before it reads them.
GATHERED = 1 << 22
#: Each training document trains the weights in one of so many rounds.
ROUNDS = 2
RATE = 0.02
#: Bytes of text encoded together.
PART_BYTES = 6 << 20
#: Words whose counts are sent to every task, 16 bytes each.
FREQUENT = 1 << 16

#: The end of a document is a token with a hash of its own.
END = 0x7E0D5C0FFEE51DE5


# --- the model -------------------------------------------------------------


class Model:
    """A gated recurrent unit with a class-factored softmax.

    Token ids below ``n_words`` have weights; ``n_words`` stands for all others.
    """

    def __init__(self, n_words: int, weights: dict[str, np.ndarray] | None = None):
        self.n_words = n_words
        self.n_classes = -(-n_words // CLASS_WORDS) + 1  # the last one: other words
        if weights is None:
            draws = np.random.default_rng(11)

            def small(*shape: int) -> np.ndarray:
                return (draws.standard_normal(shape) * 0.1).astype(np.float32)

            weights = {
                "read": small(n_words + 2, 3 * STATE),  # the last row starts a document
                "keep": small(STATE, 3 * STATE),
                "class": small(STATE, self.n_classes),
                "class_bias": np.zeros(self.n_classes, np.float32),
                "word": small(self.n_classes - 1, STATE, CLASS_WORDS),
                "word_bias": np.zeros((self.n_classes - 1, CLASS_WORDS), np.float32),
            }
            over = np.arange(CLASS_WORDS * (self.n_classes - 1)).reshape(-1, CLASS_WORDS) >= n_words
            weights["word_bias"][over] = -1e4  # places of the last class without a word
        self.weights = weights

    def start_from(self, counts: np.ndarray, other: float) -> None:
        """Set the biases to the words' frequencies, so training starts from them."""
        padded = np.zeros(CLASS_WORDS * (self.n_classes - 1))
        padded[: len(counts)] = counts + 0.5
        by_class = padded.reshape(-1, CLASS_WORDS)
        total = np.append(by_class.sum(axis=1), other + 0.5)
        self.weights["class_bias"] = np.log(total / total.sum()).astype(np.float32)
        self.weights["word_bias"] = np.where(by_class > 0, np.log(np.maximum(by_class, 1e-9) / total[:-1, None]), -1e4).astype(np.float32)

    def step(self, state: np.ndarray, read: np.ndarray) -> tuple[np.ndarray, tuple]:
        """The state after one more token, and what :meth:`backward` needs of the step.

        ``read`` holds the weights of the tokens read, one for each lane.
        """
        kept = state @ self.weights["keep"]
        gates = read[:, : 2 * STATE] + kept[:, : 2 * STATE]
        np.negative(gates, out=gates)
        np.exp(gates, out=gates)
        gates += 1
        np.reciprocal(gates, out=gates)
        reset, update = gates[:, :STATE], gates[:, STATE:]
        new = reset * kept[:, 2 * STATE :]
        new += read[:, 2 * STATE :]
        np.tanh(new, out=new)
        return new + update * (state - new), (state, reset, update, new, kept[:, 2 * STATE :])

    def log_probabilities(self, states: np.ndarray, tokens: np.ndarray, gradients: dict | None = None) -> np.ndarray:
        """Natural log probability of each token given the state before it.

        With ``gradients``, also adds those of the output weights to it, and
        that of the states under ``"states"``. Gradients of words are given for
        the classes read only, with their numbers.
        """
        w = self.weights
        group = np.where(tokens < self.n_words, tokens // CLASS_WORDS, self.n_classes - 1)
        logits = states @ w["class"] + w["class_bias"]
        logits -= logits.max(axis=1, keepdims=True)
        odds = np.exp(logits)
        total = odds.sum(axis=1)
        rows = np.arange(len(tokens))
        result = logits[rows, group] - np.log(total)
        if gradients is not None:
            wrong = odds / total[:, None]
            wrong[rows, group] -= 1
            gradients["class"] = states.T @ wrong
            gradients["class_bias"] = wrong.sum(axis=0)
            gradients["states"] = wrong @ w["class"].T
            used, inner, biases = [], [], []
        # In order of their class, the tokens of a class lie together.
        order = np.argsort(group, kind="stable")
        edges = np.searchsorted(group[order], np.arange(self.n_classes))
        states, tokens, sorted_result = states[order], tokens[order], result[order]
        to_states = gradients["states"][order] if gradients is not None else None
        for k in range(self.n_classes - 1):
            mine = slice(edges[k], edges[k + 1])
            if mine.start < mine.stop:
                odds = states[mine] @ w["word"][k]
                odds += w["word_bias"][k]
                odds -= odds.max(axis=1, keepdims=True)
                at = (rows[: len(odds)], tokens[mine] - k * CLASS_WORDS)
                sorted_result[mine] += odds[at]
                np.exp(odds, out=odds)
                total = odds.sum(axis=1)
                sorted_result[mine] -= np.log(total)
                if gradients is not None:
                    odds /= total[:, None]
                    odds[at] -= 1
                    used.append(k)
                    inner.append(states[mine].T @ odds)
                    biases.append(odds.sum(axis=0))
                    to_states[mine] += odds @ w["word"][k].T
        result[order] = sorted_result
        if gradients is not None:
            gradients["states"][order] = to_states
        if gradients is not None and used:
            gradients["word"], gradients["word_bias"] = (used, np.stack(inner)), (used, np.stack(biases))
        return result

    def backward(self, steps: list[tuple], before: np.ndarray, state_gradients: np.ndarray) -> dict[str, np.ndarray | tuple]:
        """Gradients of the recurrent weights through each window, last step first.

        ``before`` holds the tokens read in each step.
        """
        keep = self.weights["keep"].T
        state, reset, update, new, kept = (np.stack(x) for x in zip(*steps))
        of_new, of_update, of_reset = (1 - update) * (1 - new * new), (state - new) * update * (1 - update), kept * reset * (1 - reset)
        to_kept, to_new = np.empty((*state.shape[:2], 3 * STATE), np.float32), np.empty_like(state)
        flowing = np.zeros_like(state[0])
        for k in range(len(steps) - 1, -1, -1):
            if (k + 1) % WINDOW == 0:
                flowing[:] = 0  # later windows don't reach back into this one
            flowing += state_gradients[k]
            np.multiply(flowing, of_new[k], out=to_new[k])
            np.multiply(to_new[k], of_reset[k], out=to_kept[k, :, :STATE])
            np.multiply(flowing, of_update[k], out=to_kept[k, :, STATE : 2 * STATE])
            np.multiply(to_new[k], reset[k], out=to_kept[k, :, 2 * STATE :])
            flowing *= update[k]
            flowing += to_kept[k] @ keep
        kept_gradient = state.reshape(-1, STATE).T @ to_kept.reshape(-1, 3 * STATE)
        to_kept[:, :, 2 * STATE :] = to_new  # from here on, what flows to the tokens read
        before = before.ravel()
        order = np.argsort(before, kind="stable")
        heads = np.flatnonzero(np.diff(before[order], prepend=-1))
        read = np.add.reduceat(to_kept.reshape(-1, 3 * STATE)[order], heads, axis=0)
        return {"read": (before[order][heads], read), "keep": kept_gradient}


def _lanes(lengths: np.ndarray, most: int) -> Iterator[np.ndarray]:
    """Documents in groups of similar length that are read side by side."""
    order = np.argsort(-lengths, kind="stable")
    for start in range(0, len(order), most):
        yield order[start : start + most]


def _walk(model: Model, tokens: np.ndarray, first: np.ndarray, learn=None) -> np.ndarray:
    """Log probability of every token of the given documents; updates the weights
    after each window if ``learn`` is given."""
    result = np.zeros(len(tokens), dtype=np.float32)
    lengths = np.diff(first)
    for lanes in _lanes(lengths, LANES if learn else SCORED_LANES):
        state, at = np.zeros((len(lanes), STATE), dtype=np.float32), 0
        while at < lengths[lanes[0]]:
            open_lanes = int((lengths[lanes] > at).sum())  # the longest come first
            state, lanes = state[:open_lanes], lanes[:open_lanes]
            # Few documents are read further at once, so that as many tokens come together.
            width = max(1, (LEARNED_TOKENS if learn else SCORED_TOKENS) // open_lanes // WINDOW) * WINDOW
            shifts = np.arange(at, min(at + width, int(lengths[lanes[0]])))[:, None]
            inside = shifts < lengths[lanes]
            place = np.where(inside, first[lanes] + shifts, first[lanes])
            before = tokens[place - 1]
            if at == 0:
                before[0] = model.n_words + 1
            read = model.weights["read"][before]
            states, steps = np.empty((*place.shape, STATE), dtype=np.float32), []
            for k in range(len(read)):
                state, step = model.step(state, read[k])
                states[k] = state
                if learn:
                    steps.append(step)
            flat = place[inside]
            gradients = {} if learn else None
            result[flat] = model.log_probabilities(states[inside], tokens[flat], gradients)
            if learn:
                own = np.zeros_like(states)
                own[inside] = gradients.pop("states")
                gradients |= model.backward(steps, before, own)
                learn(model.weights, gradients, len(flat))
            at += width
    return result


class Adam:
    """Step sizes that follow each weight's gradients. Rows of weights that a window
    didn't use stay as they are."""

    def __init__(self, rate: float):
        self.rate, self.steps = rate, 0
        self.mean: dict[str, np.ndarray] = {}
        self.square: dict[str, np.ndarray] = {}

    def __call__(self, weights: dict[str, np.ndarray], gradients: dict[str, np.ndarray | tuple], n: int) -> None:
        self.steps += 1
        for name, gradient in gradients.items():
            rows, gradient = gradient if isinstance(gradient, tuple) else (slice(None), gradient)
            gradient *= np.float32(1 / n)
            if name not in self.mean:
                self.mean[name], self.square[name] = np.zeros_like(weights[name]), np.zeros_like(weights[name])
                weights[name] = weights[name].copy()
            mean, square = self.mean[name][rows], self.square[name][rows]
            mean += np.float32(0.1) * (gradient - mean)
            gradient *= gradient
            square += np.float32(0.01) * (gradient - square)
            self.mean[name][rows], self.square[name][rows] = mean, square
            scale = np.sqrt(square * np.float32(1 / (1 - 0.99**self.steps))) + np.float32(1e-6)
            weights[name][rows] -= np.float32(self.rate / (1 - 0.9**self.steps)) * mean / scale


# --- the corpus ------------------------------------------------------------


def held_out() -> Column:
    """Every fifth document, by a checksum of its number, is kept from training."""
    return _checksum() % 5 == 1


def _checksum() -> Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary"))


_ENCODED = "part long, doc_ids binary, training binary, lengths binary, tokens binary, words binary, counts binary"


def _encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row for each part: its documents as word numbers, the hashes of the
    numbered words, and their counts in training documents."""
    number = TaskContext.get().partitionId() << 32
    for batch in texts.chunks(batches, most=PART_BYTES):
        data, offsets = texts.text_bytes(batch.column("text"))
        words = texts.Words(data, offsets)
        lengths = words.counts + 1
        ends = np.cumsum(lengths) - 1
        hashes = np.full(int(lengths.sum()), END, dtype=np.uint64)
        inside = np.ones(len(hashes), dtype=bool)
        inside[ends] = False
        hashes[inside] = words.hashes(texts.lower_ascii(data))
        known, tokens = np.unique(hashes, return_inverse=True)
        checksums = batch.column("checksum").to_numpy()
        training = np.repeat(checksums % 5 != 1, lengths)
        counts = np.bincount(tokens[training], minlength=len(known))
        columns = {
            "doc_ids": batch.column("doc_id").to_numpy().astype("<i8"),
            "training": checksums.astype("<i8"),
            "lengths": lengths.astype("<i8"),
            "tokens": tokens.astype("<i4"),
            "words": known.astype("<u8"),
            "counts": counts.astype("<i8"),
        }
        arrays = [pa.array([number])] + [pa.array([x.tobytes()], pa.binary()) for x in columns.values()]
        yield pa.RecordBatch.from_arrays(arrays, names=["part", *columns])
        number += 1


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each word occurs in the training documents of each part."""
    for batch in batches:
        for words, counts in zip(batch.column("words"), batch.column("counts")):
            words, counts = (np.frombuffer(x.as_buffer(), "<i8") for x in (words, counts))
            for start in range(0, len(words), 1 << 16):
                some = slice(start, start + (1 << 16))
                seen = counts[some] > 0
                yield pa.RecordBatch.from_arrays([pa.array(words[some][seen]), pa.array(counts[some][seen])], names=["word", "n"])


def _find(words: np.ndarray, among: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The place of each word in a sorted array, and whether it is there."""
    if not len(among):
        return np.zeros(len(words), dtype=np.int64), np.zeros(len(words), dtype=bool)
    at = np.minimum(np.searchsorted(among, words), len(among) - 1)
    return at, among[at] == words


class _Part:
    """The documents of one saved part."""

    def __init__(self, row: dict):
        self.doc_ids, self.checksums, self.lengths = (np.frombuffer(row[name], "<i8") for name in ("doc_ids", "training", "lengths"))
        self.tokens = np.frombuffer(row["tokens"], "<i4")
        self.first = np.concatenate([[0], np.cumsum(self.lengths)])


def _model_ids(words: np.ndarray, vocabulary: np.ndarray, order: np.ndarray) -> np.ndarray:
    """Model token of each word: its frequency rank, or the number of known words."""
    at, known = _find(words, vocabulary)
    return np.where(known, order[at], len(vocabulary)) if len(vocabulary) else at


def _pack(weights: dict[str, np.ndarray]) -> np.ndarray:
    return np.concatenate([weights[name].ravel() for name in sorted(weights)]).astype(np.float64)


def _unpack(flat: np.ndarray, like: dict[str, np.ndarray]) -> dict[str, np.ndarray]:
    result, at = {}, 0
    for name in sorted(like):
        result[name] = flat[at : at + like[name].size].reshape(like[name].shape).astype(np.float32)
        at += like[name].size
    return result


def train(encoded: DataFrame, model: Model, vocabulary: np.ndarray, order: np.ndarray) -> Model:
    """Rounds of training in every part, each followed by averaging the weights.

    Parts reach the tasks as Arrow batches, as in the other steps, so that the same
    Python workers serve all of them and an executor holds one set of workers.
    """
    session = encoded.sparkSession
    rows = encoded.select("doc_ids", "training", "lengths", "tokens", "words")
    for round_no in range(ROUNDS):
        shared = session.sparkContext.broadcast(model.weights)

        def replica(batches: Iterator[pa.RecordBatch], round_no: int = round_no) -> Iterator[pa.RecordBatch]:
            own, seen = Model(len(vocabulary), dict(shared.value)), 0
            learn = Adam(RATE / (1 + round_no))
            tokens, lengths = [], []

            def read() -> int:
                gathered, ends = np.concatenate(tokens), np.cumsum(np.concatenate(lengths))
                tokens.clear()
                lengths.clear()
                _walk(own, gathered, np.concatenate([[0], ends]), learn)
                return len(gathered)

            for row in (batch.slice(k, 1).to_pylist()[0] for batch in batches for k in range(batch.num_rows)):
                part = _Part(row)
                chosen = (part.checksums % 5 != 1) & (part.checksums // 5 % ROUNDS == round_no)
                ids = _model_ids(np.frombuffer(row["words"], "<u8"), vocabulary, order).astype(np.int32)
                tokens.append(ids[part.tokens[np.repeat(chosen, part.lengths)]])
                lengths.append(part.lengths[chosen])
                if sum(map(len, tokens)) >= GATHERED:
                    seen += read()
            if any(map(len, tokens)):
                seen += read()
            if seen:
                values = np.append(_pack(own.weights), 1.0) * seen  # the last one adds up to all tokens seen
                yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(values), dtype=np.int32)), pa.array(values)], names=["place", "value"])

        replicas = rows.mapInArrow(replica, "place int, value double")
        summed = replicas.groupBy("place").agg(F.sum("value").alias("value")).toArrow()
        if summed.num_rows:
            total = np.empty(summed.num_rows)
            total[summed.column("place").to_numpy()] = summed.column("value").to_numpy()
            model = Model(len(vocabulary), _unpack(total[:-1] / total[-1], model.weights))
    return model


def score(docs: DataFrame) -> DataFrame:
    """Log10 probability of every text under the model and under word frequencies alone."""
    rows = docs.select("doc_id", "text", _checksum().alias("checksum"))
    encoded = save_table(rows.mapInArrow(_encode, _ENCODED), "lm-encoded")
    words = encoded.select("words", "counts").mapInArrow(_word_counts, "word long, n long")
    counts = save_table(words.groupBy("word").agg(F.sum("n").alias("count")), "lm-counts")
    totals = counts.agg(F.coalesce(F.sum("count"), F.lit(0)).alias("tokens"), F.count("*").alias("words")).first()
    frequent = counts.orderBy(F.desc("count"), "word").limit(FREQUENT).toPandas()
    top = frequent[:VOCABULARY]
    by_rank = top["word"].to_numpy(dtype=np.int64).view(np.uint64)
    order = np.argsort(by_rank)
    vocabulary = by_rank[order]

    n_words, n_tokens, n_distinct = len(by_rank), int(totals["tokens"]), int(totals["words"])
    in_model = top["count"].to_numpy(dtype=np.float64)
    n_other = n_tokens - in_model.sum()
    model = Model(n_words)
    model.start_from(in_model, n_other)
    model = train(encoded, model, vocabulary, order)
    by_word = frequent.assign(word=frequent["word"].astype("int64")).sort_values("word")
    known = by_word["word"].to_numpy(), by_word["count"].to_numpy(dtype=np.float64)
    shared = docs.sparkSession.sparkContext.broadcast((model.weights, *known))

    def rare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, words in zip(batch.column("part").to_pylist(), batch.column("words")):
                words = np.frombuffer(words.as_buffer(), "<i8")
                place = np.flatnonzero(~_find(words, shared.value[1])[1])
                columns = [pa.array(np.full(len(place), part)), pa.array(place.astype(np.int32)), pa.array(words[place])]
                yield pa.RecordBatch.from_arrays(columns, names=["part", "place", "word"])

    # A word outside the vocabulary: its smoothed share of all such words.
    other_total = np.log(n_other + 0.5 * (n_distinct - n_words + 1))
    base_total = np.log10(n_tokens + 0.5 * (n_distinct + 1))

    def run(part_rows: pa.Table, word_rows: pa.Table) -> pa.Table:
        found = []
        for row in part_rows.to_pylist():  # one row
            part = _Part(row)
            words = np.frombuffer(row["words"], "<i8")
            at, frequent_one = _find(words, shared.value[1])
            count = np.where(frequent_one, shared.value[2][at], 0.0) if len(shared.value[1]) else np.zeros(len(words))
            count[word_rows.column("place").to_numpy()] = word_rows.column("count").to_numpy()
            tokens = _model_ids(words.view(np.uint64), vocabulary, order)
            inside = np.where(tokens < n_words, 0.0, np.log(count + 0.5) - other_total)
            reached = _walk(Model(n_words, shared.value[0]), tokens[part.tokens], part.first).astype(np.float64) + inside[part.tokens]
            base = np.log10(count + 0.5) - base_total
            found.append(
                pa.table(
                    {
                        "doc_id": part.doc_ids,
                        "held_out": part.checksums % 5 == 1,
                        "n_tokens": part.lengths,
                        "n_known": texts.per_document((count > 0)[part.tokens], part.first),
                        "train_tokens": np.full(len(part.doc_ids), n_tokens),
                        "base_score": texts.per_document(base[part.tokens], part.first),
                        "score": texts.per_document(reached, part.first) / np.log(10),
                    }
                )
            )
        return pa.concat_tables(found)

    kinds = "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    places = encoded.select("part", "words").mapInArrow(rare, "part long, place int, word long").join(counts, "word").select("part", "place", "count")
    saved = encoded.select("part", "doc_ids", "training", "lengths", "tokens", "words")
    return saved.groupBy("part").cogroup(places.groupBy("part")).applyInArrow(run, kinds)


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of every document of the ``documents`` table."""
    return score(documents(spark, data_dir))
