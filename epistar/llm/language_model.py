"""Score documents with a gated recurrent language model trained in numpy.

The model reads a document word by word and predicts the next word, or the end, from
a state that it carries through the whole text. Its output is factored: first a
class, then a word inside the class. The ``CLASSES * PER_CLASS`` most frequent words
have classes of their own; all others share one class, inside which a word has its
smoothed share of the corpus, so that every text has a probability.

Word counts cover all training documents and are summed by Spark. Up to
``DICTIONARY`` of the most frequent words are sent to the tasks; counts of rarer ones
are joined by word. The network reads all training documents as well, by truncated
backpropagation in Spark tasks. In each of up to ``ROUNDS`` rounds every task goes on
from the same weights with a share of its own, and the mean of their weights, by
tokens read, starts the next round. A corpus of one share is read repeatedly.

Rows: null and empty texts consist of the end alone; equal texts get equal scores;
an empty table gives an empty result; further columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epistar.llm.toxicity import remainder
from epistar.llm.words import UNSPACED, hashed, pieces
from epistar.sources.tables import new_run_folder

CLASSES, PER_CLASS = 24, 64
STATE = 24
DICTIONARY = 500_000
#: Parallel stretches that a task learns from at once, at least and at most, and tokens of each in an update.
STREAMS, STEPS = (64, 256), 24
#: Updates that a network gets at least, and updates in which a task reads a full share.
UPDATES, SHARE_UPDATES = 900, 300
ROUNDS = 4
SHARE_TOKENS = STREAMS[1] * STEPS * SHARE_UPDATES
#: Tokens in a row of the numbered corpus, and parts in which weights are averaged.
ROW_TOKENS, WEIGHT_PARTS = 1 << 16, 16
#: Added to each word's count, the unseen word included.
SMOOTHING = 0.1
END = np.uint64(0x5DEECE66D)
SCORE_BYTES = 12 << 20


def token_ids(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(hashes, bounds) of each text's words followed by the end."""
    words, bounds = hashed(column, UNSPACED)
    return np.insert(words, bounds[1:], END), bounds + np.arange(len(bounds))


def count_words(docs: DataFrame, text: str = "text") -> DataFrame:
    """(word, count) over all ``docs``, ends included."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text", SCORE_BYTES):
            word, n = np.unique(token_ids(batch.column("text"))[0], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(word.view(np.int64)), pa.array(n)], names=["word", "count"])
    return (docs.select(F.col(text).cast("string").alias("text")).mapInArrow(count, "word long, count long")
            .groupBy("word").agg(F.sum("count").alias("count")))


@dataclass
class Network:
    """Weights by name. Words are numbered class by class; the last number is any other word."""
    w: dict[str, np.ndarray]

    @classmethod
    def fresh(cls, counts: np.ndarray, rest: float) -> Network:
        """Outputs start at the words' shares; ``rest`` is the count of all other words."""
        rng = np.random.default_rng(5)
        draw = lambda *shape: (rng.standard_normal(shape) * 0.1).astype(np.float32)
        inside = np.log(np.maximum(counts, 0.1)).reshape(CLASSES, PER_CLASS)
        whole = np.log(np.append(np.maximum(counts, 0.1).reshape(CLASSES, PER_CLASS).sum(axis=1), max(rest, 1)))
        return cls({"read": draw(CLASSES * PER_CLASS + 1, 3 * STATE), "turn": draw(STATE, 3 * STATE),
                    "gate": np.repeat([1, 0, 0], STATE).astype(np.float32),
                    "class": draw(STATE, CLASSES + 1), "class_bias": whole.astype(np.float32),
                    "word": draw(CLASSES, STATE, PER_CLASS), "word_bias": inside.astype(np.float32)})

    def step(self, state: np.ndarray, token: np.ndarray) -> tuple[np.ndarray, tuple]:
        w, h = self.w, STATE
        turned = state @ w["turn"]
        given = w["read"][token] + w["gate"]
        gates = 1 / (1 + np.exp(-(given[:, :2 * h] + turned[:, :2 * h])))
        keep, reset = gates[:, :h], gates[:, h:]
        new = np.tanh(given[:, 2 * h:] + reset * turned[:, 2 * h:])
        return new + keep * (state - new), (state, token, keep, reset, new, turned[:, 2 * h:])

    def output(self, state: np.ndarray, token: np.ndarray, slopes: dict | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Log probability of each next token, and its slope for the state if ``slopes`` collects them."""
        w = self.w

        def softmax(inputs, weight, bias, target):
            logits = inputs @ weight + bias
            logits -= logits.max(axis=1, keepdims=True)
            rows = np.arange(len(target))
            chosen = logits[rows, target]
            np.exp(logits, out=logits)
            total = logits.sum(axis=1)
            if slopes is None:
                return chosen - np.log(total), None
            logits /= -total[:, None]
            logits[rows, target] += 1
            return chosen - np.log(total), logits

        group = token // PER_CLASS
        value, slope = softmax(state, w["class"], w["class_bias"], group)
        back = np.zeros_like(state)
        if slopes is not None:
            slopes["class"] += state.T @ slope
            slopes["class_bias"] += slope.sum(axis=0)
            back += slope @ w["class"].T
        order = np.argsort(group, kind="stable")
        cuts = np.searchsorted(group[order], np.arange(CLASSES + 1))
        for c in range(CLASSES):
            rows = order[cuts[c]:cuts[c + 1]]
            if len(rows):
                inside, slope = softmax(state[rows], w["word"][c], w["word_bias"][c], token[rows] % PER_CLASS)
                value[rows] += inside
                if slopes is not None:
                    slopes["word"][c] += state[rows].T @ slope
                    slopes["word_bias"][c] += slope.sum(axis=0)
                    back[rows] += slope @ w["word"][c].T
        return value, back

    def learn(self, tokens: np.ndarray, updates: int = UPDATES, done: float = 0.0, after: float = 1.0) -> None:
        """Truncated backpropagation over parallel stretches of one long run of documents.

        All tokens are read, more than once if ``updates`` asks for it. The rate falls with the
        part of the whole training that is behind: ``done`` before this call, ``after`` at its end.
        """
        streams = int(np.clip(len(tokens) // (STEPS * SHARE_UPDATES), *STREAMS))
        length = -(-(len(tokens) - 1) // streams)
        if length < 1:
            return
        # The last stretches go on at the start of the run, so that none is shorter.
        run = np.resize(tokens, length * streams + 1)
        lanes, following = (x.reshape(streams, length).T.copy() for x in (run[:-1], run[1:]))
        updates = max(updates, -(-length // STEPS))
        mean, square = ({k: np.zeros_like(v) for k, v in self.w.items()} for _ in range(2))
        state, at, h = np.zeros((streams, STATE), np.float32), 0, STATE
        for update in range(1, updates + 1):
            if at >= length:
                state, at = np.zeros_like(state), 0
            now = range(at, min(at + STEPS, length))
            at += STEPS
            states, memory = [], []
            for t in now:
                state, kept = self.step(state, lanes[t])
                states.append(state)
                memory.append(kept)
            slopes = {k: np.zeros_like(v) for k, v in self.w.items()}
            _, back = self.output(np.concatenate(states), following[now.start:now.stop].ravel(), slopes)
            back, later = back.reshape(len(now), streams, h), np.zeros_like(state)
            given = np.empty((len(now), streams, 3 * h), np.float32)
            for t in reversed(range(len(now))):
                before, _, keep, reset, new, turned = memory[t]
                d = back[t] + later
                d_new = d * (1 - keep) * (1 - new * new)
                given[t, :, :h] = d * (before - new) * keep * (1 - keep)
                given[t, :, h:2 * h] = d_new * turned * reset * (1 - reset)
                given[t, :, 2 * h:] = d_new
                inner = given[t].copy()
                inner[:, 2 * h:] *= reset
                slopes["turn"] += before.T @ inner
                later = d * keep + inner @ self.w["turn"].T
            given, token = given.reshape(-1, 3 * h), lanes[now.start:now.stop].ravel()
            order = np.argsort(token, kind="stable")
            first = np.flatnonzero(np.diff(token[order], prepend=-1))
            slopes["read"][token[order[first]]] = np.add.reduceat(given[order], first)
            slopes["gate"] += given.sum(axis=0)
            rate = 0.01 * min(1, 2 * (1 - done - (after - done) * update / (updates + 1)))
            for k, w in self.w.items():
                slope = np.clip(slopes[k] / (len(now) * streams), -1, 1)
                mean[k] += 0.1 * (slope - mean[k])
                square[k] += 0.01 * (slope * slope - square[k])
                w += rate * (mean[k] / (1 - 0.9 ** update)) / (np.sqrt(square[k] / (1 - 0.99 ** update)) + 1e-6)

    def score(self, tokens: np.ndarray, bounds: np.ndarray, end: int) -> np.ndarray:
        """Natural log probability of each whole text; the state passes from window to window."""
        length = np.diff(bounds)
        order = np.argsort(-length, kind="stable")
        first, length = bounds[:-1][order], length[order]
        total, state = np.zeros(len(first)), np.zeros((len(first), STATE), np.float32)
        last = np.full(len(first), end)
        longest = int(length[0]) if len(length) else 0
        active = np.searchsorted(-length, -np.arange(longest), "left")
        states, targets, rows, held = [], [], [], 0
        for t in range(longest):
            n = active[t]
            state, _ = self.step(state[:n], last[:n])
            last = tokens[first[:n] + t]
            states.append(state)
            targets.append(last)
            rows.append(n)
            held += n
            if held > 100_000 or t == longest - 1:
                value, _ = self.output(np.concatenate(states), np.concatenate(targets))
                doc = np.concatenate([np.arange(n) for n in rows])
                total += np.bincount(doc, value, len(total))
                states, targets, rows, held = [], [], [], 0
        out = np.empty(len(total))
        out[order] = total
        return out


def train(network: Network, training: DataFrame, word: np.ndarray, tokens: int, text: str = "text") -> Network:
    """Fit the network to all ``training`` documents, which hold ``tokens`` tokens; ``word``: hashes in its numbering."""
    spark = training.sparkSession
    by_word = np.argsort(word)
    sorted_ = word[by_word]

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text", SCORE_BYTES):
            found, _ = token_ids(batch.column("text"))
            at = np.minimum(np.searchsorted(sorted_, found), len(sorted_) - 1)
            ids = np.where(sorted_[at] == found, by_word[at], CLASSES * PER_CLASS).astype(np.int16)
            rows = [ids[k:k + ROW_TOKENS].tobytes() for k in range(0, len(ids), ROW_TOKENS)]
            yield pa.RecordBatch.from_arrays([pa.array(rows, pa.binary())], names=["ids"])

    path = new_run_folder(spark, "numbered-words")
    (training.select(F.col(text).cast("string").alias("text")).mapInArrow(number, "ids binary")
     .withColumn("place", F.monotonically_increasing_id()).write.parquet(path))
    numbered = spark.read.parquet(path)
    shares = max(1, round(tokens / SHARE_TOKENS))
    rounds = min(ROUNDS, shares)
    for k in range(rounds):
        mine = numbered.where(F.pmod(F.xxhash64("place"), F.lit(rounds)) == k)
        sent = spark.sparkContext.broadcast(network)
        learnt = (mine.repartition(-(-shares // rounds))
                  .mapInArrow(partial(_learn_share, sent, UPDATES // rounds, k / rounds, (k + 1) / rounds),
                              "part int, place long, tokens long, weights binary")
                  .groupBy("part").applyInArrow(_mean_weights, "part int, weights binary").collect())
        if learnt:
            flat = np.frombuffer(b"".join(bytes(r.weights) for r in sorted(learnt, key=lambda r: r.part)), np.float32)
            cuts = np.cumsum([w.size for w in network.w.values()])[:-1]
            network = Network({name: part.reshape(w.shape).copy()
                               for (name, w), part in zip(network.w.items(), np.split(flat, cuts))})
    return network


def _learn_share(sent, updates: int, done: float, after: float,
                 batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The weights after one task's share of the numbered corpus, in parts."""
    batches = list(batches)
    if not sum(b.num_rows for b in batches):
        return
    rows = pa.Table.from_batches(batches).sort_by("place")  # rows arrive in any order
    tokens = np.concatenate([np.frombuffer(r.as_buffer(), np.int16) for r in rows.column("ids")]).astype(np.int64)
    network = Network({k: w.copy() for k, w in sent.value.w.items()})
    network.learn(tokens, updates, done, after)
    parts = np.array_split(np.concatenate([w.ravel() for w in network.w.values()]), WEIGHT_PARTS)
    yield pa.RecordBatch.from_arrays(
        [pa.array(range(len(parts)), pa.int32()), pa.array([rows.column("place")[0].as_py()] * len(parts), pa.int64()),
         pa.array([len(tokens)] * len(parts), pa.int64()), pa.array([p.tobytes() for p in parts], pa.binary())],
        names=["part", "place", "tokens", "weights"])


def _mean_weights(table: pa.Table) -> pa.Table:
    table = table.sort_by("place")
    total = sum(n.as_py() * np.frombuffer(w.as_buffer(), np.float32).astype(np.float64)
                for n, w in zip(table.column("tokens"), table.column("weights")))
    mean = (total / sum(table.column("tokens").to_pylist())).astype(np.float32)
    return pa.table({"part": table.column("part")[:1], "weights": pa.array([mean.tobytes()], pa.binary())})


def language_scores(docs: DataFrame, training: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document of ``docs``: key, n_tokens, n_known, train_tokens, base_score and score (both log10).

    Counts and network are learnt from ``training``; base_score is the smoothed unigram model's.
    """
    spark = docs.sparkSession
    path = new_run_folder(spark, "word-counts")
    count_words(training, text).write.parquet(path)
    counts = spark.read.parquet(path)
    all_, distinct = (x or 0 for x in counts.agg(F.sum("count"), F.count("*")).first())
    steps = counts.groupBy(F.floor(F.log2("count") * 4).alias("step")).count().orderBy(F.desc("step")).collect()
    least, kept = float("inf"), 0
    for r in steps:
        if kept + r["count"] > DICTIONARY:
            break
        least, kept = r["step"], kept + r["count"]
    frequent = F.floor(F.log2("count") * 4) >= F.lit(float(least))
    known = counts.where(frequent).toArrow()
    word, count = known.column("word").to_numpy().view(np.uint64), known.column("count").to_numpy()
    order = np.lexsort((word, -count))[:CLASSES * PER_CLASS]
    if all_ and END not in word[order]:
        order = np.append(order[:CLASSES * PER_CLASS - 1], np.flatnonzero(word == END)[:1])
    number = np.full(len(word), CLASSES * PER_CLASS)
    number[order] = np.arange(len(order))
    own_words = word[order]
    by_word = np.argsort(word)
    word, count, number = word[by_word], count[by_word], number[by_word]
    own = np.zeros(CLASSES * PER_CLASS)
    own[number[number < len(own)]] = count[number < len(own)]
    mass = all_ + SMOOTHING * (distinct + 1)
    rest = mass - (own[own > 0] + SMOOTHING).sum()

    def look_up(tokens: np.ndarray, word: np.ndarray) -> np.ndarray:
        at = np.minimum(np.searchsorted(word, tokens), max(len(word) - 1, 0))
        return np.where(word[at] == tokens, at, -1) if len(word) else np.full(len(tokens), -1)

    network = Network.fresh(own, rest)
    if all_:
        network = train(network, training, own_words, all_, text)
    numbered = np.append(number, CLASSES * PER_CLASS)
    sent = spark.sparkContext.broadcast((network, word, count, numbered))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        network, word, count, numbered = sent.value
        end = int(numbered[look_up(np.array([END]), word)][0])
        value = np.append(np.log10((count + SMOOTHING) / mass), 0.0)
        log_rest = np.log10(rest / mass)
        for batch in pieces(batches, "text", SCORE_BYTES):
            tokens, bounds = token_ids(batch.column("text"))
            at = look_up(tokens, word)
            ids, base = numbered[at], value[at]
            add = lambda x: np.add.reduceat(x, bounds[:-1]) if len(bounds) > 1 else np.zeros(0)
            # Rare words still lack their own share here; it is added to both scores below.
            shared = np.where(ids == CLASSES * PER_CLASS, base - log_rest, 0.0)
            missing = at < 0
            doc = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))[missing]
            cuts = np.searchsorted(doc, np.arange(len(bounds))).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column("key"), pa.array(np.diff(bounds)), pa.array(add((~missing).astype(np.int64)).astype(np.int64)),
                 pa.array(add(base)), pa.array(network.score(ids, bounds, end) / np.log(10) + add(shared)),
                 pa.ListArray.from_arrays(pa.array(cuts), pa.array(tokens[missing].view(np.int64)))],
                names=["key", "n_tokens", "n_known", "base", "score", "rare"])

    kind = docs.schema[key].dataType.simpleString()
    scored = spark.read.parquet(_written(docs.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text"))
                                         .mapInArrow(read, f"key {kind}, n_tokens long, n_known long, base double, "
                                                           "score double, rare array<long>")
                                         .withColumn("row", F.monotonically_increasing_id())))
    worth = F.log10((F.coalesce("count", F.lit(0)) + SMOOTHING) / mass)
    rare = (scored.select("row", F.explode("rare").alias("word")).join(counts.where(~frequent), "word", "left")
            .groupBy("row").agg(F.sum(worth).alias("worth"), F.count("count").alias("found")))
    more = lambda c: F.coalesce(c, F.lit(0))
    return (scored.drop("rare").join(rare, "row", "left")
            .select("key", "n_tokens", (F.col("n_known") + more("found")).alias("n_known"),
                    F.lit(all_).cast("long").alias("train_tokens"), (F.col("base") + more("worth")).alias("base_score"),
                    (F.col("score") + more("worth")).alias("score")))


def _written(df: DataFrame) -> str:
    path = new_run_folder(df.sparkSession, "language-scores")
    df.write.parquet(path)
    return path


def document_language_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log probability of every document, learnt from nine tenths of them."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    found = language_scores(docs, docs.where(remainder("doc_id", 10) != 0))
    return found.withColumnRenamed("key", "doc_id").withColumn("held_out", remainder("doc_id", 10) == 0)
