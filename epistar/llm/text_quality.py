"""Score documents for quality, learnt from trusted good documents and unlabelled web text.

Nobody labels bad text reliably, so none is needed: a logistic classifier minimises the
non-negative risk of positive-unlabelled learning. With the share ``prior`` of good documents in the
web text, its mean loss as bad text, less ``prior`` times that of the trusted documents, is
the loss on the bad documents alone. Below zero that estimate only shows overfitting, and
the step that lowered it is taken back by half.

The prior is estimated in turn with the classifier: among the best-scored part of the
texts hardly any is bad, so there the web text's share divided by the trusted documents'
share is the prior, up to an allowance for chance.

A text is seen as its kinds of characters and how they follow each other, the lengths of
its words and how often they repeat; no feature depends on a language. Features of all
documents are kept in a table, and every training step runs over all of them.

Rows: null texts count as empty; equal texts get equal scores; rows that share an id
are all scored; an empty table gives an empty result. With fewer than ``LEAST_TRUSTED`` trusted
documents nothing can be told from good text and every score is 1.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epistar.llm.sums import matrix, sum_over_rows
from epistar.llm.toxicity import remainder
from epistar.llm.words import UNSPACED, find_words, hash_words, mix, pieces, text_bytes
from epistar.sources.tables import new_run_folder

#: A document counts as good from this score on.
THRESHOLD = 0.3
LEAST_TRUSTED = 5
#: Rounds of classifier and prior, and training steps in each.
ROUNDS, STEPS = 3, 8
#: Keeps weights small where texts don't speak for any.
RIDGE = 1e-4
#: Scores are counted in so many bins to estimate the prior.
BINS = 200
#: Kinds of characters: letters by case, digits, space, line break, sentence marks, other signs, non-ASCII.
_KINDS = {1: range(0x61, 0x7B), 2: range(0x41, 0x5B), 3: range(0x30, 0x3A), 4: b" \t\r", 5: b"\n", 6: b".,;:?'\"-()",
          7: range(0x80, 0x100)}
KIND = np.zeros(256, np.int64)
for _k, _letters in _KINDS.items():
    KIND[list(_letters)] = _k
WIDTH = 64 + 9


def features(column: pa.Array) -> np.ndarray:
    """One row of ``WIDTH`` numbers between 0 and about 1 per text."""
    data, offsets = text_bytes(column)
    n = len(column)
    size = np.diff(offsets)
    kind = KIND[data]
    pair = np.bincount(np.repeat(np.arange(n), size)[1:] * 64 + kind[:-1] * 8 + kind[1:], minlength=64 * n)[:64 * n]
    pair = pair.reshape(n, 64) / np.maximum(size, 1)[:, None]
    starts, ends, bounds = find_words(data, offsets, UNSPACED)
    words = np.diff(bounds)
    doc = np.repeat(np.arange(n), words)
    h = hash_words(data, starts, ends)
    per_text = lambda values: np.bincount(doc, values, n) / np.maximum(words, 1)
    once = np.unique(mix(h ^ mix(doc.astype(np.uint64) + np.uint64(1))), return_index=True)[1]
    fresh = np.zeros(len(h))
    fresh[once] = 1
    again = np.zeros(len(h))
    for back in (1, 2):
        again[back:] += (h[back:] == h[:-back]) & (doc[back:] == doc[:-back])
    length = ends - starts
    return np.column_stack([
        np.sqrt(pair), np.ones(n), per_text(fresh), per_text(np.minimum(again, 1)), per_text(np.minimum(length, 50)) / 10,
        per_text(length > 20), per_text(length < 3), np.log1p(words) / 10, words == 0,
        per_text(fresh) * np.log1p(words) / 10])


def document_features(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, x): the features of every document."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text"):
            x = features(batch.column("text")).astype(np.float32)
            values = pa.ListArray.from_arrays(np.arange(len(x) + 1, dtype=np.int32) * WIDTH, pa.array(x.ravel()))
            yield pa.RecordBatch.from_arrays([batch.column("key"), values], names=["key", "x"])

    rows = docs.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text"))
    return rows.mapInArrow(run, f"key {rows.schema['key'].dataType.simpleString()}, x array<float>")


def _sigmoid(z: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(z, -30, 30)))


def _measure(table: DataFrame, w: np.ndarray) -> dict[str, np.ndarray]:
    """Sums over all documents that a training step and the estimate of the prior need."""
    d = len(w)
    shapes = {"web": (), "trusted": (), "web_loss": (), "trusted_loss": (), "web_pull": (d,), "trusted_pull": (d,),
              "trusted_x": (d,), "curve": (d, d), "web_bins": (BINS,), "trusted_bins": (BINS,)}

    def part(batch: pa.RecordBatch) -> np.ndarray:
        x, good = matrix(batch.column("x")).astype(float), np.asarray(batch.column("trusted"))
        p = _sigmoid(x @ w)
        loss = -np.log1p(-p)  # as bad text
        bins = np.minimum((p * BINS).astype(int), BINS - 1)
        return np.concatenate([np.ravel(v) for v in (
            len(x), good.sum(), loss.sum(), loss @ good, x.T @ p, x.T @ (p * good), x.T @ good,
            (x * (p * (1 - p))[:, None]).T @ x, np.bincount(bins, minlength=BINS), np.bincount(bins, good, BINS))])

    total, out = sum_over_rows(table, part), {}
    for name, shape in shapes.items():
        size = int(np.prod(shape))
        out[name], total = total[:size].reshape(shape), total[size:]
    return out


def bad_loss(found: dict[str, np.ndarray], prior: float) -> float:
    """Estimated loss on the bad documents of the web text."""
    return float(found["web_loss"] / found["web"] - prior * found["trusted_loss"] / found["trusted"])


def step(w: np.ndarray, found: dict[str, np.ndarray], prior: float) -> np.ndarray:
    """The weights after a Newton step on the risk."""
    curve = found["curve"] / found["web"] + RIDGE * np.eye(len(w))
    slope = found["web_pull"] / found["web"] - prior * found["trusted_x"] / found["trusted"] + RIDGE * w
    return w - np.linalg.solve(curve, slope)


def minimise(table: DataFrame, w: np.ndarray, prior: float) -> tuple[np.ndarray, dict[str, np.ndarray]]:
    """(weights, their measures) of low risk at which the loss on bad documents is not negative."""
    kept = None
    for _ in range(STEPS):
        found = _measure(table, w)
        if bad_loss(found, prior) >= 0:
            kept = w, found
            w = step(w, found, prior)
        else:  # back towards the last weights without overfitting
            w = (w + kept[0]) / 2 if kept else w / 2
    return kept or (w, _measure(table, w))


def estimate_prior(web_bins: np.ndarray, trusted_bins: np.ndarray) -> float:
    """Share of good documents in the web text, from both groups' scores in rising bins."""
    web, trusted = (np.cumsum(b[::-1]) / b.sum() for b in (web_bins, trusted_bins))
    chance = sum(np.sqrt(np.log(40) / (2 * b.sum())) for b in (web_bins, trusted_bins))
    seen = trusted > 0
    best = np.argmin((web[seen] + chance) / trusted[seen])
    return float(np.clip(web[seen][best] / trusted[seen][best], 0.01, 0.99))


def train(table: DataFrame) -> tuple[np.ndarray, float]:
    """(weights, prior) from a table of features ``x`` with ``trusted`` 1 for trusted good documents, else 0."""
    w, prior = np.zeros(WIDTH), 0.5
    if table.where("trusted = 1").limit(LEAST_TRUSTED).count() < LEAST_TRUSTED:
        w[64] = 30.0
        return w, 1.0
    for _ in range(ROUNDS):
        w, found = minimise(table, w, prior)
        prior = estimate_prior(found["web_bins"], found["trusted_bins"])
    return minimise(table, w, prior)[0], prior


def score_quality(docs: DataFrame, trusted: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, score) of every document; ``trusted`` holds the keys of good ones."""
    folder = new_run_folder(docs.sparkSession, "quality")
    good = trusted.select(F.col(key).alias("key")).distinct().withColumn("trusted", F.lit(1))
    (document_features(docs, key, text).join(good, "key", "left").fillna(0, ["trusted"])
     .write.parquet(f"{folder}/features"))
    table = docs.sparkSession.read.parquet(f"{folder}/features")
    w, _ = train(table)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                score = _sigmoid(matrix(batch.column("x")).astype(float) @ w)
                yield pa.RecordBatch.from_arrays([batch.column("key"), pa.array(score)], names=[key, "score"])

    return table.select("key", "x").mapInArrow(run, f"{key} {table.schema['key'].dataType.simpleString()}, score double")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, learnt from four fifths of the labels."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    trusted = labels.where((F.col("quality") == 1) & (remainder("doc_id", 5) != 0))
    return score_quality(docs, trusted).select(
        "doc_id", (remainder("doc_id", 5) == 0).alias("held_out"), "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
