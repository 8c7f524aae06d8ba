"""Score documents for toxicity with a linear-chain conditional random field.

Only documents carry labels, so tokens are labelled from them: in toxic documents a
token is marked when its word or one of its beginnings occurs in a much larger share
of the toxic than of the clean documents; tokens of clean documents are unmarked. A
two-state chain (toxic, other) is trained on these tokens. Its forward-backward
marginals give the toxic spans, and a logistic curve over the expected number of
toxic tokens and the document's length gives the score.

Training reads whole labelled documents, about ``TRAINING_DOCS`` and ``TRAINING_CHARS``
characters at most. Toxic and clean ones are drawn separately, so that a rare label has up
to ``LEAST_SHARE`` of the sample; scoring reads every text whole.

Rows: null and empty texts have no spans and get the score of a text without toxic
tokens; equal texts get equal scores; an empty table gives an empty result; with
fewer than ``LEAST_LABELS`` toxic or clean labelled documents every score is 0.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from epistar.llm.words import ALPHANUMERIC, find_words, hash_words, pieces, text_bytes

TRAINING_DOCS = 4_000
TRAINING_CHARS = 32_000_000
#: Part of the sample that toxic and clean documents have at least, if there are as many.
LEAST_SHARE = 0.1
#: The chain is fitted to stretches of so many tokens, as its passes take a step for each.
STRETCH = 1000
#: Toxic and clean labelled documents needed of each; with fewer, nothing is scored toxic.
LEAST_LABELS = 5
#: A document counts as toxic from this score on.
THRESHOLD = 0.3
#: Beginnings of a word, in bytes, that are features beside the whole word.
BEGINNINGS = (5, 6, 7)
FEATURE_BITS = 20
#: A token is marked when a feature's log odds of toxic documents exceed this ...
MARK_ODDS = 2.5
#: ... and at least so many toxic documents have the feature.
MARK_DOCS = 4
SPANS = "array<struct<start:int, end:int, probability:float>>"


@dataclass
class Chain:
    """Weights of the features (toxic against other), of the transitions and of the score."""
    weights: np.ndarray
    moves: np.ndarray
    curve: np.ndarray


def _features(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """One column of feature numbers per kind: the word and its beginnings."""
    out = np.empty((len(starts), 1 + len(BEGINNINGS)), np.int32)
    for k, length in enumerate((None, *BEGINNINGS)):
        h = hash_words(data, starts, ends if length is None else np.minimum(ends, starts + length))
        h = (h ^ np.uint64(k * 0x9E3779B9)) * np.uint64(0xD6E8FEB86659FD93)
        out[:, k] = h >> np.uint64(64 - FEATURE_BITS)
    return out


def _read(column: pa.Array) -> tuple[np.ndarray, ...]:
    """(features, word bounds of the texts, byte offsets of the texts, starts, ends, bytes)."""
    data, offsets = text_bytes(column)
    accented = np.flatnonzero((data[:-1] == 0xC3) & (data[1:] >= 0x80) & (data[1:] <= 0x9E)) + 1
    if len(accented):  # upper-case Latin letters with accents
        data = data.copy()
        data[accented] += 0x20
    starts, ends, bounds = find_words(data, offsets, ALPHANUMERIC)
    return _features(data, starts, ends), bounds, offsets, starts, ends, data


def _emission(weights: np.ndarray, features: np.ndarray) -> np.ndarray:
    """How much each token's features speak for toxic."""
    return sum(weights[column] for column in features.T) - 2.0


def marginals(emission: np.ndarray, bounds: np.ndarray, moves: np.ndarray) -> tuple[np.ndarray, ...]:
    """(probability of toxic per token, expected moves) by forward-backward over all texts at once.

    Both passes carry the ratio of the two states' weights, which neither over- nor
    underflows; step t handles the t-th token of every text that has one.
    """
    stay, enter, leave = np.exp(moves)
    odds = np.exp(np.clip(emission, -25, 25))
    length = np.diff(bounds)
    order = np.argsort(-length, kind="stable")
    first, length = bounds[:-1][order], length[order]
    longest = int(length[0]) if len(length) else 0
    active = np.searchsorted(-length, -np.arange(longest), "left")
    forward, backward, before = (np.zeros(len(odds)) for _ in range(3))
    ratio = np.zeros(len(first))
    for t in range(longest):
        at = first[:active[t]] + t
        r = ratio[:active[t]]
        before[at] = r
        r = odds[at] * (stay * r + enter) / (leave * r + 1)
        ratio[:active[t]] = r
        forward[at] = r
    ratio = np.ones(len(first))
    for t in range(longest - 1, -1, -1):
        n = active[t]
        at = first[:n] + t
        q = ratio[:n]
        backward[at] = q
        weighed = odds[at] * q
        ratio[:n] = (stay * weighed + leave) / (enter * weighed + 1)
    both = forward * backward
    into = odds * backward
    total = (before * stay + enter) * into + before * leave + 1
    return both / (1 + both), np.array([(before * stay * into / total).sum(), (enter * into / total).sum(),
                                        (before * leave / total).sum()])


def _mark(features: np.ndarray, doc: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """True for the tokens of toxic documents that tell them from clean ones."""
    marked = np.zeros(len(features), bool)
    for column in features.T:
        pair = np.unique(column.astype(np.int64) * len(toxic) + doc)
        feature, bad = pair // len(toxic), toxic[pair % len(toxic)]
        in_toxic, in_clean = (np.bincount(feature[x], minlength=1 << FEATURE_BITS) for x in (bad, ~bad))
        odds = np.log((in_toxic + 0.5) / (toxic.sum() + 1)) - np.log((in_clean + 0.5) / ((~toxic).sum() + 1))
        marked |= ((odds > MARK_ODDS) & (in_toxic >= min(MARK_DOCS, 1 + toxic.sum() // 20)))[column]
    return marked & toxic[doc]


def _summary(probability: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Per text, what its score is read from: toxic tokens expected, against its length."""
    total = np.concatenate([[0.0], np.cumsum(probability)])
    expected, n = total[bounds[1:]] - total[bounds[:-1]], np.diff(bounds)
    return np.stack([np.ones(len(n)), np.minimum(expected, 1), np.clip(expected - 1, 0, 1),
                     np.log1p(expected), np.log1p(expected) * np.log1p(n) / 8, np.log1p(n) / 8,
                     np.minimum(expected / np.maximum(n, 1) * 100, 5)], axis=1)


def _fit_curve(x: np.ndarray, y: np.ndarray, steps: int = 30) -> np.ndarray:
    """Logistic regression by Newton steps with a small ridge."""
    w = np.zeros(x.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        w += np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(len(w)),
                             x.T @ (y - p) - 0.1 * w)
    return w


def fit(texts: pa.Array, toxic: np.ndarray, epochs: int = 25, rate: float = 0.5) -> Chain:
    """Train the chain on three of five documents and the score's curve on the others."""
    features, bounds = _read(texts)[:2]
    doc = np.repeat(np.arange(len(toxic)), np.diff(bounds))
    for_curve = np.arange(len(toxic)) % 5 >= 3
    chain = Chain(np.zeros(1 << FEATURE_BITS), np.array([0.0, -3.0, 0.0]), np.zeros(7))
    if min(toxic.sum(), (~toxic).sum()) < LEAST_LABELS:
        chain.curve[0] = -50.0
        return chain
    if min(toxic[for_curve].sum(), (~toxic[for_curve]).sum()) == 0:
        for_curve[:] = True
    for_chain = ~for_curve if not for_curve.all() else for_curve
    mine, lengths = features[for_chain[doc]], np.diff(bounds)[for_chain]
    renumbered = np.repeat(np.arange(len(lengths)), lengths)
    rank = np.arange(len(mine)) - (np.cumsum(lengths) - lengths)[renumbered]
    limits = np.append(np.flatnonzero(rank % STRETCH == 0), len(mine))
    label = _mark(mine, renumbered, toxic[for_chain]).astype(float)
    previous = np.concatenate([[0.0], label[:-1]])
    previous[limits[:-1]] = 0
    seen = np.array([(previous * label).sum(), ((1 - previous) * label).sum(), (previous * (1 - label)).sum()])
    squares, move_squares = np.full(len(chain.weights), 1e-6), np.full(3, 1e-6)
    for _ in range(epochs):
        p, expected = marginals(_emission(chain.weights, mine), limits, chain.moves)
        slope = sum(np.bincount(c, label - p, len(squares)) for c in mine.T) - 0.02 * chain.weights
        squares += slope ** 2
        chain.weights += rate * slope / np.sqrt(squares)
        slope = seen - expected - 0.1 * chain.moves
        move_squares += slope ** 2
        chain.moves += 0.2 * rate * slope / np.sqrt(move_squares)
    p, _ = marginals(_emission(chain.weights, features), bounds, chain.moves)
    chain.curve = _fit_curve(_summary(p, bounds)[for_curve], toxic[for_curve].astype(float))
    chain.weights = chain.weights.astype(np.float32)
    return chain


def _fit_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The chain fitted to all rows (key, text, toxic), in an order that does not depend on their arrival."""
    batches = list(batches)
    if batches:
        rows = pa.Table.from_batches(batches).sort_by([("key", "ascending"), ("text", "ascending")])
        chain = fit(rows.column("text").combine_chunks(), rows.column("toxic").to_numpy() > 0)
        yield pa.RecordBatch.from_arrays([pa.array([pickle.dumps(chain)], pa.binary())], names=["chain"])


def train(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text",
          label: str = "toxic") -> Chain:
    """Fit the chain to a fixed sample of the labelled documents."""
    labels = labels.where(F.col(label).isNotNull()).groupBy(F.col(key).alias("key")).agg(
        F.max(label).alias("toxic"))
    bad = F.col("toxic") > 0
    amounts = {r.bad: r["count"] for r in labels.groupBy(bad.alias("bad")).count().collect()}
    # A label's part of the sample is its part of all labels, or LEAST_SHARE.
    share = {b: min(1.0, TRAINING_DOCS * max(1 / sum(amounts.values()), LEAST_SHARE / n)) for b, n in amounts.items()}
    limit = F.when(bad, share.get(True, 0.0)).otherwise(share.get(False, 0.0)) * (1 << 40)
    chosen = labels.where(F.pmod(F.xxhash64("key"), F.lit(1 << 40)) < limit)
    drawn = Window.partitionBy(bad).orderBy(F.xxhash64("key", "text"))
    rows = (docs.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text"))
            .where("text IS NOT NULL").join(F.broadcast(chosen), "key")
            .withColumns({"chars": F.sum(F.length("text")).over(drawn.rowsBetween(Window.unboundedPreceding, 0)),
                          "nth": F.row_number().over(drawn)})
            .where((F.col("chars") <= TRAINING_CHARS // 2) | (F.col("nth") <= LEAST_LABELS))
            .select("key", "text", "toxic"))
    # The bounded sample is fitted in one task, so that the driver holds the weights but no texts.
    fitted = rows.repartition(1).mapInArrow(_fit_rows, "chain binary").first()
    return pickle.loads(fitted.chain) if fitted else fit(pa.array([], pa.string()), np.zeros(0, bool))


def score(docs: DataFrame, chain: Chain, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """``row`` (the document's columns, or ``keep``) with score and spans in characters."""
    docs = docs.select(F.struct(*(keep or docs.columns)).alias("row"), F.col(text).cast("string").alias("text"))
    schema = T.StructType([docs.schema["row"], T.StructField("score", T.DoubleType()),
                           T.StructField("spans", T._parse_datatype_string(SPANS))])
    sent = docs.sparkSession.sparkContext.broadcast(chain)

    def tag(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chain = sent.value
        for batch in pieces(batches, "text"):
            features, bounds, offsets, starts, ends, data = _read(batch.column("text"))
            p, _ = marginals(_emission(chain.weights, features), bounds, chain.moves)
            value = 1 / (1 + np.exp(-np.clip(_summary(p, bounds) @ chain.curve, -30, 30)))
            hits = np.flatnonzero(p >= 0.5)
            letters = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])  # characters before each byte
            base = letters[offsets[np.searchsorted(bounds, hits, "right") - 1]]
            spans = pa.StructArray.from_arrays(
                [pa.array((letters[starts[hits]] - base).astype(np.int32)),
                 pa.array((letters[ends[hits]] - base).astype(np.int32)),
                 pa.array(p[hits].astype(np.float32))], names=["start", "end", "probability"])
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), pa.array(value),
                 pa.ListArray.from_arrays(pa.array(np.searchsorted(hits, bounds).astype(np.int32)), spans)],
                names=schema.names)

    return docs.mapInArrow(tag, schema)


def remainder(key: str, parts: int) -> F.Column:
    """Fold of a document: CRC-32 of its id written as text, modulo ``parts``."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % parts


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learnt from three quarters of the labels."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    labels = spark.read.parquet(f"{folder}/labels.parquet").where(remainder("doc_id", 4) != 2)
    return (score(docs, train(docs, labels), keep=["doc_id"])
            .select("row.doc_id", (remainder("row.doc_id", 4) == 2).alias("held_out"), "score",
                    (F.col("score") >= THRESHOLD).cast("int").alias("predicted"), "spans"))
