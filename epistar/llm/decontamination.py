"""Find benchmark passages in training texts with a positional inverted index.

``build_index`` stores, for blocks of whole documents, the sorted word hashes of
the block and each word's posting list: its positions in the block's running word
count. A block is one row, so building needs no shuffle, and a word that occurs in
every document only ever fills the lists of its own blocks.

``search`` answers phrases from the stored index. In each block it takes a phrase's
rarest word, shifts that list by the word's place in the phrase, and keeps the
starts at which every other word's list, from rare to frequent, has a posting where
the phrase wants it. ``slack`` lets each word stand that many words away from its
place (a proximity match); 0 gives exact phrases.

Rows: a null or empty text has no words and no match; equal rows are indexed and
returned once each; an empty table gives an empty result; further columns are
ignored. Items without words match nothing.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from epistar.llm.words import ALPHANUMERIC, hashed, pieces
from epistar.sources.tables import new_run_folder

#: Words in a phrase of ``item_phrases``.
WINDOW = 10
#: Bytes of text in an index block; a longer text makes a block of its own.
BLOCK_BYTES = 1 << 22
#: An index row holds a whole block, so rows are grouped in files by size from the first one on: writers and readers
#: hold one group in memory at a time.
ROW_GROUPS = {"parquet.block.size": 1 << 24, "parquet.page.size.row.check.min": 1, "parquet.page.size.row.check.max": 1}
#: Phrases sent to the tasks at once; more phrases take more passes over the index.
PHRASES_PER_PASS = 200_000

MATCHES = "array<struct<item:string, start:int, end:int>>"


def build_index(docs: DataFrame, path: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Write the positional index of all ``docs`` to ``path`` and return it as read back."""
    kind = docs.schema[key].dataType
    schema = T.StructType([
        T.StructField("block", T.StringType()),
        T.StructField("keys", T.ArrayType(kind)),
        T.StructField("doc_ends", T.ArrayType(T.IntegerType())),
        T.StructField("words", T.ArrayType(T.LongType())),
        T.StructField("word_ends", T.ArrayType(T.IntegerType())),
        T.StructField("positions", T.ArrayType(T.IntegerType()))])

    def invert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import uuid
        for batch in pieces(batches, "text", BLOCK_BYTES):
            words, bounds = hashed(batch.column("text"), ALPHANUMERIC)
            order = np.argsort(words, kind="stable")
            words = words[order]
            last = np.flatnonzero(np.append(words[1:] != words[:-1], True)) if len(words) else order
            keys = batch.column("key")
            one = lambda values, kind: pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()),
                                                                pa.array(values, kind))
            yield pa.RecordBatch.from_arrays([
                pa.array([uuid.uuid4().hex]),
                pa.ListArray.from_arrays(pa.array([0, len(keys)], pa.int32()), keys),
                one(bounds[1:].astype(np.int32), pa.int32()),
                one(words[last].view(np.int64), pa.int64()),
                one((last + 1).astype(np.int32), pa.int32()),
                one(order.astype(np.int32), pa.int32())], names=schema.names)

    (docs.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text"))
     .mapInArrow(invert, schema).write.options(**ROW_GROUPS).parquet(path))
    return docs.sparkSession.read.schema(schema).parquet(path)


def item_phrases(items: DataFrame, window: int = WINDOW, item: str = "item_id",
                 text: str = "text") -> DataFrame:
    """(item, words): each run of ``window`` words of an item, or all of a shorter item."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text"):
            words, bounds = hashed(batch.column("text"), ALPHANUMERIC)
            words = words.view(np.int64)
            for i, name in enumerate(batch.column("item").to_pylist()):
                own = words[bounds[i]:bounds[i + 1]]
                n = min(window, len(own))
                if n:
                    runs = np.lib.stride_tricks.sliding_window_view(own, n)
                    yield pa.RecordBatch.from_arrays([
                        pa.array([name] * len(runs), pa.string()),
                        pa.array(list(runs), pa.list_(pa.int64()))], names=["item", "words"])

    return (items.select(F.col(item).cast("string").alias("item"), F.col(text).cast("string").alias("text"))
            .mapInArrow(cut, "item string, words array<long>").distinct())


def _phrase_hits(words: np.ndarray, word_ends: np.ndarray, positions: np.ndarray, doc_ends: np.ndarray,
                 phrases: np.ndarray, lengths: np.ndarray, slack: int) -> tuple[np.ndarray, np.ndarray]:
    """(phrase, start) of every match in one block; phrases are rows of word hashes, padded."""
    none = np.zeros(0, np.int64), np.zeros(0, np.int64)
    if not len(words) or not len(phrases):
        return none
    place = np.minimum(np.searchsorted(words, phrases), len(words) - 1)
    wanted = np.arange(phrases.shape[1]) < lengths[:, None]
    whole = ((words[place] == phrases) | ~wanted).all(axis=1)
    chosen = np.flatnonzero(whole)
    if not len(chosen):
        return none
    place, wanted = place[chosen], wanted[chosen]
    counts = np.diff(word_ends, prepend=0)
    amount = np.where(wanted, counts[place], np.iinfo(np.int32).max)
    by_rarity = np.argsort(amount, axis=1, kind="stable")
    size = int(doc_ends[-1]) + 1
    postings = np.repeat(np.arange(len(words), dtype=np.int64), counts) * size + positions
    rows = np.arange(len(chosen))
    rarest = place[rows, by_rarity[:, 0]]
    n = counts[rarest]
    row = np.repeat(rows, n)
    nth = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
    start = positions[np.repeat(word_ends[rarest] - n, n) + nth].astype(np.int64) - by_rarity[row, 0]
    doc = np.searchsorted(doc_ends, start + by_rarity[row, 0], "right")
    first, last = np.append(0, doc_ends)[doc], doc_ends[doc] - 1
    fits = (start >= first - slack) & (start + lengths[chosen][row] - 1 <= last + slack)
    row, start, first, last = row[fits], start[fits], first[fits], last[fits]
    for k in range(1, phrases.shape[1]):
        offset = by_rarity[row, k]
        word = place[row, offset].astype(np.int64) * size
        low = word + np.maximum(start + offset - slack, first)
        high = word + np.minimum(start + offset + slack, last)
        at = np.minimum(np.searchsorted(postings, low), len(postings) - 1)
        keep = ((postings[at] >= low) & (postings[at] <= high)) | (k >= lengths[chosen][row])
        row, start, first, last = row[keep], start[keep], first[keep], last[keep]
    return chosen[row], np.clip(start, first, last)


def _merged(doc: np.ndarray, item: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, ...]:
    """Join overlapping or touching spans of the same document and item."""
    order = np.lexsort((start, item, doc))
    doc, item, start, end = doc[order], item[order], start[order], end[order]
    group = np.cumsum(np.append(True, (doc[1:] != doc[:-1]) | (item[1:] != item[:-1]))) * (int(end.max()) + 1)
    reach = np.maximum.accumulate(group + end) - group
    new = np.append(True, (group[1:] != group[:-1]) | (start[1:] > reach[:-1]))
    heads = np.flatnonzero(new)
    return doc[heads], item[heads], start[heads], np.maximum.reduceat(end, heads)


def search(index: DataFrame, phrases: DataFrame, slack: int = 0) -> DataFrame:
    """One row per indexed document: key, n_words and matches (item, start, end in words).

    Overlapping matches of one item are joined. ``phrases`` (item, words) are sent
    to the tasks in groups of at most ``PHRASES_PER_PASS``, so their number may grow.
    """
    kind = index.schema["keys"].dataType.elementType
    schema = T.StructType([T.StructField("block", T.StringType()), T.StructField("doc", T.IntegerType()),
                           T.StructField("key", kind), T.StructField("n_words", T.LongType()),
                           T.StructField("matches", T._parse_datatype_string(MATCHES))])
    passes = -(-phrases.count() // PHRASES_PER_PASS) or 1
    found = None
    for k in range(passes):
        part = phrases if passes == 1 else phrases.where(F.pmod(F.xxhash64("item", "words"), F.lit(passes)) == k)
        rows = part.collect()
        names = sorted({r.item for r in rows}, key=lambda x: (x is not None, x))
        number = {name: i for i, name in enumerate(names)}
        lengths = np.array([len(r.words) for r in rows], np.int64)
        table = np.zeros((len(rows), max(lengths, default=1)), np.int64)
        for i, r in enumerate(rows):
            table[i, :len(r.words)] = r.words
        sent = index.sparkSession.sparkContext.broadcast(
            (table.view(np.uint64), lengths, np.array([number[r.item] for r in rows], np.int64), names))
        hits = index.mapInArrow(_searcher(sent, slack), schema)
        found = hits if found is None else found.unionByName(hits)
    if passes == 1:
        return found.select("key", "n_words", "matches")
    return (found.groupBy("block", "doc").agg(F.first("key").alias("key"), F.first("n_words").alias("n_words"),
                                              F.flatten(F.collect_list("matches")).alias("matches"))
            .select("key", "n_words", "matches"))


def _searcher(sent, slack: int):
    """The function that answers the phrases in ``sent`` from a batch of index blocks."""
    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        phrases, lengths, items, names = sent.value
        names = pa.array(names, pa.string())
        values = lambda batch, name, i: batch.column(name)[i].values
        for batch in batches:
            for i in range(batch.num_rows):
                keys = values(batch, "keys", i)
                doc_ends, words, word_ends, positions = (
                    values(batch, c, i).to_numpy() for c in ("doc_ends", "words", "word_ends", "positions"))
                phrase, start = _phrase_hits(words.view(np.uint64), word_ends, positions, doc_ends,
                                             phrases, lengths, slack)
                doc_starts = np.append(0, doc_ends[:-1])
                doc = np.searchsorted(doc_ends, start, "right")
                item = items[phrase]
                end = np.minimum(start + lengths[phrase], doc_ends[doc])
                if len(doc):
                    doc, item, start, end = _merged(doc, item, start, end)
                spans = pa.StructArray.from_arrays(
                    [names.take(pa.array(item)), pa.array((start - doc_starts[doc]).astype(np.int32)),
                     pa.array((end - doc_starts[doc]).astype(np.int32))], names=["item", "start", "end"])
                bounds = np.searchsorted(doc, np.arange(len(keys) + 1)).astype(np.int32)
                yield pa.RecordBatch.from_arrays([
                    pa.array([batch.column("block")[i].as_py()] * len(keys), pa.string()),
                    pa.array(np.arange(len(keys), dtype=np.int32)), keys,
                    pa.array((doc_ends - doc_starts).astype(np.int64)),
                    pa.ListArray.from_arrays(pa.array(bounds), spans)],
                    names=["block", "doc", "key", "n_words", "matches"])
    return look_up


def covered_words(matches) -> F.Column:
    """How many words of a document lie in any of its matches."""
    spans = F.array_sort(F.transform(matches, lambda m: F.struct(m["start"].alias("s"), m["end"].alias("e"))))
    return F.aggregate(
        spans, F.struct(F.lit(0).alias("n"), F.lit(0).alias("reach")),
        lambda a, s: F.struct((a["n"] + F.greatest(F.lit(0), s["e"] - F.greatest(a["reach"], s["s"]))).alias("n"),
                              F.greatest(a["reach"], s["e"]).alias("reach")),
        lambda a: a["n"].cast("long"))


def contamination(docs: DataFrame, items: DataFrame, key: str = "doc_id", slack: int = 0, least: int = 1) -> DataFrame:
    """Index ``docs`` and return each document's matches with the phrases of ``items`` of ``least`` words or more."""
    index = build_index(docs, new_run_folder(docs.sparkSession, "phrase-index"), key)
    return search(index, item_phrases(items).where(F.size("words") >= least), slack)


def contamination_report(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document repeats benchmark passages of ten words or more."""
    found = contamination(spark.read.parquet(f"{folder}/documents.parquet"),
                          spark.read.parquet(f"{folder}/benchmark.parquet"))
    items = F.array_sort(F.array_distinct(F.transform("matches", lambda m: m["item"])))
    hit = covered_words(F.col("matches"))
    return found.select(F.col("key").alias("doc_id"), "n_words", hit.alias("n_hit"),
                        F.size(items).cast("long").alias("n_items"),
                        F.sha2(F.array_join(items, ",").cast("binary"), 256).alias("items_sha256"),
                        (hit > 0).alias("contaminated"), "matches")
