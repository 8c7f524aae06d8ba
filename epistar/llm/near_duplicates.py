"""Link documents whose word shingles overlap, and name the groups that links connect.

Documents link when the Jaccard similarity of their shingle sets reaches a
percentage. Equal sets are one node of the graph from the start.

To spread the search, each set gives ``RUNS`` hashes of short runs of its shingles. Sets
with a common run form candidate groups; two sets of 80 percent similarity have none
with a probability of up to one in 4,900, at 85 percent up to one in 10**7, highest for
sets of about 35 shingles. Whole groups are packed
into bins, and a signature tree finds each bin's links exactly. A group larger than a bin is cut into blocks
that share some members; what that leaves outside the group's main component is then
compared with every block, so no link between components is lost.

Rows: a null or empty text has no shingles and links with nothing; a text with fewer
words than a shingle is one shingle; equal rows are in one component; rows without
key are no one's smallest key; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epistar.llm.components import connected_components
from epistar.llm.signature_tree import SignatureTree
from epistar.llm.words import UNSPACED, hashed, mix, pieces
from epistar.sources.tables import new_run_folder, reliable_checkpoint

WORDS, PERCENT = 5, 80
#: Runs of shingles that a set is found by, and shingles in a run of all but small sets.
RUNS, RUN_LENGTH = 60, 8
#: Sets searched by one tree, about.
BIN_SETS = 1000
#: Members that all blocks of a group share.
SHARED = 16


def shingle_sets(column: pa.Array, words: int) -> tuple[np.ndarray, np.ndarray]:
    """(shingles, bounds): the sorted distinct shingle hashes of each text."""
    word, bounds = hashed(column, UNSPACED)
    length = np.diff(bounds)
    doc = np.repeat(np.arange(len(length)), length)
    rank = np.arange(len(word)) - bounds[doc]
    mine = np.zeros(len(word), np.uint64)
    for k in range(words):  # a short text's words stay in one shingle, read from its start
        inside = np.flatnonzero(rank + k < length[doc])
        mine[inside] = mix(mine[inside] * np.uint64(0x9E3779B97F4A7C15) + word[inside + k] + np.uint64(k + 1))
    keep = (rank <= length[doc] - words) | (rank == 0)
    doc, mine = doc[keep], mine[keep]
    order = np.lexsort((mine, doc))
    doc, mine = doc[order], mine[order]
    new = np.append(True, (doc[1:] != doc[:-1]) | (mine[1:] != mine[:-1]))[:len(doc)]
    return mine[new], np.searchsorted(doc[new], np.arange(len(length) + 1))


def _sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(values), dtype=np.uint64)])
    return mix(total[bounds[1:]] - total[bounds[:-1]] + np.diff(bounds).astype(np.uint64))


def set_ids(shingles: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each whole set."""
    return _sums(shingles, bounds).view(np.int64)


def run_hashes(shingles: np.ndarray, size_class: int) -> np.ndarray:
    """Hashes of short runs of a set's shingles, by which it meets similar sets of the size class.

    Shingles stand on a circle in hash order; a run is the first few of them from a
    fixed point on. Both sets have the same run with probability J ** length. Sets too
    small for ``RUNS`` separate runs are put on several circles, each hashed anew.
    """
    length = min(RUN_LENGTH, 1 + (1 << size_class) // 4)
    points = min(RUNS, max(1, (1 << size_class) // (2 * RUN_LENGTH)))
    circles = -(-RUNS // points)
    seeds = np.arange(1, circles + 1, dtype=np.uint64) * np.uint64(0xA0761D6478BD642F)
    circle = np.sort(mix(shingles[None, :] ^ seeds[:, None]), axis=1)
    from_point = np.array([(k << 64) // points for k in range(points)], np.uint64)
    first = np.stack([np.searchsorted(row, from_point) for row in circle])
    run = (first[:, :, None] + np.arange(length)) % len(shingles)
    total = mix(np.take_along_axis(circle[:, None, :], run, axis=2)).sum(axis=2, dtype=np.uint64)
    seed = np.arange(circles * points, dtype=np.uint64) + np.uint64((size_class << 40) + 1)
    return mix(total.ravel() ^ mix(seed))


def _describe(words: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in pieces(batches, "text"):
        shingles, bounds = shingle_sets(batch.column("text"), words)
        yield pa.RecordBatch.from_arrays(
            [batch.column("key"), pa.array(np.diff(bounds)), pa.array(set_ids(shingles, bounds))],
            names=["key", "n_shingles", "node"])


def _sign(words: int, percent: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(run, node) for each run of each set, and (null, node, other) for sets found to share one here."""
    seen: set[int] = set()
    for batch in pieces(batches, "text"):
        shingles, bounds = shingle_sets(batch.column("text"), words)
        nodes = set_ids(shingles, bounds)
        runs, owners = [], []
        for i in np.flatnonzero(np.diff(bounds)).tolist():
            if (node := int(nodes[i])) in seen:
                continue
            seen.add(node)
            own = shingles[bounds[i]:bounds[i + 1]]
            size_class = len(own).bit_length() - 1
            classes = [size_class]
            if 100 * len(own) >= percent * (2 << size_class):
                classes.append(size_class + 1)
            for c in classes:
                runs.append(run_hashes(own, c))
                owners.append(np.full(len(runs[-1]), node))
        if not runs:
            continue
        run, owner = np.concatenate(runs).view(np.int64), np.concatenate(owners)
        order = np.argsort(run, kind="stable")
        run, owner = run[order], owner[order]
        first = np.append(True, run[1:] != run[:-1])
        hub = owner[np.maximum.accumulate(np.where(first, np.arange(len(run)), 0))]
        pairs = np.unique(np.stack([owner[~first], hub[~first]], axis=1), axis=0)
        yield pa.RecordBatch.from_arrays(
            [pa.concat_arrays([pa.array(run[first]), pa.nulls(len(pairs), pa.int64())]),
             pa.array(np.concatenate([owner[first], pairs[:, 0]])),
             pa.concat_arrays([pa.nulls(int(first.sum()), pa.int64()), pa.array(pairs[:, 1])])],
            names=["run", "node", "other"])


def _meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Tie the nodes of each run to the run's first node; rows come sorted by run."""
    last, hub = None, 0
    for batch in batches:
        if not batch.num_rows:
            continue
        told = np.asarray(batch.column("other").is_valid())
        other = batch.column("other").fill_null(0).to_numpy()
        node, run = batch.column("node").to_numpy(), batch.column("run").fill_null(0).to_numpy()
        ties = [np.stack([node[told], other[told]], axis=1)]
        node, run = node[~told], run[~told]
        if len(run):
            first = np.append(last is None or run[0] != last, run[1:] != run[:-1])
            at = np.maximum.accumulate(np.where(first, np.arange(len(run)), -1))
            hubs = np.where(at < 0, hub, node[at])
            last, hub = run[-1], hubs[-1]
            ties.append(np.stack([node[~first], hubs[~first]], axis=1))
        pairs = np.unique(np.concatenate(ties), axis=0)
        yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], names=["a", "b"])


def _sets(words: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in pieces(batches, "text"):
        shingles, bounds = shingle_sets(batch.column("text"), words)
        # Rows that share a key come with it; one of them may have no shingles.
        full = pa.array(np.diff(bounds) > 0)
        data = pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, [
            None, pa.py_buffer((bounds * 8).astype(np.int64)), pa.py_buffer(shingles)]).cast(pa.binary())
        yield pa.RecordBatch.from_arrays([batch.column("bins"), pa.array(set_ids(shingles, bounds)), data],
                                         names=["bins", "node", "shingles"]).filter(full)


def _link_bin(percent: int, table: pa.Table) -> pa.Table:
    nodes, first = np.unique(table.column("node").to_numpy(), return_index=True)
    held = table.column("shingles").combine_chunks()
    sets = [np.frombuffer(held[int(i)].as_buffer(), np.uint64) for i in first]
    links = np.array(SignatureTree(sets, percent).links(), np.int64).reshape(-1, 2)
    return pa.table({"a": nodes[links[:, 0]], "b": nodes[links[:, 1]]})


def _search(docs: DataFrame, members: DataFrame, words: int, percent: int) -> DataFrame:
    """The links (a, b) inside each bin; members: key and the bins it belongs to."""
    return (docs.join(members, "key").select("bins", "text")
            .mapInArrow(partial(_sets, words), "bins array<long>, node long, shingles binary")
            .select(F.explode("bins").alias("bin"), "node", "shingles")
            .groupBy("bin").applyInArrow(lambda table: _link_bin(percent, table), "a long, b long"))


def near_duplicate_components(docs: DataFrame, words: int = WORDS, percent: int = PERCENT,
                              key: str = "doc_id", text: str = "text") -> DataFrame:
    """Key, n_shingles and component of every document: the smallest key that links reach."""
    spark = docs.sparkSession
    docs = docs.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text"))
    kind = docs.schema["key"].dataType.simpleString()
    path = new_run_folder(spark, "shingle-sets")
    docs.mapInArrow(partial(_describe, words), f"key {kind}, n_shingles long, node long").write.parquet(path)
    described = spark.read.parquet(path)
    nodes = described.where("n_shingles > 0").groupBy("node").agg(F.min("key").alias("key"))

    met = (docs.select("text").mapInArrow(partial(_sign, words, percent), "run long, node long, other long")
           .repartition(F.coalesce("run", "node")).sortWithinPartitions("run").mapInArrow(_meet, "a long, b long"))
    groups = reliable_checkpoint(connected_components(met).join(nodes, "node"))
    sizes = groups.groupBy("component").agg(F.count("*").alias("size"))
    bins = max(1, groups.count() // BIN_SETS)
    blocks = F.ceil(F.col("size") / BIN_SETS)
    in_block = lambda k: F.xxhash64("component", k)
    large = F.col("size") > 2 * BIN_SETS
    shared = F.pmod(F.xxhash64("node"), F.col("size")) < SHARED
    placed = groups.join(sizes, "component").withColumn("large", large).withColumn(
        "block", F.pmod(F.xxhash64("node", F.lit(1)), blocks))
    members = placed.select("key", F.when(~large, F.array(F.pmod(F.xxhash64("component"), F.lit(bins))))
                            .when(shared, F.transform(F.sequence(F.lit(0), blocks - 1), in_block))
                            .otherwise(F.array(in_block(F.col("block")))).alias("bins"))
    links = reliable_checkpoint(_search(docs, members, words, percent))
    found = connected_components(links)

    inside = (placed.where("large").join(found.withColumnRenamed("component", "linked"), "node", "left")
              .withColumn("linked", F.coalesce("linked", "node")))
    main = (inside.groupBy("component", "linked").agg(F.count("*").alias("n"))
            .groupBy("component").agg(F.max_by("linked", F.struct("n", "linked")).alias("main"), F.sum("n").alias("all"),
                                      F.max("n").alias("most")).where(F.col("all") > F.col("most")))
    inside = reliable_checkpoint(inside.join(main, "component").withColumn("rest", F.col("linked") != F.col("main"))
                                 .withColumn("chunks", F.ceil((F.col("all") - F.col("most")) / BIN_SETS)))
    if inside.count():
        chunk = F.pmod(F.xxhash64("node", F.lit(2)), F.col("chunks"))
        pair = lambda block, k: F.xxhash64("component", block, k)
        with_all = F.transform(F.sequence(F.lit(0), blocks - 1), lambda k: pair(k, chunk))
        with_rest = F.transform(F.sequence(F.lit(0), F.col("chunks") - 1), lambda k: pair(F.col("block"), k))
        members = inside.select("key", F.when(F.col("rest"), F.array_union(with_all, with_rest))
                                .otherwise(with_rest).alias("bins"))
        found = connected_components(links.unionByName(_search(docs, members, words, percent)))

    joined = nodes.join(found, "node", "left").withColumn("component", F.coalesce("component", "node"))
    smallest = joined.groupBy("component").agg(F.min("key").alias("smallest"))
    named = joined.join(smallest, "component").select("node", "smallest")
    return (described.join(named, "node", "left")
            .select("key", "n_shingles", F.coalesce("smallest", "key").alias("component_id")))


def linked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents linked by at least 85 percent of their four-word shingles."""
    found = near_duplicate_components(spark.read.parquet(f"{folder}/documents.parquet"), words=4, percent=85)
    return found.withColumnRenamed("key", "doc_id")
