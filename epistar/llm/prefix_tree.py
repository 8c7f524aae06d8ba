"""The tree of shared beginnings of conversations, and what a cache of them would save.

Conversations that start with the same turns share the nodes of these turns. A model that
keeps its state at every node reads each shared turn once, so a turn saves its bytes
for every conversation through its node but one.

Turns are first put in order over the whole table and given a fixed-size digest, so
neither a conversation with very many turns nor a turn that very many share gathers in
one task. A node is known by its depth and a 128-bit digest of its turns, made by
exclusive or, and is named by its smallest conversation.

Rows: a null role or text counts as empty; null turns come first; turns with equal numbers are
ordered by role and text, and repeated rows are repeated turns. Rows without
``conv_id`` are left out. An empty table gives an empty result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from epistar.llm.subtree_sums import subtree_sums
from epistar.operators.keys import assign_keys
from epistar.sources.tables import reliable_checkpoint

#: Turns of a conversation whose digests are run through in one piece.
STRETCH = 1000
#: Rows of the ordered table whose conversations' ids are joined into one text.
PIECE = 10_000


def in_order(turns: DataFrame, key: str, order: list[str]) -> DataFrame:
    """The rows with ``row``, their number in the whole table, and ``place`` in their ``key``, from 0."""
    rows = assign_keys(turns, [key, *order], "row")
    first = rows.groupBy(F.col(key).alias("of")).agg(F.min("row").alias("first"))
    return rows.join(first, F.col(key) == F.col("of")).withColumn("place", F.col("row") - F.col("first")).drop("of", "first")


def _steps(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """(conv, row, depth, bytes, own_a, own_b): a start at depth 0 and every turn, in order."""
    filled = turns.where("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("long").alias("conv"), "turn", *[F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")])
    rows = filled.select("conv", F.lit(1).alias("kind"), "turn", "role", F.octet_length("text").cast("long").alias("bytes"),
                         F.xxhash64(F.lit(1), "role", "text").alias("a"), F.xxhash64(F.lit(2), "role", "text").alias("b"))
    # Ties are broken by the digest, which stands for the text here.
    starts = filled.select("conv")
    if conversations is not None:
        starts = starts.unionByName(conversations.where("conv_id IS NOT NULL").select(F.col("conv_id").cast("long").alias("conv")))
    starts = starts.distinct().withColumns({"kind": F.lit(0), "bytes": F.lit(0).cast("long"), "a": F.lit(0).cast("long"), "b": F.lit(0).cast("long")})
    both = in_order(rows.unionByName(starts, allowMissingColumns=True), "conv", ["kind", "turn", "role", "a", "b"])
    own = lambda c: F.when(F.col("place") == 0, 0).otherwise(F.xxhash64("place", c))
    return both.select("conv", "row", F.col("place").alias("depth"), "bytes", own("a").alias("own_a"), own("b").alias("own_b"))


def _prefixes(steps: DataFrame) -> DataFrame:
    """The steps with ``a`` and ``b``, the digest of all turns up to them."""
    steps = steps.withColumn("stretch", F.floor(F.col("depth") / STRETCH))
    inside = Window.partitionBy("conv", "stretch").orderBy("depth")
    run = steps.select("*", *[F.bit_xor(f"own_{c}").over(inside).alias(c) for c in "ab"])
    whole = run.where(F.col("depth") % STRETCH == STRETCH - 1).select("conv", F.col("stretch"), "a", "b")
    earlier = Window.partitionBy("conv").orderBy("stretch")
    before = whole.select("conv", (F.col("stretch") + 1).alias("stretch"),
                          *[F.bit_xor(c).over(earlier).alias(f"before_{c}") for c in "ab"])
    add = lambda c: F.col(c).bitwiseXOR(F.coalesce(f"before_{c}", F.lit(0))).alias(c)
    return run.join(before, ["conv", "stretch"], "left").select("conv", "row", "depth", "bytes", "own_a", "own_b", add("a"), add("b"))


def _nodes(prefixes: DataFrame) -> DataFrame:
    """One row per node: its name, digest and parent, its conversations and its turn's bytes."""
    seen = prefixes.groupBy("depth", "a", "b").agg(
        F.min("conv").alias("conv_id"), F.count("*").alias("n_convs"), F.min("bytes").alias("bytes"),
        *[F.min(F.col(c).bitwiseXOR(F.col(f"own_{c}"))).alias(f"up_{c}") for c in "ab"])
    seen = reliable_checkpoint(seen.withColumn("node", F.struct("depth", "conv_id")))
    above = seen.select(F.col("node").alias("parent"), (F.col("depth") + 1).alias("depth"),
                        F.col("a").alias("up_a"), F.col("b").alias("up_b"))
    # All first turns hang from the one root; joining them by its digest would bring them to one task.
    root = above.where("depth = 1").select("parent")
    deeper = seen.where("depth > 1").join(above.where("depth > 1"), ["depth", "up_a", "up_b"])
    first = seen.where("depth = 1").crossJoin(F.broadcast(root))
    linked = seen.where("depth = 0").unionByName(first, allowMissingColumns=True).unionByName(deeper)
    return linked.drop("up_a", "up_b")


def _hash_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each node's ids, fed piece by piece from rows sorted by node and piece."""
    at, digest = None, None
    for batch in batches:
        done = []
        for row in batch.to_pylist():
            here = row["depth"], row["a"], row["b"]
            if here != at:
                if at is not None:
                    done.append((*at, digest.hexdigest()))
                at, digest = here, hashlib.sha256()
            else:
                digest.update(b",")
            digest.update(row["ids"].encode())
        yield _digests(done)
    if at is not None:
        yield _digests([(*at, digest.hexdigest())])


def _digests(rows: list[tuple]) -> pa.RecordBatch:
    columns = [pa.array([r[i] for r in rows], t) for i, t in enumerate([pa.int64()] * 3 + [pa.string()])]
    return pa.RecordBatch.from_arrays(columns, names=["depth", "a", "b", "ends_sha256"])


def _ends(prefixes: DataFrame) -> DataFrame:
    """(depth, a, b, ends_sha256): the conversations that end at a node, by rising id."""
    last = prefixes.groupBy("conv").agg(F.max_by(F.struct("depth", "a", "b", "row"), "depth").alias("last")).select("conv", "last.*")
    # Rows are numbered by rising conversation, so pieces hold consecutive ranges of ids.
    pieces = last.groupBy("depth", "a", "b", F.floor(F.col("row") / PIECE).alias("piece")).agg(
        F.array_join(F.array_sort(F.collect_list("conv")).cast("array<string>"), ",").alias("ids"))
    ordered = pieces.repartition("depth", "a", "b").sortWithinPartitions("depth", "a", "b", "piece")
    return ordered.mapInArrow(_hash_pieces, "depth long, a long, b long, ends_sha256 string")


def conversation_tree(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per shared beginning of the conversations in ``turns`` (conv_id, turn, role, text).

    ``conversations`` may list further ``conv_id`` that have no turns; they end at the root.
    """
    prefixes = reliable_checkpoint(_prefixes(_steps(turns, conversations)))
    nodes = reliable_checkpoint(_nodes(prefixes))
    children = nodes.where("parent IS NOT NULL").groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    nodes = reliable_checkpoint(nodes.join(children, "node", "left").fillna(0, ["n_children"]))
    sums = subtree_sums(nodes.select(
        "node", "parent", (F.col("n_children") == 0).cast("long").alias("n_leaves"),
        ((F.col("n_convs") - 1) * F.col("bytes")).alias("saved_tokens")), ["n_leaves", "saved_tokens"])
    return (nodes.join(sums, "node").join(_ends(prefixes), ["depth", "a", "b"], "left").select(
        "conv_id", "depth", F.col("parent.conv_id").alias("parent_conv_id"), "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256")))
