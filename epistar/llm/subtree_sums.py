"""Sums over every subtree of a forest, by parallel tree contraction.

Each round removes all leaves, adding their sums to their parents (rake), and about half
of the nodes in chains of single children, adding theirs to the edge below (compress). A
tree of any shape is so gone after a number of rounds that grows with the logarithm of
its size, not with its depth. Going back through the rounds, every node taken out of a
chain gets its own sum plus that of the node below it.

A node is named by a struct that begins with its ``depth``, which rises from parent to
child. Every round is checkpointed, so a lost executor repeats one round at most.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epistar.sources.tables import reliable_checkpoint

#: Nodes per task, about: rounds over few nodes then write few small files.
TASK_NODES = 100_000


def subtree_sums(nodes: DataFrame, values: list[str]) -> DataFrame:
    """(node, values): each value added up over the node and all below it.

    ``nodes`` holds node, parent (null at a root) and whole-number values, one row per node.
    """
    edge = {v: f"edge_{v}" for v in values}  # sums of the nodes taken out between a node and its parent
    alive = nodes.select("node", "parent", *values, *[F.lit(0).cast("long").alias(e) for e in edge.values()])
    rounds = []
    while True:
        size = alive.agg(F.count("*").alias("n"), F.max("node.depth").alias("deepest")).first()
        if not size.n:
            break
        tasks = 1 + size.n // TASK_NODES
        bit = 1 << len(rounds) % max(1, int(size.deepest).bit_length())
        result = reliable_checkpoint(_contract(alive, values, edge, bit, tasks).coalesce(tasks))
        rounds.append((result, tasks))
        alive = result.where("NOT done").select(*alive.columns)
    return _expand(nodes, rounds, values)


def _contract(alive: DataFrame, values: list[str], edge: dict[str, str], bit: int, tasks: int) -> DataFrame:
    """One round: leaves marked ``done``, and the rest of the nodes without those ``skipped``.

    A chain's node is taken out if its depth has ``bit`` and its parent's has not, so never
    together with a neighbour. The node below it keeps its name and what its sum lacks.
    """
    below = alive.where("parent IS NOT NULL").groupBy("parent").agg(
        F.count("*").alias("children"), F.min("node").alias("child")).withColumnRenamed("parent", "at")
    state = alive.join(below, alive.node == below["at"], "left").drop("at").coalesce(tasks)
    leaves = state.where("children IS NULL")
    raked = leaves.where("parent IS NOT NULL").groupBy(F.col("parent").alias("at")).agg(
        *[F.sum(F.col(v) + F.col(e)).alias(f"up_{v}") for v, e in edge.items()])
    inner = state.where("children IS NOT NULL").join(raked, F.col("node") == F.col("at"), "left")
    has = lambda column: F.col(f"{column}.depth").bitwiseAND(bit) != 0
    chained = F.coalesce((F.col("children") == 1) & F.col("at").isNull() & has("node") & ~has("parent"), F.lit(False))
    inner = inner.select("node", "parent", "child", chained.alias("chained"), *edge.values(),
                         *[(F.col(v) + F.coalesce(f"up_{v}", F.lit(0))).alias(v) for v in values])
    out = inner.where("chained").select(
        F.col("child").alias("at"), F.col("node").alias("skipped"), F.col("parent").alias("above"),
        *[F.col(v).alias(f"own_{v}") for v in values], *[F.col(e).alias(f"over_{v}") for v, e in edge.items()])
    rest = inner.where("NOT chained").join(out, F.col("node") == F.col("at"), "left").select(
        "node", F.coalesce("above", "parent").alias("parent"), *values,
        *[(F.col(e) + F.coalesce(F.col(f"own_{v}") + F.col(f"over_{v}"), F.lit(0))).alias(e) for v, e in edge.items()],
        F.lit(False).alias("done"), "skipped", *[(F.col(e) + F.col(f"own_{v}")).alias(f"lacks_{v}") for v, e in edge.items()])
    return rest.unionByName(leaves.select("node", "parent", *values, *edge.values(), F.lit(True).alias("done")),
                            allowMissingColumns=True)


def _expand(nodes: DataFrame, rounds: list[tuple[DataFrame, int]], values: list[str]) -> DataFrame:
    """Every node's sums, from the last round back to the first."""
    known = nodes.select("node", *values).limit(0)
    for k, (result, tasks) in reversed(list(enumerate(rounds))):
        skipped = result.where("skipped IS NOT NULL").select(
            "skipped", F.col("node").alias("child"), *[f"lacks_{v}" for v in values])
        found = skipped.join(known, skipped.child == known.node).select(
            F.col("skipped").alias("node"), *[(F.col(v) + F.col(f"lacks_{v}")).alias(v) for v in values])
        known = reduce(DataFrame.unionByName, [known, result.where("done").select("node", *values), found])
        if k:
            known = reliable_checkpoint(known.coalesce(tasks))
    return known
