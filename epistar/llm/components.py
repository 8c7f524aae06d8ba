"""Connected components of an undirected graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epistar.sources.tables import reliable_checkpoint


#: Edges per task, about: passes over few edges then write few small shuffle files.
TASK_EDGES = 100_000


def _tie(edges: DataFrame, upward: bool, parts: int) -> DataFrame:
    """Tie each node's neighbours (only the larger ones if ``upward``) to its smallest one.

    The edges of a node are dealt over up to ``parts`` keys, so that the centre of a large
    component needs no task of its own; its smallest neighbour is repeated for each key used.
    """
    if parts > 1:
        edges = edges.withColumn("part", F.pmod(F.xxhash64("b"), F.lit(parts)))
        dealt = edges.groupBy("a", "part").agg(F.min("b").alias("low"))
        low = dealt.groupBy("a").agg(F.min("low").alias("low"), F.collect_list("part").alias("part"))
        low = low.withColumn("low", F.least("a", "low"))
        tied = edges.join(low.select("a", "low", F.explode("part").alias("part")), ["a", "part"])
    else:
        low = edges.groupBy("a").agg(F.min("b").alias("low")).withColumn("low", F.least("a", "low"))
        tied = edges.join(low, "a")
    if upward:
        return tied.where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return tied.select(F.col("b").alias("a"), F.col("low").alias("b")).unionByName(
        low.select("a", F.col("low").alias("b"))).where("a != b")


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component): the smallest node that each node of ``edges`` (a, b) can reach.

    Alternates between tying every node's larger neighbours and all its smaller
    neighbours to its smallest one, until each component is a star. Each pass is
    checkpointed, so a lost executor repeats one pass at most.
    """
    edges = reliable_checkpoint(edges.where("a != b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    state = None
    while True:
        reached = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b") % 1_000_003)).first()
        if reached == state or not reached[0]:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
        state = reached
        tasks = 1 + reached[0] // TASK_EDGES
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))).coalesce(tasks)
        larger = _tie(both, True, tasks).coalesce(tasks).distinct().coalesce(tasks)
        edges = reliable_checkpoint(_tie(larger, False, tasks).coalesce(tasks).distinct().coalesce(tasks))
