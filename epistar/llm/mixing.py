"""Mix document sources to target weights along a curriculum.

Each source has a weight schedule over training time 0 to 1, given as straight
lines between knots. Its integral is the source's share of all words. A source is
never repeated more than ``MAX_REPEATS`` times: what its share exceeds that by goes
to the others by weight. Each source's documents stand in a fixed shuffled order,
so that every word taken has a place in the source's cumulative demand; inverting
the integrated schedule turns that place into a training position.

Running totals are summed in two steps, over cells of a few thousand documents and
inside each cell, so no source is ever sorted or summed in one task.

Rows: a null text has size 0 and is never worth words; a null source is a source of
its own, last in order; equal rows count as often as they occur; an empty table
gives an empty result; all columns are kept, whatever their names.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

MAX_REPEATS = 3
#: Documents in a cell, about.
CELL_DOCS = 4096
#: Weights of the sources in code-point order, repeated; each as knots (time, weight).
FADING = [(0.0, 7.5), (1.0, 2.5)]
STEADY = [(0.0, 2.0), (1.0, 2.0)]
RISING = [(0.0, 0.25), (0.5, 0.75), (1.0, 2.25)]
CURRICULUM = [FADING, STEADY, RISING]

WORD = r"[^\x20\x09-\x0D]+"


def _segments(knots: list[tuple[float, float]]) -> tuple[float, list[tuple[float, ...]]]:
    """The schedule's integral, and (time, weight, slope, demand before, demand after) per line."""
    out, total = [], 0.0
    for (t0, w0), (t1, w1) in zip(knots, knots[1:]):
        area = (t1 - t0) * (w0 + w1) / 2
        out.append((t0, w0, (w1 - w0) / (t1 - t0), total, total + area))
        total += area
    return total, out


def _schedule_table(spark: SparkSession, curriculum) -> DataFrame:
    rows = [(k, *_segments(knots)) for k, knots in enumerate(curriculum)]
    return spark.createDataFrame(rows, "nth int, weight double, segments array<struct<"
                                       "time:double, weight:double, slope:double, before:double, after:double>>")


def source_targets(sizes: DataFrame, curriculum=CURRICULUM, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Words to take from each source: one row per row of ``sizes`` (source, source_size).

    The fair level per unit of weight is found without a loop: with sources ordered
    by limit over weight, the level left after setting aside the limits before a
    source rises as long as sources hit their limit and falls afterwards.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    table = (sizes.withColumn("nth", (F.row_number().over(order) - 1) % len(curriculum))
             .join(F.broadcast(_schedule_table(sizes.sparkSession, curriculum)), "nth"))
    limit = F.lit(max_repeats) * F.col("source_size")
    before = Window.orderBy(limit / F.col("weight"), "source").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    level = ((F.sum("source_size").over(everything) - F.coalesce(F.sum(limit).over(before), F.lit(0)))
             / (F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))))
    return (table.withColumn("level", level)
            .withColumn("target", F.least(F.max("level").over(everything) * F.col("weight"), limit.cast("double")))
            .select("source", "source_size", "target", "weight", "segments"))


def training_position(demand: Column, segments: Column, weight: Column) -> Column:
    """The time at which a source's integrated schedule reaches a share ``demand`` of its total."""
    def invert(line: Column) -> Column:
        left = F.greatest(demand * weight - line["before"], F.lit(0.0))
        root = F.sqrt(F.greatest(line["weight"] * line["weight"] + 2 * line["slope"] * left, F.lit(0.0)))
        return line["time"] + F.when(left > 0, 2 * left / (line["weight"] + root)).otherwise(0.0)
    reached = F.filter(segments, lambda s: demand * weight <= s["after"])
    return F.least(invert(F.coalesce(F.get(reached, F.lit(0)), F.element_at(segments, -1))), F.lit(1.0))


def allot(docs: DataFrame, curriculum=CURRICULUM, max_repeats: int = MAX_REPEATS, key: str = "doc_id",
          source: str = "source", text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Per document: ``row`` (its columns, or ``keep``), size, source_size, target and positions.

    ``positions`` holds one training position for each time the document is taken.
    A document is taken whole when the middle of its words lies within the target.
    """
    cells = max(1, docs.count() // CELL_DOCS)
    place = F.xxhash64(F.col(key), F.col(source))
    sized = docs.select(
        F.struct(*(keep or docs.columns)).alias("row"), F.col(source).alias("source"),
        F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        F.coalesce(F.concat(F.lit("="), F.col(source)), F.lit("")).alias("group"),
        place.alias("place"), F.pmod(place, F.lit(cells)).alias("cell"))
    totals = sized.groupBy("group", "cell").agg(F.sum("size").alias("cell_size"), F.first("source").alias("source"))
    sources = source_targets(totals.groupBy("source").agg(F.sum("cell_size").alias("source_size")),
                             curriculum, max_repeats)
    by_cell = Window.partitionBy("group").orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    starts = (totals.withColumn("cell_start", F.coalesce(F.sum("cell_size").over(by_cell), F.lit(0)))
              .alias("c").join(sources.alias("s"), F.col("c.source").eqNullSafe(F.col("s.source")))
              .select("group", "cell", "cell_start", "source_size", "target", "weight", "segments"))
    inside = (Window.partitionBy("group", "cell").orderBy("place", "size")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    middle = F.col("cell_start") + F.sum("size").over(inside) - F.col("size") / 2
    repeats = F.transform(F.sequence(F.lit(0), F.lit(max_repeats - 1)),
                          lambda k: F.col("middle") + k * F.col("source_size"))
    taken = F.when(F.col("size") > 0, F.filter(repeats, lambda at: at <= F.col("target"))).otherwise(
        F.array().cast("array<double>"))
    return (sized.join(starts, ["group", "cell"]).withColumn("middle", middle)
            .select("row", "size", "source_size", "target", F.transform(taken, lambda at: training_position(
                at / F.col("target"), F.col("segments"), F.col("weight"))).alias("positions")))


def mix(docs: DataFrame, curriculum=CURRICULUM, max_repeats: int = MAX_REPEATS, position: str | None = None,
        **columns: str) -> DataFrame:
    """The training order: each taken document once per repeat, range-sorted by position.

    Files keep no order, so a table that is stored needs the position in a column, named ``position``.
    """
    ordered = (allot(docs, curriculum, max_repeats, **columns)
               .select("row", F.explode("positions").alias("position")).orderBy("position"))
    return ordered.select("row.*", *([F.col("position").alias(position)] if position else []))


def mixture_plan(spark: SparkSession, folder: str) -> DataFrame:
    """What the mix takes of each document, in the order of first use."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return (allot(docs, keep=["doc_id", "source"])
            .select("row.*", "size", "source_size", "target",
                    (F.size("positions") * F.col("size")).alias("taken"), "positions")
            .orderBy(F.get("positions", F.lit(0)).asc_nulls_last(), "doc_id"))
