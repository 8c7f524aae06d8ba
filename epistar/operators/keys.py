"""Surrogate keys, insert-if-absent and conditional updates for Parquet tables.

Parquet tables have no sequences, unique constraints or ``UPDATE``; these
operators give the same guarantees with DataFrame operations that run in
parallel: no global window over a whole table, no collect to the driver.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..sources.tables import reliable_checkpoint

_POS_BITS = 33  # monotonically_increasing_id keeps the row position in its low 33 bits


def assign_keys(df: DataFrame, order_by: list[str], id_col: str,
                start: Column | int = 1, partitions: int | None = None) -> DataFrame:
    """Number rows ``start, start + 1, ...`` in ``order_by`` order, without gaps.

    ``order_by`` must be unique per row. Rows are range-partitioned and sorted
    in parallel; each partition's offset is the count of the rows in earlier
    partitions, found from a table with one row per partition. Without
    ``partitions`` adaptive execution sizes the range partitions; the
    numbered rows are checkpointed, so the layout is fixed once numbered.
    """
    ranged = (df.repartitionByRange(partitions, *order_by) if partitions
              else df.repartitionByRange(*order_by))
    ordered = (ranged.sortWithinPartitions(*order_by)
               .withColumn("_mid", F.monotonically_increasing_id()))
    # Materialise the numbered rows once (reliable checkpoint in the shared
    # folder): the partition counts and the rows must come from the same
    # partitioning, and recomputing the range bounds could differ.
    tagged = (ordered
              .withColumn("_part", F.shiftright("_mid", _POS_BITS))
              .withColumn("_pos", F.col("_mid").bitwiseAND((1 << _POS_BITS) - 1)))
    tagged = reliable_checkpoint(tagged)
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    # One row per partition: bounded by the partition count, safe to broadcast.
    offsets = (tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
               .withColumn("_off", F.coalesce(F.sum("_n").over(before), F.lit(0)))
               .select("_part", "_off"))
    first = start if isinstance(start, Column) else F.lit(start)
    return (tagged.join(F.broadcast(offsets), "_part")
            .withColumn(id_col, (first + F.col("_off") + F.col("_pos")).cast("long"))
            .drop("_mid", "_part", "_pos", "_off"))


def partitions_by_rows(frames, rows: int = 250_000) -> int:
    """Partitions for the rows of all ``frames`` together, about ``rows`` each.

    A task's memory then stays the same however large the tables are. Parquet files hold
    their row counts, so counting reads no data.
    """
    counts = [df.agg(F.count(F.lit(1)).alias("n")) for df in frames]
    return max(1, -(-reduce(DataFrame.unionAll, counts).agg(F.sum("n")).first()[0] // rows))


def max_key(df: DataFrame, id_col: str) -> int:
    """The largest stored id, 0 for an empty table (one aggregate value)."""
    return int(df.agg(F.coalesce(F.max(id_col), F.lit(0))).first()[0])


def insert_if_absent(existing: DataFrame, incoming: DataFrame, keys: list[str],
                     id_col: str, order_by: list[str] | None = None) -> DataFrame:
    """``INSERT ... ON CONFLICT DO NOTHING``: stored rows win, new keys get new ids.

    ``incoming`` must already hold one row per key. New ids continue after the
    largest stored id, in ``order_by`` order (the keys by default). The result
    has an ``is_new`` flag.
    """
    stored = existing.withColumn("is_new", F.lit(False))
    fresh = incoming.join(existing.select(*keys), keys, "left_anti")
    top = max_key(existing, id_col)
    fresh = assign_keys(fresh.drop(id_col) if id_col in fresh.columns else fresh,
                        order_by or keys, id_col, start=F.lit(top + 1))
    fresh = fresh.withColumn("is_new", F.lit(True))
    return stored.unionByName(fresh.select(*stored.columns))


def update_where(df: DataFrame, condition: Column, assignments: dict[str, Column]) -> DataFrame:
    """Conditional ``UPDATE``: assigned columns change where ``condition`` holds."""
    return df.withColumns({c: F.when(condition, v).otherwise(F.col(c))
                           for c, v in assignments.items()})
