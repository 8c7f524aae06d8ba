"""Ranks and group extremes that do not put a whole group into one task.

A window partitioned by year would sort every area of a year in one task.
Instead the rank of a value is read from the histogram of values per group:
``rank(v) = 1 + (number of rows in the group with a larger value)``. The
histogram has one row per distinct (group, value), which is bounded by the
value range rather than by the number of areas, and is joined back on the
value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def rank_desc(df: DataFrame, groups: list[str], value: str, rank_col: str) -> DataFrame:
    """SQL ``RANK() OVER (PARTITION BY groups ORDER BY value DESC)``.

    Ties share the lowest rank and leave gaps (1, 1, 3). ``value`` and the
    group columns must be non-null.
    """
    hist = df.groupBy(*groups, value).agg(F.count(F.lit(1)).alias("_n"))
    w = Window.partitionBy(*groups).orderBy(F.desc(value))
    ranked = hist.select(*groups, value,
                         (F.sum("_n").over(w) - F.col("_n") + 1).cast("int").alias(rank_col))
    return df.join(ranked, [*groups, value])


def group_extremes(df: DataFrame, groups: list[str], aggs: dict) -> DataFrame:
    """Attach per-group aggregates (for example the year's largest rate).

    For groups that do not grow with the data, such as years: the aggregate
    has one row per group and is broadcast, so ``df`` is not shuffled.
    """
    table = df.groupBy(*groups).agg(*[a.alias(n) for n, a in aggs.items()])
    return df.join(F.broadcast(table), groups, "left")
