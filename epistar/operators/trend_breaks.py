"""Years in which an area's case trend changes.

An area's yearly totals are cut into stretches of steady growth, each a straight line through the
logarithms of its totals. Of all ways to cut, the one with the least squared distance
from the lines is taken, where every further stretch costs ``BREAK``. It is found by dynamic
programming over the years, of which an area has sixteen at most.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources.feeds import CASE_TOTALS
from .facts import latest_counts

#: What a break must spare in squared relative distance, and years of a stretch at least.
BREAK, SHORTEST = 0.1, 3
FIRST_YEAR, LAST_YEAR = 2010, 2025
STRETCHES = "area_code string, first_year int, last_year int, yearly_growth double"


def _line(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """(squared distance, slope) of the least-squares line."""
    x, y = x - x.mean(), y - y.mean()
    slope = float(x @ y / (x @ x)) if len(x) > 1 else 0.0
    return float(((y - slope * x) ** 2).sum()), slope


def best_cut(years: np.ndarray, size: np.ndarray) -> list[tuple[int, int, float]]:
    """(start, end, slope) of the stretches; fewer years than two stretches need are one."""
    n = len(years)
    best, last = [0.0] + [np.inf] * n, [(0, 0.0)] * (n + 1)
    for end in range(1, n + 1):
        for start in {0, *range(SHORTEST, end - SHORTEST + 1)}:
            miss, slope = _line(years[start:end], size[start:end])
            if (cost := best[start] + miss + (BREAK if start else 0)) < best[end]:
                best[end], last[end] = cost, (start, slope)
    out = []
    while n:
        start, slope = last[n]
        out.append((start, n, slope))
        n = start
    return out[::-1]


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for area, points in zip(batch.column("area_code").to_pylist(), batch.column("points").to_pylist()):
            years, size = np.array([p["year"] for p in points]), np.log([p["cases"] for p in points])
            rows += [(area, int(years[a]), int(years[b - 1]), 100 * float(np.expm1(slope))) for a, b, slope in best_cut(years, size)]
        types = (pa.string(), pa.int32(), pa.int32(), pa.float64())
        yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], t) for i, t in enumerate(types)],
                                         names=["area_code", "first_year", "last_year", "yearly_growth"])


def trend_breaks(totals: DataFrame) -> DataFrame:
    """One row per area and stretch of steady growth, in percent a year; every stretch but the first follows a break.

    Years without cases are left out, and so are areas without any.
    """
    used = latest_counts(totals.where(F.col("area_code").isNotNull() & F.col("year").between(FIRST_YEAR, LAST_YEAR)), CASE_TOTALS)
    points = used.where("cases > 0").groupBy("area_code").agg(F.sort_array(F.collect_list(F.struct("year", "cases"))).alias("points"))
    return points.mapInArrow(_cut, STRETCHES)
