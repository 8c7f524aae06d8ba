"""Death rates of small areas, steadied by what all areas of the year show.

Deaths are taken as Poisson distributed around an area's cases times its true rate, and the
true rates of a year as gamma distributed with shape a and mean a / b. Both are fitted
to all areas of the year; an area's stable rate then lies between its own rate and the mean, the
nearer to its own the more cases it has.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.numeric import pct
from ..sources.feeds import CASE_TOTALS, DEATHS
from ..sources.tables import reliable_checkpoint
from .facts import latest_counts

SUMS = ["slope_a", "slope_b", "curve_aa", "curve_ab", "curve_bb"]


def deaths_and_cases(deaths: DataFrame, totals: DataFrame, years=(2010, 2025)) -> DataFrame:
    """(area_code, year, deaths, cases) where both feeds have usable counts."""
    usable = F.col("area_code").isNotNull() & F.col("year").between(*years)
    both = latest_counts(deaths.where(usable), DEATHS).join(latest_counts(totals.where(usable), CASE_TOTALS), DEATHS.key)
    return both.where((F.col("deaths") >= 0) & (F.col("cases") > 0))


def _digamma(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and second derivative of log gamma, for x > 0."""
    first, second = np.zeros_like(x), np.zeros_like(x)
    for _ in range(10):  # up to where the series below is exact
        first -= 1 / x
        second += 1 / x ** 2
        x = x + 1
    r = 1 / x ** 2
    first += np.log(x) - 0.5 / x - r * (1 / 12 - r * (1 / 120 - r * (1 / 252 - r * (1 / 240 - r / 132))))
    second += 1 / x + r / 2 + r / x * (1 / 6 - r * (1 / 30 - r * (1 / 42 - r * (1 / 30 - r * 5 / 66))))
    return first, second


def _derivatives(counts: DataFrame, shape: dict[int, tuple[float, float]]) -> dict[int, list[float]]:
    """Per year the first and second derivatives of the log likelihood by a and b."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            year, d, n, areas = (np.asarray(batch.column(c)) for c in ("year", "deaths", "cases", "areas"))
            for y in np.unique(year):
                if int(y) not in shape:
                    continue
                at, (a, b) = year == y, shape[int(y)]
                k, t, w = d[at].astype(float), n[at].astype(float), areas[at]
                (f1, s1), (f0, s0) = _digamma(k + a), _digamma(np.array([a]))
                sums = (f1 - f0 - np.log1p(t / b), a / b - (a + k) / (t + b), s1 - s0, 1 / b - 1 / (t + b),
                        (a + k) / (t + b) ** 2 - a / b ** 2)
                yield pa.RecordBatch.from_pydict({"year": pa.array([y], pa.int32())} | {
                    name: [float(w @ s)] for name, s in zip(SUMS, sums)})

    parts = counts.mapInArrow(run, "year int, " + ", ".join(f"{c} double" for c in SUMS))
    return {r.year: [r[c] for c in SUMS] for r in parts.groupBy("year").agg(*[F.sum(c).alias(c) for c in SUMS]).collect()}


def _next(a: float, b: float, sums: list[float]) -> tuple[float, float, float]:
    """A Newton step for log a and log (a / b); (a, b, size of the step)."""
    sa, sb, aa, ab, bb = sums
    slope = np.array([a * sa + b * sb, -b * sb])
    cross = -(a * b * ab + b * b * bb + b * sb)
    curve = np.array([[a * a * aa + 2 * a * b * ab + b * b * bb + slope[0], cross], [cross, b * b * bb + b * sb]])
    if curve[0, 0] < 0 < np.linalg.det(curve):
        change = -np.linalg.solve(curve, slope)
    else:  # not near the top yet: uphill
        change = slope / np.maximum(np.abs(np.diag(curve)), 1e-9)
    change = np.clip(change, -1, 1)
    a, mean = a * np.exp(change[0]), a / b * np.exp(change[1])
    return float(a), float(a / mean), float(np.abs(change).max())


def fit_rates(areas: DataFrame, rounds: int = 60) -> dict[int, tuple[float, float]]:
    """(a, b) of each year's true rates; years that show no spread beyond chance are left out.

    Areas with equal figures are counted together, and each round sums over all of them in
    Spark; the driver holds a few numbers a year.
    """
    counts = reliable_checkpoint(areas.groupBy("year", "deaths", "cases").agg(F.count("*").alias("areas")))
    n, d, w = (F.col(c).cast("double") for c in ("cases", "deaths", "areas"))
    pooled = counts.groupBy("year").agg((F.sum(d * w) / F.sum(n * w)).alias("mean"))
    gap = (d - F.col("mean") * n) ** 2 - d
    start = (counts.join(F.broadcast(pooled), "year").groupBy("year", "mean")
             .agg(F.sum(gap * w).alias("spread"), F.sum((F.col("mean") * n) ** 2 * w).alias("scale")).collect())
    # The likelihood rises with the rates' spread exactly if deaths vary more than by chance.
    fitted = {r.year: (r.scale / r.spread, r.scale / r.spread / r["mean"]) for r in start if r["mean"] > 0 and r.spread > 0}
    moving = dict(fitted)
    for _ in range(rounds):
        if not moving:
            break
        sums = _derivatives(counts, moving)
        for year, (a, b) in list(moving.items()):
            a, b, size = _next(a, b, sums[year])
            fitted[year] = moving[year] = a, b
            if size < 1e-9:
                del moving[year]
    return fitted


def stable_death_rates(deaths: DataFrame, totals: DataFrame) -> DataFrame:
    """Each area and year with its own and its stable death rate, in percent.

    A year without spread beyond chance has one rate for all areas.
    """
    areas = reliable_checkpoint(deaths_and_cases(deaths, totals))
    fitted = [(year, a, b) for year, (a, b) in fit_rates(areas).items()]
    shape = areas.sparkSession.createDataFrame(fitted, "year int, a double, b double")
    pooled = areas.groupBy("year").agg((100 * F.sum("deaths") / F.sum("cases")).alias("pooled"))
    steadied = 100 * (F.col("deaths") + F.col("a")) / (F.col("cases") + F.col("b"))
    return (areas.join(F.broadcast(pooled), "year").join(F.broadcast(shape), "year", "left")  # one row a year
            .select("area_code", "year", "deaths", "cases", pct("deaths", "cases").alias("death_rate"),
                    F.coalesce(steadied, "pooled").alias("stable_rate")))
