"""Whiten embeddings: uncorrelated components of variance one.

Entries are put on a grid of whole numbers, so that equal vectors can be grouped exactly.
Every distinct vector is held once with its number of copies; mean and covariance weigh it
by these copies or by one, and it is whitened once, whatever its number of copies. The
result is then joined back to the rows.

Rows: vectors that are null, hold null or non-finite entries, or entries beyond
``LARGEST`` are left out, and so are vectors of another length than most have (of equally
frequent lengths the longest counts). Rows that share a key are all kept. Components
without variance can't be whitened and are left out; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from epistar.llm.sums import matrix, sum_over_rows
from epistar.sources.tables import new_run_folder

#: The grid: entry c becomes floor(STEPS * c) + ORIGIN.
STEPS, ORIGIN = 64, 1_000_000
#: Entries up to this size fit the grid's 32-bit numbers.
LARGEST = 2.0 ** 24
#: Components that a row keeps.
COMPONENTS = 16
#: The sums of grid numbers are added up in two halves of 15 bits, so they stay exact.
HALF = 15


@dataclass
class Whitening:
    """Fitted to ``n`` vectors (or copies) with per-dimension sums ``sums``.

    ``axes`` has a column per component, already divided by the component's deviation.
    """
    n: int = 0
    sums: list[int] = field(default_factory=list)
    axes: np.ndarray = field(default_factory=lambda: np.zeros((0, 0)))
    explained: list[float] = field(default_factory=list)

    def centred(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(whole distance to the rounded mean, what the rounding left times n, distance to the mean)."""
        near = np.array([round(s / self.n) for s in self.sums], np.int64)
        left = np.array([s - self.n * int(m) for s, m in zip(self.sums, near)], np.int64)
        gap = x.astype(np.int64) - near
        return gap, left, gap - left / self.n


def on_grid(vector: Column) -> Column:
    """The vector's whole numbers, null if it can't be used."""
    usable = F.forall(vector, lambda c: F.coalesce(F.abs(c) <= LARGEST, F.lit(False)))  # NaN is above any number
    grid = F.transform(vector, lambda c: (F.floor(c.cast("double") * STEPS) + ORIGIN).cast("int"))
    return F.when(usable & (F.size(vector) > 0), grid)


def distinct_vectors(rows: DataFrame, path: str) -> DataFrame:
    """(x, copies): every distinct vector of the most frequent length, written to ``path``."""
    counted = rows.where("x IS NOT NULL").groupBy("x").agg(F.count(F.lit(1)).alias("copies"))
    counted.write.parquet(path)
    counted = rows.sparkSession.read.parquet(path)
    lengths = counted.groupBy(F.size("x").alias("length")).agg(F.sum("copies").alias("copies"))
    common = lengths.orderBy(F.desc("copies"), F.desc("length")).first()
    return counted.where(F.size("x") == (common.length if common else 0))


def _weights(batch: pa.RecordBatch, by_copies: bool) -> np.ndarray:
    copies = np.asarray(batch.column("copies"))
    return copies if by_copies else np.ones_like(copies)


def covariance(points: DataFrame, model: Whitening, by_copies: bool) -> np.ndarray:
    """Weighted covariance of ``x``, centred before it is multiplied."""
    def part(batch: pa.RecordBatch) -> np.ndarray:
        y = model.centred(matrix(batch.column("x")))[2]
        return ((y * _weights(batch, by_copies)[:, None]).T @ y).ravel()

    return sum_over_rows(points, part).reshape(len(model.sums), -1) / model.n


def fit(points: DataFrame, by_copies: bool = False, components: int = COMPONENTS) -> Whitening:
    """Mean and leading components of the distinct vectors, weighed by their copies or alike."""
    def part(batch: pa.RecordBatch) -> np.ndarray:
        x, w = matrix(batch.column("x")).astype(np.int64), _weights(batch, by_copies)
        return np.concatenate([[w.sum()], w @ (x >> HALF), w @ (x & (1 << HALF) - 1)]).astype(float)

    total = [int(v) for v in sum_over_rows(points, part)]
    if not total:
        return Whitening()
    d = len(total) // 2
    model = Whitening(total[0], [(high << HALF) + low for high, low in zip(total[1:d + 1], total[d + 1:])])
    v = covariance(points, model, by_copies)
    size, axes = np.linalg.eigh(v)
    size, axes = size[::-1], axes[:, ::-1]
    kept = [i for i in range(min(components, d)) if size[i] > size[0] * d * np.finfo(float).eps]
    model.axes = axes[:, kept] / np.sqrt(size[kept])
    model.explained = [float(size[i] / np.trace(v)) for i in kept]
    return model


def _squares(gap: np.ndarray, left: np.ndarray, n: int) -> list[int | None]:
    """Per row the sum of (n * x - sums)^2, exact; null beyond 64 bits."""
    bound = (n * int(np.abs(gap).max(initial=0)) + int(np.abs(left).max(initial=0))) ** 2 * gap.shape[1]
    if bound < 2 ** 63:
        return ((gap * n - left) ** 2).sum(axis=1).tolist()
    exact = ((gap.astype(object) * n - left.astype(object)) ** 2).sum(axis=1)
    return [v if v < 2 ** 63 else None for v in exact]


def whiten(points: DataFrame, model: Whitening) -> DataFrame:
    """The points with ``deviation`` and the list ``whitened``, a number per component."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows or not model.n:
                continue
            gap, left, y = model.centred(matrix(batch.column("x")))
            yield pa.RecordBatch.from_arrays(
                [batch.column("x"), batch.column("copies"), pa.array(_squares(gap, left, model.n), pa.int64()),
                 pa.array(list(y @ model.axes), pa.list_(pa.float64()))], names=["x", "copies", "deviation", "whitened"])

    return points.mapInArrow(run, "x array<int>, copies long, deviation long, whitened array<double>")


def identity_error(points: DataFrame, by_copies: bool = False) -> float:
    """How far the covariance of ``whitened`` is from the identity, at most in any entry."""
    def part(batch: pa.RecordBatch) -> np.ndarray:
        y, w = matrix(batch.column("whitened")), _weights(batch, by_copies)
        return np.concatenate([[w.sum()], w @ y, ((y * w[:, None]).T @ y).ravel()])

    total = sum_over_rows(points.where(F.size("whitened") > 0), part)
    if not len(total):
        return 0.0
    k = int((len(total) - 1) ** 0.5)
    mean = total[1:k + 1] / total[0]
    found = total[k + 1:].reshape(k, k) / total[0] - np.outer(mean, mean)
    return float(np.abs(found - np.eye(k)).max())


def whiten_rows(table: DataFrame, key: str = "vec_id", vector: str = "embedding", by_copies: bool = False,
                components: int = COMPONENTS) -> DataFrame:
    """(key, n, deviation, whitened, explained, identity_error) of each usable row.

    ``deviation`` is n squared times the squared distance to the mean, on the grid.
    """
    spark = table.sparkSession
    folder = new_run_folder(spark, "whitening")
    rows = table.select(F.col(key).alias("key"), on_grid(F.col(vector)).alias("x"))
    points = distinct_vectors(rows, f"{folder}/distinct")
    model = fit(points, by_copies, components)
    whiten(points, model).write.parquet(f"{folder}/whitened")
    done = spark.read.parquet(f"{folder}/whitened")
    return rows.where("x IS NOT NULL").join(done, "x").select(
        F.col("key").alias(key), F.lit(model.n).cast("long").alias("n"), "deviation", "whitened",
        F.array(*map(F.lit, model.explained)).cast("array<double>").alias("explained"),
        F.lit(identity_error(done, by_copies)).alias("identity_error"))


def embedding_components(spark: SparkSession, folder: str) -> DataFrame:
    """One row per embedding and component; every distinct vector weighs alike."""
    found = whiten_rows(spark.read.parquet(f"{folder}/embeddings.parquet"))
    return found.select("vec_id", "n", "deviation", "identity_error", "explained",
                        F.posexplode("whitened").alias("place", "whitened")).select(
        "vec_id", (F.col("place") + 1).alias("component"), "n", "deviation", "whitened",
        F.get("explained", F.col("place")).alias("explained"), "identity_error")
