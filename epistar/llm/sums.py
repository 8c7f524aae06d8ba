"""Sums of numpy arrays over all rows of a table, added up by Spark."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sum_over_rows(rows: DataFrame, part: Callable[[pa.RecordBatch], np.ndarray]) -> np.ndarray:
    """The sum of ``part(batch)`` over all batches of ``rows``; empty for an empty table.

    Each task adds up its batches and Spark adds the tasks' arrays entry by entry, so the
    driver receives one array whatever the number of tasks. Whole numbers below 2**53
    add up exactly.
    """
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                total = part(batch) if total is None else total + part(batch)
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array([total], pa.list_(pa.float64()))], names=["part"])

    entries = rows.mapInArrow(add, "part array<double>").select(F.posexplode("part").alias("place", "value"))
    found = entries.groupBy("place").agg(F.sum("value").alias("value")).collect()
    out = np.zeros(len(found))
    for r in found:
        out[r.place] = r.value
    return out


def matrix(column: pa.Array) -> np.ndarray:
    """A column of equally long lists as a matrix with one row each."""
    return np.asarray(column.flatten()).reshape(len(column), -1)
