"""Helpers for expressions over Spark columns."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once per row.

    Without it, an array used inside a lambda is computed again for each element.
    """
    return F.get(F.transform(F.array(value), body), F.lit(0))
