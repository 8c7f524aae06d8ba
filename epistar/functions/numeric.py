"""Exact rates, shares and rounding as Column expressions.

Surveillance rates are published to a fixed number of decimals and compared
against thresholds, so every ratio here is computed in integer arithmetic and
rounded half away from zero. Floating point would misround values such as
23/160 (14.375 -> 14.37) and decimal division rounds twice.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

RATE = DecimalType(9, 2)


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def idiv(a: Column, b: Column) -> Column:
    """Integer division truncating toward zero (SQL ``div``), exact for longs."""
    return F.call_function("div", a, b)


def round_half_away(num, den, scale: int = 2, factor: int = 100,
                    precision: int = 9) -> Column:
    """``round(factor * num / den, scale)``, ties away from zero, as a decimal.

    ``num`` and ``den`` must be integral. The result is NULL when ``den`` is
    NULL or 0, or ``num`` is NULL. Overflow raises under ANSI mode instead of
    wrapping.
    """
    n = _col(num).cast("long") * F.lit(factor * 10 ** scale)
    d = _col(den).cast("long")
    q = idiv(F.abs(n) * 2 + F.abs(d), F.abs(d) * 2)
    signed = F.when((n < 0) != (d < 0), -q).otherwise(q)
    unit = F.lit(Decimal(1).scaleb(-scale)) if scale else F.lit(Decimal(1))
    value = signed.cast(DecimalType(38, 0)) * unit
    return F.when(d != 0, value.cast(DecimalType(precision, scale)))


def pct(num, den, scale: int = 2, precision: int = 9) -> Column:
    """Percentage ``100 * num / den`` rounded half away from zero."""
    return round_half_away(num, den, scale=scale, factor=100, precision=precision)


def decimal_pct(num, den, scale: int = 2, in_scale: int = 2,
                precision: int = 9) -> Column:
    """``pct`` for decimal operands that carry ``in_scale`` decimals."""
    m = 10 ** in_scale
    return pct((_col(num) * m).cast("long"), (_col(den) * m).cast("long"),
               scale=scale, precision=precision)


def at_least_pct(num, den, threshold: int) -> Column:
    """``100 * num / den >= threshold`` on the unrounded ratio, for den > 0."""
    return _col(num) * 100 >= _col(den) * threshold
