"""Insight queries: top areas, sex targets, the care cascade and the monthly
case curve."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from ..functions.numeric import at_least_pct, pct, round_half_away

# Cure-rate bands of the top-areas report: label and lower bound (inclusive).
PERFORMANCE_BANDS = (("Excellent", 85), ("Good", 70))


def performance(rate: Column, bands=PERFORMANCE_BANDS, default="Needs Improvement") -> Column:
    expr = None
    for label, bound in bands:
        expr = (F.when(rate >= bound, label) if expr is None else expr.when(rate >= bound, label))
    return expr.otherwise(default)


def top_areas(area_mart: DataFrame, year: int = 2019, min_cases: int = 500, k: int = 10,
              bands=PERFORMANCE_BANDS) -> DataFrame:
    """The ``k`` areas of ``year`` with most cases above ``min_cases``.

    A top-k report: Spark plans ``orderBy().limit()`` as a per-partition
    top-k followed by one merge of at most ``k`` rows per partition. Equal
    cases are ordered by area code, also at the cut.
    """
    m = area_mart.where((F.col("year") == year) & (F.col("cases") > min_cases)
                        & F.col("cure_rate").isNotNull())
    return (m.orderBy(F.desc("cases"), "area_code").limit(k)
            .select("area_code", "area_name", "cases", "cure_rate", "rank_by_cases",
                    performance(F.col("cure_rate"), bands).alias("performance")))


def sex_targets(sex_mart: DataFrame, year: int = 2019, target: int = 80) -> DataFrame:
    """Cases in thousands and recovery against a target, by sex.

    The status reads the unrounded rate, compared in integers.
    """
    m = sex_mart.where((F.col("year") == year) & (F.col("cases") > 0))
    met = at_least_pct(F.col("cured"), F.col("cases"), target)
    return (m.select("sex",
                     round_half_away("cases", F.lit(1000), scale=1, factor=1,
                                     precision=21).alias("cases_thousands"),
                     "case_share",
                     pct("cured", "cases").alias("recovery_rate"),
                     F.when(met, "Target Met").otherwise("Below Target").alias("status"),
                     "cases")
            .orderBy(F.desc("cases"), "sex").drop("cases"))


# Thresholds of the care-cascade status, in percent.
CASCADE_OPTIMAL = {"detection": 70, "treatment": 90, "success": 85}
CASCADE_CRITICAL = {"detection": 50, "treatment": 70}

def care_cascade(fact: DataFrame, year: int | None = 2019, min_suspects: int = 50,
                 by_year: bool = False, outcome: str = "cured") -> DataFrame:
    """Suspects to diagnosed to treated to cured, per area (and year).

    Reads fact rows with suspects > 0 (adult rows only). Rates are rounded
    to one place; the status is decided on unrounded rates by integer
    comparison. A zero treated count gives a NULL success rate, which is
    never optimal.
    """
    f = fact.where(F.col("suspects") > 0)
    if year is not None:
        f = f.where(F.col("year") == year)
    keys = ["area_code", "year"] if by_year else ["area_code"]
    if "area_name" in fact.columns and not by_year:
        keys.append("area_name")  # one name per code, carried as a grouping key
    g = (f.groupBy(*keys)
         .agg(F.sum("suspects").alias("suspects"), F.sum("cases").alias("cases"),
              F.sum("treated").alias("treated"), F.sum(outcome).alias("cured"))
         .where(F.col("suspects") >= min_suspects))
    s, c, t, r = (F.col(x) for x in ("suspects", "cases", "treated", "cured"))
    ge = lambda n, d, th: (d > 0) & (n * 100 >= d * th)
    lt = lambda n, d, th: (d > 0) & (n * 100 < d * th)
    optimal = (ge(c, s, CASCADE_OPTIMAL["detection"]) & ge(t, c, CASCADE_OPTIMAL["treatment"])
               & ge(r, t, CASCADE_OPTIMAL["success"]))
    critical = lt(c, s, CASCADE_CRITICAL["detection"]) | lt(t, c, CASCADE_CRITICAL["treatment"])
    status = F.when(optimal, "Optimal").when(critical, "Critical").otherwise("Moderate")
    return g.withColumns({
        "detection_rate": pct(c, s, 1),
        "treatment_rate": pct(t, c, 1),
        "success_rate": pct(r, t, 1),
        "status": status,
    })


def care_cascade_report(fact: DataFrame, dim_area: DataFrame | None = None, year: int = 2019,
                        min_suspects: int = 50) -> DataFrame:
    """The cascade of one year, with area names, by detection rate descending."""
    g = care_cascade(fact, year, min_suspects)
    if "area_name" not in g.columns:
        g = g.join(dim_area.select("area_code", "area_name"), "area_code")
    return (g.orderBy(F.desc("detection_rate"), "area_code")
            .select("area_code", "area_name", "suspects", "cases", "treated", "cured",
                    "detection_rate", "treatment_rate", "success_rate", "status"))


def care_cascade_by_year(fact: DataFrame, min_suspects: int = 50) -> DataFrame:
    """The cascade for every area and year."""
    return (care_cascade(fact, None, min_suspects, by_year=True)
            .select("area_code", "year", "suspects", "cases", "treated", "cured",
                    "detection_rate", "treatment_rate", "success_rate", "status"))


def seasonal_month(total: Column, month: Column, amplitude: float = 0.1) -> Column:
    """Estimated count of a month: ``total/12 * (1 + a*sin(m*pi/6))``.

    Evaluated in IEEE double and rounded to an integer with ties to even.
    """
    factor = F.lit(1.0) + F.lit(amplitude) * F.sin(month.cast("double") * F.lit(math.pi) / 6)
    return F.bround(total.cast("double") / F.lit(12.0) * factor, 0).cast("long")


def monthly_estimate(area_mart: DataFrame, year: int = 2019, min_cases: int = 1000,
                     amplitude: float = 0.1, first_month: int = 3) -> DataFrame:
    """A synthetic monthly curve per large area, with lag, mean and growth.

    Every month of an area is a function of the area's yearly total, so the
    previous month and the trailing three-month mean are computed from the
    same row: no window and no shuffle. Months before ``first_month`` feed
    the lag and the mean but are not returned.
    """
    m = area_mart.where((F.col("year") == year) & (F.col("cases") > min_cases))
    months = m.select("area_code", "area_name", "cases",
                      F.explode(F.sequence(F.lit(first_month), F.lit(12))).alias("month"))
    mon, total = F.col("month"), F.col("cases")
    # Plain columns first, so the rounding below refers to them instead of
    # repeating the curve expression.
    base = months.select(
        "area_code", "area_name", "month",
        seasonal_month(total, mon, amplitude).alias("cases"),
        F.when(mon >= 2, seasonal_month(total, mon - 1, amplitude)).alias("previous"),
        F.when(mon >= 3, seasonal_month(total, mon - 2, amplitude)).alias("_prev2"),
        F.least(mon, F.lit(3)).alias("_k"))
    window_sum = (F.col("cases") + F.coalesce(F.col("previous"), F.lit(0))
                  + F.coalesce(F.col("_prev2"), F.lit(0)))
    growth = F.when(F.col("previous") > 0,
                    round_half_away(F.col("cases") - F.col("previous"), F.col("previous"),
                                    scale=1, factor=100, precision=20))
    return base.select(
        "area_code", "area_name", "month", "cases", "previous",
        round_half_away(window_sum, F.col("_k"), scale=1, factor=1,
                        precision=20).alias("moving_avg_3"),
        F.coalesce(growth, F.lit(0).cast(DecimalType(20, 1))).alias("growth"))


def disease_burden(diseases: DataFrame) -> DataFrame:
    """Cases per disease and year across areas, with each disease's share.

    Labels are compared after trimming and upper-casing, since exports spell
    one disease several ways; per (area, year, label) the row with the
    largest id counts, so spelling variants of one key are not added twice.
    Only positive counts with a known area, year and label are used. Both
    steps are pre-aggregated ``groupBy`` operations.
    """
    label = F.upper(F.trim(F.col("disease")))
    latest = (diseases.where(F.col("area_code").isNotNull() & F.col("year").isNotNull()
                             & F.col("disease").isNotNull())
              .groupBy("area_code", "year", label.alias("disease"))
              .agg(F.max_by("cases", "id").alias("cases"))
              .where(F.col("cases") > 0))
    g = (latest.groupBy("year", "disease")
         .agg(F.count(F.lit(1)).alias("areas"), F.sum("cases").alias("cases")))
    total = F.sum("cases").over(Window.partitionBy("year"))  # one row per disease and year
    return g.select("year", "disease", "areas", "cases", pct(F.col("cases"), total).alias("case_share"))
