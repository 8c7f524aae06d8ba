"""Estimates of counts that were never delivered, and complete cases by sex and age.

Every feed and sex is a grid of areas by years. A missing cell is estimated as a factor of its
area times a factor of its year, chosen so that the products over the delivered cells add up
to the counts of every area and of every year.

Which years an area has decides how its counts bear on the years' factors, and
there are few such patterns, whatever the number of areas. So one aggregation
reduces each grid to totals by pattern and by year, from which the factors are solved.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources.feeds import ADULT, CASE_TOTALS, CASES, CHILD, CHILDREN, DISEASES, FEMALE, MALE

#: Years that the feeds cover; the all-age totals begin earlier.
YEARS, TOTALS_FROM = (2019, 2024), 2016
GRID = ["indicator", "category"]


def covered(indicators: DataFrame) -> DataFrame:
    """The indicator table's rows in the years that their feeds cover; diseases have one year only."""
    first = F.when(F.col("indicator") == CASE_TOTALS.table, TOTALS_FROM).otherwise(YEARS[0])
    return indicators.where((F.col("indicator") != DISEASES.table) & F.col("year").between(first, F.lit(YEARS[1])))


def linked_years(seen: np.ndarray) -> np.ndarray:
    """A group number per year: years are linked by areas with counts in both (rows of ``seen``)."""
    group = np.arange(seen.shape[1])
    for row in seen:
        group[np.isin(group, group[row])] = group[row].min()
    return group


def year_factors(seen: np.ndarray, areas: np.ndarray, years: np.ndarray, rounds: int = 200) -> np.ndarray:
    """Factors of the years for which the products add up to all totals.

    ``seen[p, y]`` tells whether areas of pattern p have year y; ``areas`` are the patterns'
    totals, ``years`` the years' (all above 0). Newton steps on a convex function; of each group of linked
    years one factor stays fixed, as only ratios within a group matter.
    """
    group = linked_years(seen)
    free = np.array([y for y in range(len(years)) if y != np.flatnonzero(group == group[y])[0]], int)
    areas, years = areas / years.sum(), years / years.sum()
    u = np.log(years)
    height = lambda u: areas @ np.log(seen @ np.exp(u)) - years @ u
    for _ in range(rounds):
        share = seen * np.exp(u)
        share /= share.sum(axis=1, keepdims=True)
        slope = areas @ share - years
        if not len(free) or np.abs(slope / years).max() < 1e-14:
            break
        curve = np.diag(areas @ share) - (share * areas[:, None]).T @ share
        change = np.zeros(len(u))
        change[free] = np.linalg.solve(curve[np.ix_(free, free)], slope[free])
        size = 1.0
        while size > 1e-6 and height(u - size * change) > height(u) + 1e-15:
            size /= 2
        u -= size * change
    return np.exp(u)


def _shares(patterns: list, totals: list) -> list[tuple]:
    """Per grid, pattern and open year: the year's estimate as a part of the area's total."""
    out = []
    for grid in {(r.indicator, r.category) for r in totals}:
        years = sorted((r.year, r.total) for r in totals if (r.indicator, r.category) == grid)
        mine = [(r.pattern, r.total) for r in patterns if (r.indicator, r.category) == grid]
        seen = np.array([[p >> (y - TOTALS_FROM) & 1 for y, _ in years] for p, _ in mine], bool)
        factor = year_factors(seen, np.array([t for _, t in mine], float), np.array([t for _, t in years], float))
        group = linked_years(seen)
        for (pattern, _), row in zip(mine, seen):
            for y in np.flatnonzero(~row & (group == group[row][0])):
                out.append((*grid, pattern, years[y][0], float(factor[y] / factor[row].sum())))
    return out


def missing_counts(indicators: DataFrame) -> DataFrame:
    """(indicator, area_code, year, category, estimate) of the cells without a count.

    Cells whose estimate the totals leave open have no row: years without any counts, and
    years that no chain of areas links to the area's own.
    """
    cells = covered(indicators)
    rows = cells.groupBy(*GRID, "area_code").agg(
        F.sum("value").alias("total"), F.sum(F.call_function("shiftleft", F.lit(1), F.col("year") - TOTALS_FROM)).alias("pattern"))
    # Bounded by the feeds and the sets of years: 512 patterns a grid at most.
    patterns = rows.groupBy(*GRID, "pattern").agg(F.sum("total").alias("total")).collect()
    totals = cells.groupBy(*GRID, "year").agg(F.sum("value").alias("total")).collect()
    shares = indicators.sparkSession.createDataFrame(
        _shares(patterns, totals), "feed string, label string, years long, year int, share double")
    same = ((F.col("indicator") == F.col("feed")) & (F.col("pattern") == F.col("years"))
            & F.col("category").eqNullSafe(F.col("label")))
    return rows.join(F.broadcast(shares), same).select(
        "indicator", "area_code", "year", "category", (F.col("total") * F.col("share")).alias("estimate"))


def cases_by_sex_and_age(indicators: DataFrame, estimates: DataFrame) -> DataFrame:
    """Cases per area, year, sex and age group that add up to both feeds.

    The case feed counts all ages, so children are taken out of it, from each sex by its share of
    the cases. Counts that were not delivered are estimated, and missing ones are 0.
    """
    feeds = [CASES.table, CHILDREN.table]
    known = covered(indicators).select("indicator", "area_code", "year", "category", F.col("value").cast("double").alias("n"),
                                       F.lit(False).alias("estimated"))
    guessed = estimates.select("indicator", "area_code", "year", "category", F.col("estimate").alias("n"),
                               F.lit(True).alias("estimated"))
    rows = reduce(DataFrame.unionByName, [known, guessed]).where(F.col("indicator").isin(feeds))
    of = lambda c: F.coalesce(F.sum(F.when(c, F.col("n"))), F.lit(0.0))
    areas = rows.groupBy("area_code", "year").agg(
        of(F.col("category") == MALE).alias("m"), of(F.col("category") == FEMALE).alias("f"),
        of(F.col("indicator") == CHILDREN.table).alias("c"), F.bool_or("estimated").alias("estimated"))
    m, f = F.col("m"), F.col("f")
    areas = areas.where(m + f > 0).withColumn("young", F.least(F.col("c") / (m + f), F.lit(1.0)))
    groups = [F.struct(F.lit(sex).alias("sex"), F.lit(age).alias("age_group"), (n * part).alias("cases"))
              for sex, n in ((MALE, m), (FEMALE, f)) for age, part in ((CHILD, F.col("young")), (ADULT, 1 - F.col("young")))]
    return areas.select("area_code", "year", F.inline(F.array(*groups)), "estimated").select(
        "area_code", "year", "sex", "age_group", "cases", "estimated")
