"""Small mergeable summaries of area figures, to answer filters without the fact.

A summary row stands for one province and year. It holds sums, a sketch of the distinct
areas and a sketch of how each figure is spread over them, so its size has a bound
whatever the number of areas. Summaries of any provinces and years can be merged, and a
later delivery only replaces the years that it holds.

Distinct areas have a relative standard error of 0.8 percent. A quantile is the figure of an
area whose true rank is within 0.5 percent of all area-years from the one asked for (at 99
percent confidence). Both are exact for up to some hundred areas.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.numeric import pct

#: Figures whose spread is kept, with their scale: rates are kept as whole hundredths.
FIGURES = {"cases": 1, "cure_rate": 100, "death_rate": 100}
SUMS = ("cases", "cured", "deaths")
QUANTILES = (0.1, 0.25, 0.5, 0.75, 0.9)
SPREAD_SIZE = 800  # values a quantile sketch keeps per level
AREA_BITS = 14  # a sketch of areas has 2 ** AREA_BITS registers


def area_summaries(mart: DataFrame) -> DataFrame:
    """One row per province and year of ``mart``: an area-year mart with its areas' province codes.

    Areas without a province code have a row of their own. Null figures are left out of
    their spread only.
    """
    return mart.groupBy("province_code", "year").agg(
        F.count(F.lit(1)).alias("area_years"), *[F.sum(c).alias(c) for c in SUMS],
        F.hll_sketch_agg("area_code", AREA_BITS).alias("areas"),
        *[F.kll_sketch_agg_bigint((F.col(c) * scale).cast("long"), SPREAD_SIZE).alias(f"{c}_spread")
          for c, scale in FIGURES.items()])


def _merged() -> list[Column]:
    return [*[F.sum(c).alias(c) for c in ("area_years", *SUMS)], F.hll_union_agg("areas").alias("areas"),
            *[F.kll_merge_agg_bigint(f"{c}_spread", SPREAD_SIZE).alias(f"{c}_spread") for c in FIGURES]]


def _figures(merged: DataFrame, *keys: str) -> DataFrame:
    ranks = F.array(*[F.lit(float(q)) for q in QUANTILES])
    columns = []
    for c, scale in FIGURES.items():
        spread = F.col(f"{c}_spread")
        found = F.when(F.kll_sketch_get_n_bigint(spread) > 0, F.kll_sketch_get_quantile_bigint(spread, ranks))
        for i, q in enumerate(QUANTILES):
            value = found[i] if scale == 1 else (found[i] / scale).cast("decimal(9,2)")
            columns.append(value.alias(f"{c}_p{round(100 * q)}"))
    return merged.select(*keys, F.hll_sketch_estimate("areas").alias("areas"), "area_years", *SUMS,
                         pct("cured", "cases").alias("cure_rate"), pct("deaths", "cases").alias("death_rate"), *columns)


def chosen_figures(summaries: DataFrame, chosen: Column | None = None) -> DataFrame:
    """One row of figures for the summaries that ``chosen`` keeps (any choice of provinces and years)."""
    kept = summaries if chosen is None else summaries.where(chosen)
    return _figures(kept.agg(*_merged()).where("area_years > 0"))


def figures_by_filter(summaries: DataFrame) -> DataFrame:
    """Figures of all areas and of each province, in each year and in all years together.

    ``location`` is ``all`` or ``province``; ``year`` is null for all years together.
    """
    province, year = F.col("province_code"), F.col("year")
    merged = summaries.groupingSets([[], [year], [province], [province, year]], province, year).agg(
        F.when(F.grouping("province_code") == 1, "all").otherwise("province").alias("location"), *_merged())
    return _figures(merged, "location", "province_code", "year")
