"""Summary marts over the case fact: area-year, sex-year, age-year, KPIs and
high-burden bands.

Each mart aggregates the fact first and joins dimension attributes after, so
joins see one row per group instead of one per fact row. Shares of a year are
windows over already aggregated tables (a handful of groups per year).
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from ..functions.numeric import RATE, decimal_pct, pct, round_half_away
from ..sources.feeds import ADULT
from .keys import update_where
from .ranking import rank_desc

AREA_SUMMARY_COLUMNS = ["area_code", "area_name", "year", "cases", "cured", "deaths",
                        "cure_rate", "death_rate", "rank_by_cases"]
KPI_COLUMNS = ["kpi_id", "metric", "value", "target", "achievement", "period", "status"]
VALUE = DecimalType(15, 2)


def _with_area_names(grouped: DataFrame, dim_area: DataFrame) -> DataFrame:
    return grouped.join(dim_area.select("area_code", "area_name"), "area_code")


def area_summary(fact: DataFrame, dim_area: DataFrame | None = None,
                 min_year: int = 2015, min_cases: int = 10) -> DataFrame:
    """Area-year mart: sums, cure and death rates, and the yearly rank by cases.

    Fact rows with cases > 0 from ``min_year`` on, adult and child; groups with
    more than ``min_cases`` cases are kept and then ranked within the year.
    """
    f = fact.where((F.col("cases") > 0) & (F.col("year") >= min_year))
    sums = [F.sum("cases").alias("cases"), F.sum("cured").alias("cured"),
            F.sum("deaths").alias("deaths")]
    if "area_name" in fact.columns:
        g = f.groupBy("area_code", "year", "area_name").agg(*sums)
    else:
        g = _with_area_names(f.groupBy("area_code", "year").agg(*sums), dim_area)
    g = g.where(F.col("cases") > min_cases).withColumns({
        "cure_rate": F.coalesce(pct("cured", "cases"), F.lit(0).cast(RATE)),
        "death_rate": F.coalesce(pct("deaths", "cases"), F.lit(0).cast(RATE)),
    })
    return rank_desc(g, ["year"], "cases", "rank_by_cases").select(*AREA_SUMMARY_COLUMNS)


def _share_of_year(df: DataFrame, value: str = "cases") -> F.Column:
    return pct(value, F.sum(value).over(Window.partitionBy("year")))


def sex_summary(fact: DataFrame) -> DataFrame:
    """Sex-year mart of adult rows: cases, cured, share of the year, cure rate."""
    g = (fact.where((F.col("age_group") == ADULT) & (F.col("cases") > 0))
         .groupBy("sex", "year")
         .agg(F.sum("cases").alias("cases"), F.sum("cured").alias("cured")))
    return g.select("sex", "year", "cases", "cured",
                    _share_of_year(g).alias("case_share"),
                    F.when(F.col("cases") > 0, pct("cured", "cases"))
                    .otherwise(F.lit(0).cast(RATE)).alias("cure_rate"))


def age_summary(fact: DataFrame) -> DataFrame:
    """Age-year mart: cases of adults and children and their share of the year."""
    g = (fact.where(F.col("cases") > 0).groupBy("age_group", "year")
         .agg(F.sum("cases").alias("cases")))
    return g.select("age_group", "year", "cases", _share_of_year(g).alias("case_share"))


# The four headline indicators: id, metric name, target, status label.
KPIS = (
    (1, "Total Kasus TB Provinsi", 0, "ACTUAL"),
    (2, "Rata-rata Tingkat Kesembuhan", 85, "MONITORING"),
    (3, "Rata-rata Tingkat Kematian", 5, "MONITORING"),
    (4, "Jumlah Kabupaten High Burden", 10, "ALERT"),
)


def kpi_scorecard(fact: DataFrame, area_mart: DataFrame, year: int = 2019,
                  high_cases: int = 3000) -> DataFrame:
    """The four KPI rows before achievement: total cases (over every year,
    although the scorecard is labelled with ``year``), mean cure and death rates of ``year``'s areas,
    and the number of areas above ``high_cases``.

    Means are taken exactly over the stored 2-place rates and rounded to 2
    places. Two one-row aggregates are combined, then unpivoted.
    """
    total = fact.agg(F.sum("cases").alias("k1"))
    y = area_mart.where(F.col("year") == year).agg(
        F.sum((F.col("cure_rate") * 100).cast("long")).alias("cure_cents"),
        F.sum((F.col("death_rate") * 100).cast("long")).alias("death_cents"),
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("cases") > high_cases).alias("k4"))
    one = total.crossJoin(y)  # both sides hold exactly one row
    mean = lambda c: round_half_away(c, F.col("n") * 100, scale=2, factor=1, precision=15)
    values = one.select(
        F.col("k1").cast(VALUE).alias("v1"),
        mean("cure_cents").cast(VALUE).alias("v2"),
        mean("death_cents").cast(VALUE).alias("v3"),
        F.col("k4").cast(VALUE).alias("v4"))
    rows = [F.struct(F.lit(i).cast("int").alias("kpi_id"), F.lit(m).alias("metric"),
                     F.col(f"v{i}").alias("value"), F.lit(t).cast(VALUE).alias("target"),
                     F.lit(0).cast(RATE).alias("achievement"),
                     F.lit(str(year)).alias("period"), F.lit(s).alias("status"))
            for i, m, t, s in KPIS]
    return values.select(F.inline(F.array(*rows))).select(*KPI_COLUMNS)


def kpi_achievement(scorecard: DataFrame) -> DataFrame:
    """Fill achievement by the dashboard's conditional update.

    Where target > 0: the cure KPI achieves ``100 * value / target``, the
    death KPI ``100 * (target - value) / target``, any other KPI 100. Target
    0 keeps achievement 0.
    """
    v, t = F.col("value"), F.col("target")
    new = (F.when(F.col("kpi_id") == 2, decimal_pct(v, t))
           .when(F.col("kpi_id") == 3, decimal_pct(t - v, t))
           .otherwise(F.lit(Decimal("100.00")).cast(RATE)))
    return update_where(scorecard, t > 0, {"achievement": new.cast(RATE)}).select(*KPI_COLUMNS)


# Burden bands by strict comparison on cases: label, priority, lower bound.
BURDEN_BANDS = (("VERY HIGH", 1, 5000), ("HIGH", 2, 3000), ("MEDIUM", 3, 1000), ("LOW", 4, None))


def burden_band(cases: F.Column, bands=BURDEN_BANDS):
    """(category, priority) columns of the first band whose bound is exceeded."""
    cat = prio = None
    for label, p, bound in bands:
        cond = F.lit(True) if bound is None else cases > bound
        cat = F.when(cond, F.lit(label)) if cat is None else cat.when(cond, F.lit(label))
        prio = F.when(cond, F.lit(p)) if prio is None else prio.when(cond, F.lit(p))
    return cat, prio.cast("int")


def high_burden(area_mart: DataFrame, year: int | None = 2019, min_cases: int = 100,
                keep_priorities=(1, 2), population: int | DataFrame = 100000) -> DataFrame:
    """Areas banded by cases, keeping the top bands, with an incidence.

    ``year=None`` bands every year. Incidence is cases per 100 inhabitants,
    rounded to 2 places, of a nominal population (an integer, 100000 by
    default) or of a table of ``area_code, population`` (NULL where an area
    has no population); the table is joined after banding, on kept rows only.
    """
    m = area_mart.where(F.col("cases") > min_cases)
    if year is not None:
        m = m.where(F.col("year") == year)
    cat, prio = burden_band(F.col("cases"))
    banded = (m.select("area_code", "area_name", "year", "cases",
                       cat.alias("category"), prio.alias("priority"))
              .where(F.col("priority").isin(*keep_priorities)))
    if isinstance(population, DataFrame):
        banded = banded.join(population.select("area_code",
                                               F.col("population").cast("long")),
                             "area_code", "left")
    else:
        banded = banded.withColumn("population", F.lit(population).cast("long"))
    return banded.select(
        "area_code", "area_name", "year", "cases",
        round_half_away("cases", "population", scale=2, factor=100,
                        precision=10).alias("incidence"),
        "population", "category", "priority")


def high_burden_areas(area_mart: DataFrame, year: int = 2019) -> DataFrame:
    """The high-burden mart of one year, ordered by priority then cases."""
    return ordered_burden(high_burden(area_mart, year))


def ordered_burden(mart: DataFrame) -> DataFrame:
    """A high-burden mart in order; stored files keep none, so readers sort again."""
    return (mart.orderBy("priority", F.desc("cases"), "area_code")
            .select("area_code", "area_name", "year", "incidence", "population",
                    "category", "priority"))
