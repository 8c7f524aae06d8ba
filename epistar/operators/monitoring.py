"""Dashboard analyses: trends, overview, prioritisation, urban/rural burden,
growth hotspots, risk alerts, adherence gaps and per-province rankings."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.numeric import pct, round_half_away
from .insights import care_cascade_by_year, seasonal_month
from .ranking import group_extremes


def _previous_year(df: DataFrame, cols: dict[str, str]) -> DataFrame:
    """Attach the same area's values of the year before (NULL when absent).

    A range frame on the integer year reads exactly ``year - 1``, so gaps in
    the years give NULL instead of the last earlier year.
    """
    w = Window.partitionBy("area_code").orderBy("year").rangeBetween(-1, -1)
    return df.withColumns({new: F.max(old).over(w) for new, old in cols.items()})


def trend_table(area_mart: DataFrame, amplitude: float = 0.1) -> DataFrame:
    """Monthly estimate of cases and cured for every area-year, with growth.

    Each area-year row first receives the previous year's totals (one window
    over the mart, one row per area and year); all twelve months and their
    month-on-month and year-on-year bases are then computed in-row. January's
    base is December of the year before; a missing year gives NULL growth.
    """
    m = _previous_year(area_mart.select("area_code", "year", "cases", "cured"),
                       {"_pcases": "cases"})
    months = m.select("area_code", "year", "cases", "cured", "_pcases",
                      F.explode(F.sequence(F.lit(1), F.lit(12))).alias("month"))
    mon = F.col("month")
    base = months.select(
        "year", "month", "area_code",
        seasonal_month(F.col("cases"), mon, amplitude).alias("cases"),
        seasonal_month(F.col("cured"), mon, amplitude).alias("cured"),
        F.when(mon >= 2, seasonal_month(F.col("cases"), mon - 1, amplitude))
        .otherwise(seasonal_month(F.col("_pcases"), F.lit(12), amplitude)).alias("_mom"),
        seasonal_month(F.col("_pcases"), mon, amplitude).alias("_yoy"))
    growth = lambda b: pct(F.col("cases") - F.col(b), F.col(b), 2)
    return base.select("year", "month", "area_code", "cases", "cured",
                       growth("_mom").alias("mom_growth"), growth("_yoy").alias("yoy_growth"))


def overview(fact: DataFrame, dim_area: DataFrame | None = None) -> DataFrame:
    """Per province and year: areas, totals, case-weighted rates, top area.

    Sums per area first, then per province; the top area is the smallest
    (-cases, area_code), i.e. most cases and the smaller code on ties.
    """
    f = fact
    if "province_code" not in f.columns:
        f = f.join(dim_area.select("area_code", "province_code"), "area_code")
    per_area = (f.groupBy("province_code", "year", "area_code")
                .agg(F.sum("cases").alias("cases"), F.sum("cured").alias("cured"),
                     F.sum("deaths").alias("deaths")))
    g = per_area.groupBy("province_code", "year").agg(
        F.count(F.lit(1)).alias("areas"), F.sum("cases").alias("cases"),
        F.sum("cured").alias("cured"), F.sum("deaths").alias("deaths"),
        F.min(F.struct((-F.col("cases")).alias("k"), F.col("area_code"))).alias("_top"))
    return g.select("province_code", "year", "areas", "cases", "cured", "deaths",
                    pct("cured", "cases").alias("cure_rate"),
                    pct("deaths", "cases").alias("death_rate"),
                    F.col("_top.area_code").alias("top_area_code"),
                    (-F.col("_top.k")).alias("top_area_cases"))


def priority_matrix(adult: DataFrame, dim_area: DataFrame | None = None, year: int = 2019,
                    approximate: bool = False, accuracy: int = 10000) -> DataFrame:
    """Cases against treatment success per area, in quadrants split at medians.

    Medians are one global aggregate row (exact, or ``percentile_approx``
    with bounded memory) broadcast back to the areas.
    """
    f = adult.where(F.col("year") == year)
    keys = ["area_code"] + (["area_name"] if "area_name" in f.columns else [])
    g = (f.groupBy(*keys)
         .agg(F.sum("cases").alias("cases"), F.sum("treated").alias("treated"),
              F.sum("succeeded").alias("succeeded")))
    if "area_name" not in g.columns and dim_area is not None:
        g = g.join(dim_area.select("area_code", "area_name"), "area_code")
    g = g.withColumns({"success_rate": pct("succeeded", "treated"),
                       "adherence_gap": F.col("treated") - F.col("succeeded")})
    if approximate:
        med = lambda c: F.percentile_approx(F.col(c).cast("double"), 0.5, accuracy)
    else:
        med = lambda c: F.median(F.col(c).cast("double"))
    stats = g.agg(med("cases").alias("median_cases"),
                  med("success_rate").alias("median_success"))
    j = g.crossJoin(F.broadcast(stats))  # a single aggregate row
    return j.withColumns({
        "high_burden": F.coalesce(F.col("cases") > F.col("median_cases"), F.lit(False)),
        "high_success": F.coalesce(F.col("success_rate").cast("double")
                                   > F.col("median_success"), F.lit(False)),
    })


def area_type(name) -> F.Column:
    """``city`` for names starting ``KOTA ``, ``regency`` for ``KABUPATEN ``, else ``other``."""
    name = F.col(name) if isinstance(name, str) else name
    return (F.when(name.startswith("KOTA "), "city")
            .when(name.startswith("KABUPATEN "), "regency").otherwise("other"))


def urban_rural(area_mart: DataFrame) -> DataFrame:
    """Cities against regencies per year: areas, cases, share, cases per area."""
    g = (area_mart.withColumn("area_type", area_type("area_name"))
         .groupBy("year", "area_type")
         .agg(F.count(F.lit(1)).alias("areas"), F.sum("cases").alias("cases")))
    total = F.sum("cases").over(Window.partitionBy("year"))  # a few rows per year
    return g.select("year", "area_type", "areas", "cases",
                    pct(F.col("cases"), total).alias("case_share"),
                    round_half_away("cases", "areas", scale=2, factor=1,
                                    precision=20).alias("cases_per_area"))


def growth_hotspots(area_mart: DataFrame) -> DataFrame:
    """Year-on-year case growth and change of rank for every area-year."""
    m = _previous_year(area_mart, {"prev_cases": "cases", "prev_rank": "rank_by_cases"})
    return (m.where(F.col("prev_cases").isNotNull())
            .select("area_code", "area_name", "year", "cases", "prev_cases",
                    pct(F.col("cases") - F.col("prev_cases"), "prev_cases").alias("growth"),
                    "rank_by_cases", F.col("prev_rank").cast("int").alias("prev_rank"),
                    (F.col("prev_rank") - F.col("rank_by_cases")).cast("int")
                    .alias("rank_change")))


def risk_alerts(area_mart: DataFrame, max_death: int = 5, min_cure: int = 50) -> DataFrame:
    """Area-years with high mortality or low recovery; both is ``danger``.

    The worst rates of a year come from a per-year aggregate joined back,
    so marking them takes no per-year window.
    """
    hi = F.col("death_rate") > max_death
    lo = F.col("cure_rate") < min_cure
    alert = F.when(hi & lo, "danger").when(hi, "high_mortality").when(lo, "low_recovery")
    marked = group_extremes(area_mart, ["year"], {"_max_death": F.max("death_rate"),
                                                  "_min_cure": F.min("cure_rate")})
    return (marked.where(hi | lo)
            .select("area_code", "area_name", "year", "cure_rate", "death_rate",
                    alert.alias("alert"),
                    (F.col("death_rate") == F.col("_max_death")).alias("worst_mortality"),
                    (F.col("cure_rate") == F.col("_min_cure")).alias("worst_recovery")))


def adherence_gaps(adult: DataFrame) -> DataFrame:
    """Patients treated who did not complete treatment, per area and year."""
    g = (adult.groupBy("area_code", "year")
         .agg(F.sum("treated").alias("treated"), F.sum("succeeded").alias("succeeded"))
         .where(F.col("treated") > 0))
    gap = F.col("treated") - F.col("succeeded")
    return g.select("area_code", "year", "treated", "succeeded", gap.alias("gap"),
                    pct(gap, "treated").alias("gap_rate"))


def top_areas_by_province(area_mart: DataFrame, dim_area: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` areas with most cases per province and year.

    ``row_number() <= k`` is planned with a partial per-partition limit before
    the shuffle, so a province holding many areas sends at most ``k`` rows
    per task.
    """
    m = area_mart.join(dim_area.select("area_code", "province_code"), "area_code")
    w = Window.partitionBy("province_code", "year").orderBy(F.desc("cases"), "area_code")
    return (m.withColumn("position", F.row_number().over(w))
            .where(F.col("position") <= k)
            .select("province_code", "year", F.col("position").cast("int"), "area_code",
                    "area_name", "cases", "cure_rate"))


def dashboard_extract(fact: DataFrame, dim_area: DataFrame, dim_period: DataFrame,
                      dim_demographic: DataFrame) -> DataFrame:
    """Each fact row with its area, period and demographic attributes."""
    a = dim_area.select("province_code", "province_name", "area_code", "area_name")
    p = F.broadcast(dim_period.select("period_id", F.col("year").alias("_year"),
                                      "quarter", "semester"))
    d = F.broadcast(dim_demographic)
    j = (fact.select("area_code", "period_id", "demographic_id", "cases", "suspects", "treated",
                     "cured", "succeeded", "deaths")
         .join(a, "area_code").join(p, "period_id").join(d, "demographic_id"))
    return j.select("province_code", "province_name", "area_code", "area_name",
                    area_type("area_name").alias("area_type"), F.col("_year").alias("year"),
                    "quarter", "semester", "sex", "age_group", "cases", "suspects", "treated",
                    "cured", "succeeded", "deaths")


def case_totals_history(totals: DataFrame) -> DataFrame:
    """Yearly all-age case totals per area with growth on the year before.

    The totals feed is cleaned (largest id per area and year; rows with a
    code, a year and a count). ``prev_total`` is the same area's total of
    ``year - 1`` (NULL when that year is missing) and ``growth`` is
    ``100 * (total - prev_total) / prev_total`` to 2 places, NULL when there
    is no previous total or it is 0.
    """
    clean = (totals.where(F.col("area_code").isNotNull() & F.col("year").isNotNull())
             .groupBy("area_code", "year").agg(F.max_by("cases", "id").alias("total"))
             .where(F.col("total").isNotNull()))
    m = _previous_year(clean, {"prev_total": "total"})
    return m.select("area_code", "year", "total", "prev_total",
                    pct(F.col("total") - F.col("prev_total"), "prev_total").alias("growth"))


def filtered_overview(area_mart: DataFrame, fact: DataFrame, adult: DataFrame, dim_area: DataFrame,
                      year: int | None = None, province_code: str | None = None) -> DataFrame:
    """Every analysis of an area and year in one row, for all of them or a chosen year or province.

    The filters only choose rows: shares and ranks refer to all areas of the year, and
    growth to the year before, even if it is left out.
    """
    key = ["area_code", "year"]
    totals = area_mart.groupBy("year").agg(F.sum("cases").alias("year_cases"))  # one row a year
    share = round_half_away("cases", "year_cases", scale=6)
    rows = (area_mart.join(F.broadcast(totals), "year").withColumn("case_share", share)
            .join(dim_area.select("area_code", "province_code"), "area_code"))
    for found, columns in ((growth_hotspots(area_mart), ["growth", "rank_change"]), (adherence_gaps(adult), ["gap", "gap_rate"]),
                           (risk_alerts(area_mart), ["alert"]),
                           (care_cascade_by_year(fact).withColumnRenamed("status", "care_status"), ["care_status"])):
        rows = rows.join(found.select(*key, *columns), key, "left")
    if year is not None:
        rows = rows.where(F.col("year") == year)
    if province_code is not None:
        rows = rows.where(F.col("province_code") == province_code)
    return rows.select("province_code", "area_code", "area_name", "year", "cases", "case_share", "rank_by_cases", "cure_rate",
                       "death_rate", "growth", "rank_change", "gap", "gap_rate", "alert", "care_status")
