"""Case forecasts of areas, provinces and the country that add up.

Each level is forecast on its own at its constant yearly growth, so the forecasts of areas
don't add up to that of their province. They are then changed as little as possible, by the
sum of squared changes, so that areas add up to their province and provinces to the
country. That solution has a closed form: all areas of a province change alike, by an
amount that follows from one sum per province.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources.feeds import CASE_TOTALS


def complete_totals(indicators: DataFrame, estimates: DataFrame, dim_area: DataFrame) -> DataFrame:
    """(province_code, area_code, year, cases): all-age totals with missing years estimated.

    Without the estimates a province's growth would follow which areas reported. Areas of no known
    province are taken together, as province null.
    """
    known = indicators.where(F.col("indicator") == CASE_TOTALS.table).select("area_code", "year", F.col("value").cast("double").alias("cases"))
    guessed = estimates.where(F.col("indicator") == CASE_TOTALS.table).select("area_code", "year", F.col("estimate").alias("cases"))
    return known.unionByName(guessed).join(dim_area.select("area_code", "province_code"), "area_code", "left").select(
        "province_code", "area_code", "year", "cases")


def _grown(totals: DataFrame, level: list[str], at: int) -> DataFrame:
    """Each group's total in year ``at``, on the straight line through the logarithms of its yearly totals.

    Years without cases are left out; a group with one year keeps its total, one without any gets 0.
    """
    yearly = totals.groupBy(*level, "year").agg(F.sum("cases").alias("cases")).select(
        *level, (F.col("year") - at).cast("double").alias("x"), F.when(F.col("cases") > 0, F.ln("cases")).alias("size"))
    ahead = F.coalesce(F.exp(F.coalesce(F.regr_intercept("size", "x"), F.avg("size"))), F.lit(0.0))
    return yearly.groupBy(*level).agg(ahead.alias("alone"), F.count("*").alias("years"))


def agreeing_forecasts(totals: DataFrame) -> DataFrame:
    """(level, province_code, area_code, forecast_year, alone, forecast) for the year after the last.

    ``alone`` is the level's own forecast and ``forecast`` the one that adds up; it is not cut off at 0, which
    would break the sums.
    """
    last = totals.agg(F.max("year")).first()[0]
    at = (last or 0) + 1
    areas = _grown(totals, ["province_code", "area_code"], at)
    below = areas.groupBy("province_code").agg(F.count("*").alias("n"), F.sum("alone").alias("areas"))
    own = _grown(totals, ["province_code"], at).withColumnRenamed("province_code", "province")
    provinces = below.join(own, below.province_code.eqNullSafe(own.province)).drop("province")
    country = _grown(totals, [], at).where("years > 0").withColumnRenamed("alone", "country")
    n = F.col("n")
    # What the country's forecast changes by, from one sum over provinces.
    gap = provinces.agg(F.sum(F.col("areas") + n * (F.col("alone") - F.col("areas")) / (n + 1)).alias("sum"),
                        F.sum(n / (n + 1)).alias("weight")).crossJoin(country)  # one row each
    gap = gap.select("country", ((F.col("sum") - F.col("country")) / (1 + F.col("weight"))).alias("gap"))
    moved = provinces.crossJoin(F.broadcast(gap)).withColumn("move", (F.col("alone") - F.col("areas") - F.col("gap")) / (n + 1))
    moves = moved.select(F.col("province_code").alias("province"), "move")
    row = lambda df, level, forecast, province="province_code", area=None, alone="alone": df.select(
        F.lit(level).alias("level"), (F.col(province) if province else F.lit(None).cast("string")).alias("province_code"),
        (F.col(area) if area else F.lit(None).cast("string")).alias("area_code"), F.lit(at).alias("forecast_year"),
        F.col(alone).alias("alone"), forecast.alias("forecast"))
    # Provinces are few, areas grow with the data.
    placed = areas.join(F.broadcast(moves), F.col("province_code").eqNullSafe(F.col("province")))
    return (row(placed, "area", F.col("alone") + F.col("move"), area="area_code")
            .unionByName(row(moved, "province", F.col("areas") + n * F.col("move")))
            .unionByName(row(gap, "country", F.col("country") + F.col("gap"), province=None, alone="country")))
