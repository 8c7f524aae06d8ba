"""Planning figures: case forecasts, risk groups and totals for every filter choice."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.numeric import pct, round_half_away
from ..sources.feeds import ADULT, CASE_TOTALS, CHILD, MALE
from .facts import COUNTS, latest_counts

FIRST_YEAR, LAST_YEAR = 2010, 2025
#: Groups that areas are stratified into, and random starts of the search for them.
RISK_GROUPS, STARTS = 4, 8


def case_forecast(totals: DataFrame, min_years: int = 3) -> DataFrame:
    """Next year's cases per area, on the least-squares line through its yearly totals.

    Areas need ``min_years`` years with cases. Sums stay integers up to the final
    division, so the rounded figures are exact. An area has at most one point a year,
    so its list of points is short.
    """
    used = (latest_counts(totals.where(F.col("area_code").isNotNull()
                                       & F.col("year").between(FIRST_YEAR, LAST_YEAR)), CASE_TOTALS)
            .where(F.col("cases") > 0)
            .withColumn("x", (F.col("year") - FIRST_YEAR).cast("long")))
    x, y = F.col("x"), F.col("cases")
    areas = used.groupBy("area_code").agg(
        F.count(F.lit(1)).alias("n"), F.max("year").alias("last_year"),
        F.max_by("cases", "year").alias("last_cases"),
        F.sum(x).alias("sx"), F.sum(y).alias("sy"), F.sum(x * x).alias("sxx"),
        F.sum(x * y).alias("sxy"), F.collect_list(F.struct("x", "cases")).alias("points"))
    latest = areas.agg((F.max("last_year") + 1).alias("forecast_year"))  # one row
    n, sx, sy = F.col("n"), F.col("sx"), F.col("sy")
    lines = (areas.where(n >= min_years).crossJoin(F.broadcast(latest))
             .withColumns({"rise": n * F.col("sxy") - sx * sy, "run": n * F.col("sxx") - sx * sx}))
    rise, run = F.col("rise"), F.col("run")
    line = lambda at: sy * run + rise * (n * at - sx)  # the line's value times n * run
    miss = F.array_max(F.transform("points", lambda p: F.abs(p["cases"] * n * run - line(p["x"]))))
    ahead = F.greatest(line(F.col("forecast_year") - FIRST_YEAR), F.lit(0))
    exact = lambda num, den: round_half_away(num, den, factor=1, precision=20)
    return lines.select(
        "area_code", n.cast("int").alias("years"), "last_year", "last_cases",
        exact(rise, run).alias("yearly_change"), "forecast_year",
        exact(ahead, n * run).alias("forecast"), exact(miss, n * run).alias("largest_miss"))


def area_profiles(area_mart: DataFrame) -> DataFrame:
    """Mean yearly cases, cure rate and death rate of each area over all its years."""
    total = lambda c: F.sum(c).cast("double")
    return area_mart.groupBy("area_code").agg(
        (total("cases") / F.count(F.lit(1))).alias("yearly_cases"),
        (100 * total("cured") / total("cases")).alias("cure_rate"),
        (100 * total("deaths") / total("cases")).alias("death_rate"))


def risk_groups(profiles: DataFrame, groups: int = RISK_GROUPS, starts: int = STARTS) -> DataFrame:
    """Areas in ``groups`` groups of like burden and outcomes, the deadliest group first.

    Burden (on a log scale) and both rates count alike: each is standardised. k-means
    runs from several starts and the tightest grouping wins. With no more distinct
    profiles than groups, each profile is a group. ``profiles`` is read repeatedly, so
    pass a stored table.
    """
    measures = {"m1": F.log("yearly_cases"), "m2": F.col("cure_rate"), "m3": F.col("death_rate")}
    rows = profiles.withColumns(measures)
    spread = rows.agg(*[f(m).alias(f"{m}_{name}") for m in measures for name, f in
                        (("mean", F.mean), ("sd", F.stddev_pop), ("min", F.min), ("max", F.max))])
    scaled = rows.crossJoin(F.broadcast(spread)).select(*profiles.columns, *[
        F.when(F.col(f"{m}_min") == F.col(f"{m}_max"), 0.0)
        .otherwise((F.col(m) - F.col(f"{m}_mean")) / F.col(f"{m}_sd")).alias(m) for m in measures])
    distinct = scaled.select(*measures).distinct().limit(groups + 1).count()
    if distinct <= groups:
        grouped = scaled.withColumn("group", F.struct(*measures))
    else:
        points = VectorAssembler(inputCols=list(measures), outputCol="features").transform(scaled)
        fits = [KMeans(k=groups, seed=s, maxIter=100, tol=1e-6, predictionCol="group").fit(points)
                for s in range(starts)]
        grouped = min(fits, key=lambda fit: fit.summary.trainingCost).transform(points)
    order = Window.orderBy(F.desc("mean_rate"), "group")  # one row per group
    numbers = (grouped.groupBy("group").agg(F.mean("death_rate").alias("mean_rate"))
               .select("group", F.row_number().over(order).cast("int").alias("risk_group")))
    return grouped.join(F.broadcast(numbers), "group").select(*profiles.columns, "risk_group")


def filter_totals(fact: DataFrame) -> DataFrame:
    """Headline figures for each location (all, province, area) in each year and all years.

    ``fact`` carries each area's ``province_code``; areas without one form a province
    of their own. Fact rows are summed per area and year first, so the six groupings
    only multiply that small table.
    """
    cases = lambda on: F.sum(F.when(on, F.col("cases")).otherwise(0))
    adult = F.col("age_group") == ADULT
    parts = {"children": cases(F.col("age_group") == CHILD), "adults": cases(adult),
             "men": cases(adult & (F.col("sex") == MALE))}
    yearly = fact.groupBy("province_code", "area_code", "year").agg(
        *[F.sum(c).alias(c) for c in COUNTS], *[v.alias(k) for k, v in parts.items()])
    province, area, year = F.col("province_code"), F.col("area_code"), F.col("year")
    places = ([], [province], [province, area])
    sums = yearly.groupingSets([p + y for p in places for y in ([], [year])], province, area, year).agg(
        F.grouping("province_code").alias("no_province"), F.grouping("area_code").alias("no_area"),
        *[F.sum(c).alias(c) for c in [*COUNTS, *parts]])
    location = (F.when(F.col("no_province") == 1, "all").when(F.col("no_area") == 1, "province")
                .otherwise("area"))
    return sums.select(location.alias("location"), "province_code", "area_code", "year", *COUNTS,
                       pct("children", "cases").alias("child_share"), pct("men", "adults").alias("male_share"),
                       pct("cured", "cases").alias("cure_rate"), pct("deaths", "cases").alias("death_rate"))
