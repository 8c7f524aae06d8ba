"""Data-quality checks on raw feeds, the warehouse and the marts.

Checks are aggregations that return small tables of findings. Checks over
several feeds union per-feed aggregates into one plan, so a single job scans
every feed once. No check collects data rows to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.numeric import pct, round_half_away
from ..sources.feeds import ALL_FEEDS, CASE_TOTALS, CASES, CHILDREN, SEXES
from .facts import BY_AREA, BY_SEX, latest_counts
from .keys import partitions_by_rows


def _union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def check_completeness(feeds: dict[str, DataFrame], specs=ALL_FEEDS) -> DataFrame:
    """Rows, NULL counts and NULL area codes of every raw feed, as stored."""
    return _union([
        feeds[s.table].agg(
            F.count(F.lit(1)).alias("total_records"),
            F.count_if(F.col(s.count).isNull()).alias("null_cases"),
            F.count_if(F.col("area_code").isNull()).alias("null_regions"))
        .select(F.lit("Raw Tables Completeness Check").alias("check_type"),
                F.lit(s.table).alias("table_name"), "total_records", "null_cases",
                "null_regions")
        for s in specs])


def check_consistency(fact: DataFrame, dim_area: DataFrame,
                      only_failures: bool = True) -> DataFrame:
    """Outcomes against cases per area name, over the whole fact.

    Inconsistent when cured plus deaths exceed cases; a warning when there
    are cases but no outcome. The check groups by area name, so distinct
    codes that share a name are added up.
    """
    per_area = (fact.groupBy("area_code")
                .agg(F.sum("cases").alias("c"), F.sum("cured").alias("r"),
                     F.sum("deaths").alias("d")))
    g = (per_area.join(dim_area.select("area_code", "area_name"), "area_code")
         .groupBy("area_name")
         .agg(F.sum("c").alias("total_cases"), F.sum("r").alias("total_recovered"),
              F.sum("d").alias("total_deceased")))
    g = g.withColumn("total_outcomes", F.col("total_recovered") + F.col("total_deceased"))
    result = (F.when(F.col("total_outcomes") > F.col("total_cases"),
                     "INCONSISTENT: Outcomes > Cases")
              .when((F.col("total_cases") > 0) & (F.col("total_outcomes") == 0),
                    "WARNING: No outcomes recorded"))
    if not only_failures:
        result = result.otherwise("OK")
    out = g.select(F.lit("Data Consistency Check").alias("check_type"), "area_name",
                   "total_cases", "total_recovered", "total_deceased", "total_outcomes",
                   result.alias("validation_result"))
    return out.where(F.col("validation_result").isNotNull()) if only_failures else out


def _outlier_status(cases, q1, q3, mean, sd, iqr_k=1.5, sigma_k=2):
    iqr = q3 - q1
    return (F.when(cases > q3 + iqr_k * iqr, "HIGH OUTLIER (IQR Method)")
            .when(cases < q1 - iqr_k * iqr, "LOW OUTLIER (IQR Method)")
            .when(cases > mean + sigma_k * sd, "HIGH OUTLIER (2-Sigma Method)")
            .when(cases < mean - sigma_k * sd, "LOW OUTLIER (2-Sigma Method)"))


def _outlier_stats(m: DataFrame, approximate: bool) -> DataFrame:
    if approximate:
        q = F.percentile_approx(F.col("cases"), [0.25, 0.75], 10000)
        quart = [q[0].cast("double").alias("q1"), q[1].cast("double").alias("q3")]
    else:
        quart = [F.percentile(F.col("cases"), F.lit(0.25)).alias("q1"),
                 F.percentile(F.col("cases"), F.lit(0.75)).alias("q3")]
    return m.agg(*quart, F.sum("cases").alias("_sum"), F.count(F.lit(1)).alias("_n"),
                 F.avg(F.col("cases").cast("double")).alias("mean"),
                 F.stddev_samp(F.col("cases").cast("double")).alias("sd"))


def check_outliers(area_mart: DataFrame, year: int = 2019, approximate: bool = False,
                   iqr_k: float = 1.5, sigma_k: float = 2) -> DataFrame:
    """Areas of ``year`` outside the interquartile fence or two standard deviations.

    Quartiles interpolate linearly between order statistics (exact), or come
    from ``percentile_approx`` with bounded memory for very many areas. The
    statistics are one aggregate row joined back by broadcast.
    """
    m = area_mart.where(F.col("year") == year)
    stats = _outlier_stats(m, approximate)
    j = m.crossJoin(F.broadcast(stats))  # stats is a single row
    status = _outlier_status(F.col("cases"), F.col("q1"), F.col("q3"), F.col("mean"),
                             F.col("sd"), iqr_k, sigma_k)
    out = j.select(
        F.lit("Outlier Detection").alias("check_type"), "area_code", "area_name", "cases",
        round_half_away("_sum", "_n", scale=0, factor=1, precision=20)
        .cast("long").alias("avg_cases"),
        F.round(F.col("sd"), 0).cast("long").alias("stddev_cases"),
        status.alias("outlier_status"))
    return out.where(F.col("outlier_status").isNotNull())


def check_dimension_key(dim: DataFrame, key: str = "area_code",
                        table: str = "dim_area") -> DataFrame:
    """One row: rows against distinct non-null keys of a dimension."""
    g = dim.agg(F.count(F.lit(1)).alias("total_records"),
                F.count_distinct(key).alias("unique_regions"))
    return g.select(F.lit("Dimension Integrity").alias("check_type"),
                    F.lit(table).alias("table_name"), "total_records", "unique_regions",
                    F.when(F.col("total_records") == F.col("unique_regions"),
                           "UNIQUE CONSTRAINT OK")
                    .otherwise("DUPLICATE REGIONS FOUND").alias("integrity_status"))


def check_rate_bounds(area_mart: DataFrame, lo: int = 0, hi: int = 100) -> DataFrame:
    """Counts of stored cure and death rates above ``hi`` or below ``lo``."""
    c, d = F.col("cure_rate"), F.col("death_rate")
    return area_mart.agg(
        F.count(F.lit(1)).alias("total_regions"),
        F.count_if(c > hi).alias("invalid_recovery_rate"),
        F.count_if(d > hi).alias("invalid_mortality_rate"),
        F.count_if(c < lo).alias("negative_recovery_rate"),
        F.count_if(d < lo).alias("negative_mortality_rate"),
    ).select(F.lit("Business Rule Validation").alias("check_type"), "*")


def check_layer_counts(cases: DataFrame, dim_area: DataFrame, area_mart: DataFrame,
                       approximate: bool = False, rsd: float = 0.01) -> DataFrame:
    """Areas in the raw, staging and analytics layers; loss between raw and staging.

    ``approximate`` counts distinct codes with HyperLogLog++ (bounded memory,
    relative standard deviation ``rsd``) instead of exact distinct counts.
    """
    distinct = ((lambda c: F.approx_count_distinct(c, rsd)) if approximate
                else F.count_distinct)
    raw = cases.agg(distinct("area_code").alias("raw_regions"))
    staging = dim_area.agg(F.count(F.lit(1)).alias("staging_regions"))
    analytics = area_mart.agg(distinct("area_code").alias("analytics_regions"))
    one = raw.crossJoin(staging).crossJoin(analytics)  # three single-row aggregates
    status = (F.when(F.col("raw_regions") == F.col("staging_regions"), "PIPELINE CONSISTENT")
              .otherwise("DATA LOSS DETECTED"))
    return one.select(F.lit("ETL Pipeline Validation").alias("check_type"),
                      F.lit("Record Count Comparison").alias("validation_aspect"),
                      F.col("raw_regions").cast("long"), F.col("staging_regions").cast("long"),
                      F.col("analytics_regions").cast("long"),
                      status.alias("pipeline_status"))


CONSTRAINT_RULES = ("repeated_id", "null_key", "repeated_key", "orphan_area", "code_too_long")


def constraint_violations(feeds: dict[str, DataFrame], dim_area: DataFrame,
                          specs=ALL_FEEDS, max_code_length: int = 10) -> DataFrame:
    """Rows violating the declared keys and lengths, per feed and rule.

    Rows of one id are copies, so every rule is counted per business key as
    numbers of rows and distinct ids, summed per area and joined once to the area
    dimension for orphans. Rows move once, into partitions of a fixed size, so that a
    task's memory doesn't grow with the feeds; rows without an area code, which can be
    many, are spread by id.
    """
    parts = []
    for s in specs:
        df = feeds[s.table]
        cat = F.col(s.category) if s.category else F.lit(None).cast("string")
        long_code = ((F.length("province_code") > max_code_length)
                     | (F.length("area_code") > max_code_length))
        no_key = F.col("area_code").isNull() | F.col("year").isNull()
        parts.append(df.select(F.lit(s.table).alias("table_name"), "area_code", "year", cat.alias("cat"),
                               F.when(F.col("area_code").isNull(), F.col("id")).alias("spread"), "id",
                               (no_key | cat.isNull() if s.category else no_key).alias("null_key"),
                               F.coalesce(long_code, F.lit(False)).alias("too_long")))
    place = ["area_code", "spread"]
    rows = _union(parts).repartition(partitions_by_rows([feeds[s.table] for s in specs]), *place)
    key = ["table_name", *place, "year", "cat", "null_key"]
    per_id = rows.groupBy(*key, "id").agg(F.count(F.lit(1)).alias("n"), F.max("too_long").alias("too_long"))
    per_key = per_id.groupBy(*key).agg(F.sum("n").alias("n"), F.count("id").alias("ids"),
                                       F.sum(F.col("too_long").cast("int")).alias("long_ids"))
    per_area = per_key.groupBy("table_name", *place).agg(
        F.sum("n").alias("n"), F.sum("ids").alias("ids"), F.sum("long_ids").alias("long_ids"),
        F.sum(F.when(F.col("null_key"), F.col("ids")).otherwise(0)).alias("null_key"),
        F.sum(F.when(~F.col("null_key"), F.col("ids") - 1).otherwise(0)).alias("repeated_key"))
    areas = dim_area.select("area_code", F.lit(True).alias("_known")).distinct()
    g = per_area.join(areas, "area_code", "left").groupBy("table_name").agg(
        (F.sum("n") - F.sum("ids")).alias("repeated_id"), F.sum("null_key").alias("null_key"),
        F.sum("repeated_key").alias("repeated_key"),
        F.sum(F.when(F.col("area_code").isNotNull() & F.col("_known").isNull(),
                     F.col("ids")).otherwise(0)).alias("orphan_area"),
        F.sum("long_ids").alias("code_too_long"))
    names = rows.sparkSession.createDataFrame([(s.table,) for s in specs], "table_name string")
    full = names.join(g, "table_name", "left")
    rules = F.array(*[F.struct(F.lit(r).alias("rule"),
                               F.coalesce(F.col(r), F.lit(0)).cast("long").alias("violations"))
                      for r in CONSTRAINT_RULES])
    return full.select("table_name", F.inline(rules))


class RepeatedKeysError(ValueError):
    """A joined feed holds more than one row for a business key."""


def enforce_unique_keys(violations: DataFrame, feeds=tuple(f.table for f in
                                                          (CASES,) + BY_SEX[1:] + BY_AREA),
                        allow: bool = False) -> None:
    """Fail the load when a joined feed has repeated keys, unless ``allow``.

    Reads only the small violations table (one row per feed and rule).
    """
    bad = (violations.where((F.col("rule") == "repeated_key") & (F.col("violations") > 0)
                            & F.col("table_name").isin(*feeds))
           .select("table_name", "violations").collect())
    if bad and not allow:
        listing = ", ".join(f"{r.table_name}: {r.violations}" for r in bad)
        raise RepeatedKeysError(f"repeated business keys in joined feeds ({listing})")


def check_area_name_conflicts(feeds: dict[str, DataFrame], dim_area: DataFrame,
                              specs=ALL_FEEDS) -> DataFrame:
    """Area codes carried under more than one exact name across all feeds.

    Names are first counted per (code, name) with map-side combining, so the
    per-code lists hold distinct spellings only.
    """
    rows = _union([feeds[s.table].select("area_code", "area_name") for s in specs])
    per_name = (rows.where(F.col("area_code").isNotNull() & F.col("area_name").isNotNull())
                .groupBy("area_code", "area_name").agg(F.count(F.lit(1)).alias("n")))
    per_code = (per_name.groupBy("area_code")
                .agg(F.count(F.lit(1)).alias("name_count"),
                     F.sort_array(F.collect_list("area_name")).alias("names"),
                     F.sum("n").alias("rows"))
                .where(F.col("name_count") >= 2))
    chosen = dim_area.select("area_code", F.col("area_name").alias("chosen_name"))
    return per_code.join(chosen, "area_code", "left").select(
        "area_code", "name_count", "names", "chosen_name", F.col("rows").cast("long"))


def check_stale_repeats(cases: DataFrame) -> DataFrame:
    """Cleaned case counts equal to the same area and sex's count a year before."""
    clean = (latest_counts(cases, CASES)
             .where(F.col("area_code").isNotNull() & F.col("sex").isNotNull()
                    & F.col("year").isNotNull() & (F.col("cases") > 0)))
    w = Window.partitionBy("area_code", "sex").orderBy("year").rangeBetween(-1, -1)
    prev = clean.withColumn("_prev", F.max("cases").over(w))
    return (prev.where(F.col("_prev") == F.col("cases"))
            .select("area_code", "sex", "year", "cases"))


def check_cascade_ratios(adult: DataFrame) -> DataFrame:
    """Area-years whose treatment counts exceed the stage before."""
    g = (adult.groupBy("area_code", "year")
         .agg(*[F.sum(c).alias(c) for c in ("cases", "treated", "cured", "succeeded")]))
    issue = (F.when(F.col("treated") > F.col("cases"), "treated > cases")
             .when(F.col("cured") > F.col("treated"), "cured > treated")
             .when(F.col("succeeded") > F.col("treated"), "succeeded > treated"))
    return (g.select("area_code", "year", "cases", "treated", "cured", "succeeded",
                     issue.alias("issue"))
            .where(F.col("issue").isNotNull()))


def feed_reconciliation(cases: DataFrame, totals: DataFrame, years=(2019, 2024)) -> DataFrame:
    """Case feed by sex against the all-ages totals feed, per area and year.

    Both feeds are cleaned and compared in a single ``groupBy(area_code,
    year)`` over their union, so no join is needed.
    """
    lo, hi = years
    keep = F.col("area_code").isNotNull() & F.col("year").between(lo, hi)
    by_sex = (cases.where(keep & F.col("sex").isin(*SEXES))
              .select("area_code", "year",
                      F.when(F.col("sex") == SEXES[0], F.lit(0)).otherwise(F.lit(1)).alias("slot"),
                      "id", F.col("cases").alias("v")))
    tot = totals.where(keep).select("area_code", "year", F.lit(2).alias("slot"), "id",
                                    F.col(CASE_TOTALS.count).alias("v"))
    one = lambda i: F.max_by(F.when(F.col("slot") == i, F.col("v")),
                             F.when(F.col("slot") == i, F.col("id")))
    g = (by_sex.unionByName(tot).groupBy("area_code", "year")
         .agg(one(0).alias("m"), one(1).alias("f"), one(2).alias("total_cases")))
    by_sex_cases = (F.when(F.col("m").isNull() & F.col("f").isNull(), F.lit(None))
                    .otherwise(F.coalesce("m", F.lit(0)) + F.coalesce("f", F.lit(0))))
    out = g.select("area_code", "year", by_sex_cases.cast("long").alias("by_sex_cases"),
                   "total_cases")
    return (out.where((F.col("by_sex_cases").isNotNull() | F.col("total_cases").isNotNull())
                      & ~F.col("by_sex_cases").eqNullSafe(F.col("total_cases")))
            .withColumn("difference", F.col("total_cases") - F.col("by_sex_cases")))


def feed_profile(feeds: dict[str, DataFrame], specs=ALL_FEEDS) -> DataFrame:
    """Per feed and column: non-null and null rows, exact distinct values, min, max.

    Numbers order numerically, text by code point; extremes are written as text.
    """
    ids = partitions_by_rows([feeds[s.table] for s in specs])
    return _union([_column_profile(feeds, specs, lambda f: f.name == "id", "long", ids),
                   _column_profile(feeds, specs, lambda f: f.name != "id" and f.dataType.typeName() != "string", "long"),
                   _column_profile(feeds, specs, lambda f: f.dataType.typeName() == "string", "string")])


def _column_profile(feeds, specs, chosen, kind: str, partitions: int | None = None) -> DataFrame:
    """Profile of the columns whose field is ``chosen``.

    Equal values of a column are counted together first, so the extremes and the
    distinct count are taken over distinct values only. Columns with about as many values
    as rows are dealt over ``partitions``, which keeps each task's table of values small.
    """
    parts = []
    for s in specs:
        df = feeds[s.table]
        cells = F.array(*[F.struct(F.lit(f.name).alias("column_name"), F.col(f.name).cast(kind).alias("value"))
                          for f in df.schema.fields if chosen(f)])
        parts.append(df.select(F.lit(s.table).alias("table_name"), F.inline(cells)))
    cells = _union(parts)
    if partitions:
        cells = cells.repartition(partitions, "table_name", "column_name", "value")
    values = cells.groupBy("table_name", "column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    count_of = lambda rows: F.coalesce(F.sum(F.when(rows, F.col("n"))), F.lit(0)).cast("long")
    return values.groupBy("table_name", "column_name").agg(
        count_of(F.col("value").isNotNull()).alias("non_null"), count_of(F.col("value").isNull()).alias("nulls"),
        F.count("value").alias("distinct_values"), F.min("value").cast("string").alias("min_value"),
        F.max("value").cast("string").alias("max_value"))


def dropped_feed_counts(feeds: dict[str, DataFrame], dim_area: DataFrame, dim_period: DataFrame,
                        years=(2010, 2025)) -> DataFrame:
    """Positive cleaned feed counts that reach no fact row, per feed.

    By-sex counts need a qualifying case row of their area, year and sex, by-area
    counts one of either sex; a child count is dropped when its year is out of range
    or its area or year is missing from the dimensions. All feeds are cleaned by one
    aggregate; an area's year then has a handful of rows, which see each other's case
    rows in one window.
    """
    specs = (*BY_SEX, *BY_AREA)
    rows = _union([feeds[s.table].select(
        F.lit(s.table).alias("feed"), "area_code", "year",
        (F.col("sex") if s in BY_SEX else F.lit(None).cast("string")).alias("sex"),
        F.col(s.count).alias("v"), "id") for s in specs])
    latest = (rows.groupBy("feed", "area_code", "year", "sex").agg(F.max_by("v", "id").alias("v"))
              .where(F.col("v") > 0))
    case_sex = F.when((F.col("feed") == CASES.table) & F.col("sex").isin(*SEXES), F.col("sex"))
    seen = latest.withColumn("sexes", F.collect_set(case_sex).over(Window.partitionBy("area_code", "year")))
    known = (seen.where(F.col("feed") != CASES.table)
             .join(dim_area.select("area_code", F.lit(True).alias("area")), "area_code", "left")
             .join(F.broadcast(dim_period.select("year", F.lit(True).alias("period"))), "year", "left"))
    matched = (F.when(F.col("feed") == CHILDREN.table, True)
               .when(F.col("feed").isin(*[s.table for s in BY_AREA]), F.size("sexes") > 0)
               .otherwise(F.array_contains("sexes", F.col("sex"))))
    dropped = ~F.coalesce(F.col("area") & F.col("period") & F.col("year").between(*years) & matched, F.lit(False))
    return known.groupBy("feed").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(dropped).alias("dropped_rows"),
        F.coalesce(F.sum(F.when(dropped, F.col("v"))), F.lit(0)).cast("long").alias("dropped_total"))


def feed_coverage(feeds: dict[str, DataFrame], specs=ALL_FEEDS) -> DataFrame:
    """Per feed and year: how many area-years of the case feed the feed covers.

    An area-year counts when the case feed has a row for it with a non-null
    area code and year; it is covered by a feed with any row for the same
    area code and year. Every feed contributes one bit to a mask per
    area-year, built by a single pre-aggregated ``groupBy(area_code, year)``
    over the union of the feeds.
    """
    parts = [feeds[s.table].where(F.col("area_code").isNotNull() & F.col("year").isNotNull())
             .select("area_code", "year", F.lit(1 << i).cast("long").alias("bit"))
             for i, s in enumerate(specs)]
    masks = _union(parts).groupBy("area_code", "year").agg(F.bit_or("bit").alias("mask"))
    base = specs.index(CASES)
    keys = masks.where(F.col("mask").bitwiseAND(1 << base) != 0)
    cells = F.array(*[F.struct(F.lit(s.table).alias("feed"),
                               (F.col("mask").bitwiseAND(1 << i) != 0).alias("hit"))
                      for i, s in enumerate(specs) if s is not CASES])
    g = (keys.select("year", F.inline(cells)).groupBy("feed", "year")
         .agg(F.count(F.lit(1)).alias("area_years"), F.count_if(F.col("hit")).alias("covered")))
    return g.select("feed", "year", "area_years", "covered",
                    pct("covered", "area_years").alias("coverage"))
