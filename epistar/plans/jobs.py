"""Jobs over one delivery folder of feeds: each takes ``(spark, folder)``.

Report jobs build the warehouse in memory and return a DataFrame without
writing. Jobs whose purpose is a table (marts, dimensions, the fact, the
extract, cleaned feeds, the whole load) write it into a fresh folder under
the session's shared folder and return the table as read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import agreeing_forecasts as forecasts
from ..operators.keys import max_key, partitions_by_rows
from ..operators import (cleaning, column_rules, dimensions, estimates, facts, indicators, insights, marts, monitoring,
                         name_matching, planning, quality, stable_rates, summaries, trend_breaks)
from ..sources.feeds import ALL_FEEDS, CASE_TOTALS, CASES, DEATHS, DISEASES, load_feeds
from ..sources.tables import ANALYTICS, RAW, STAGING, Store, new_run_folder, reliable_checkpoint
from .model import Warehouse
from .warehouse import MARTS, Stopped, WarehouseLoad, together

# Every delivery carries a few unmarked corrections (repeated business keys);
# the registered loads continue on them and use the largest id.


def _wh(spark: SparkSession, folder: str) -> Warehouse:
    return Warehouse.from_folder(spark, folder)


def _store(spark: SparkSession, name: str) -> Store:
    store = Store(spark, new_run_folder(spark, name))
    store.create_layers()
    return store


# Sources and loads -------------------------------------------------------

def load_raw_feeds(spark: SparkSession, folder: str) -> DataFrame:
    """Load the nine feeds into the raw layer, bound by position; rows written."""
    store = _store(spark, "raw")
    parts = []
    for table, df in load_feeds(spark, folder, ALL_FEEDS).items():
        written = store.replace(df, RAW, table)
        parts.append(written.agg(F.count(F.lit(1)).alias("rows_written"))
                     .select(F.lit(table).alias("table_name"), "rows_written"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def build_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    """The whole load into a new warehouse; rows of every table written."""
    root = new_run_folder(spark, "warehouse")
    return WarehouseLoad(spark, folder, root, allow_repeated_keys=True).run()


def rerun_warehouse_load(spark: SparkSession, folder: str, stop_after: str = "fact") -> DataFrame:
    """A load stopped after ``stop_after`` and started again on the same feeds."""
    root = new_run_folder(spark, "warehouse")
    try:
        WarehouseLoad(spark, folder, root, allow_repeated_keys=True).run(stop_after=stop_after)
    except Stopped:
        pass
    return WarehouseLoad(spark, folder, root, allow_repeated_keys=True).run()


def refresh_marts(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild the five marts from a stored fact; rows of each mart."""
    root = new_run_folder(spark, "warehouse")
    load = WarehouseLoad(spark, folder, root, allow_repeated_keys=True)
    load.load_raw()
    load.load_dimensions()
    load.load_fact()
    stored = load.refresh_marts()
    parts = [stored[m].agg(F.count(F.lit(1)).alias("rows"))
             .select(F.lit(m).alias("table_name"), "rows") for m in MARTS]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Load, then run every data-quality check and record the summary."""
    root = new_run_folder(spark, "warehouse")
    load = WarehouseLoad(spark, folder, root, allow_repeated_keys=True)
    for step in (load.load_raw, load.load_dimensions, load.load_fact, load.refresh_marts):
        step()
    return load.run_quality()


# Dimensions ----------------------------------------------------------------

def dim_area(spark: SparkSession, folder: str) -> DataFrame:
    store = _store(spark, "dims")
    return store.replace(_wh(spark, folder).dim_area, STAGING, "dim_area")


def dim_period(spark: SparkSession, folder: str) -> DataFrame:
    store = _store(spark, "dims")
    return store.replace(_wh(spark, folder).dim_period, STAGING, "dim_period")


def merge_new_areas(spark: SparkSession, folder: str, stored_until: int = 2021) -> DataFrame:
    """Dimension of years up to ``stored_until`` merged with the full delivery."""
    store = _store(spark, "dims")
    cases = _wh(spark, folder).cases
    stored = store.replace(dimensions.dim_area(cases.where(F.col("year") <= stored_until)),
                           STAGING, "dim_area")
    top = max_key(stored, "area_id")
    added = reliable_checkpoint(dimensions.merge_areas(stored, cases).where("is_new").drop("is_new"))
    return store.append(added, STAGING, "dim_area").withColumn("is_new", F.col("area_id") > top)


# Facts ---------------------------------------------------------------------

def fact_adult(spark: SparkSession, folder: str) -> DataFrame:
    return _wh(spark, folder).fact_adult(ids=True).select(*facts.FACT_COLUMNS)


def fact_child(spark: SparkSession, folder: str) -> DataFrame:
    return _wh(spark, folder).fact_child(ids=True).select(*facts.FACT_COLUMNS)


def fact_cases(spark: SparkSession, folder: str) -> DataFrame:
    """Write the fact partitioned by year and return the stored rows."""
    fact = facts.with_row_ids(_wh(spark, folder).fact(ids=True)).select("fact_id", *facts.FACT_COLUMNS)
    stored = _store(spark, "fact").replace_partitions(fact, STAGING, "fact_cases", ["year"])
    return stored.select(*fact.columns)


def fact_cases_allocated(spark: SparkSession, folder: str) -> DataFrame:
    fact = facts.with_row_ids(_wh(spark, folder).fact("allocate", ids=True))
    return fact.select("fact_id", *facts.FACT_KEY[:2], "sex", "age_group", *facts.COUNTS)


def assign_fact_ids(spark: SparkSession, folder: str) -> DataFrame:
    fact = facts.with_fact_ids(_wh(spark, folder).fact())
    return fact.select("fact_id", "area_code", "year", "sex", "age_group")


def dashboard_extract(spark: SparkSession, folder: str) -> DataFrame:
    wh = _wh(spark, folder)
    # Tasks of a fixed size: each sorts its rows by area for the join and by year for the files.
    fact = wh.fact(ids=True).repartition(partitions_by_rows(wh.feeds.values(), 1_000_000), "area_code")
    rows = monitoring.dashboard_extract(fact, wh.dim_area, wh.dim_period,
                                        wh.dim_demographic)
    store = _store(spark, "extract")
    stored = store.replace_partitions(rows, ANALYTICS, "dashboard_extract", ["year"])
    return stored.select(*rows.columns)


# Feed cleaning -------------------------------------------------------------

def feed_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Write every cleaned feed; cleaning counts per feed."""
    feeds = load_feeds(spark, folder)
    store = _store(spark, "clean")
    cleaned = cleaning.clean_feeds(feeds)
    together({t: (lambda t=t: store.replace(cleaned[t], STAGING, t)) for t in cleaned})
    return cleaning.feed_dedup(feeds)


def quarantine_bad_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Write quarantined case rows and the passing rows as the clean case feed."""
    cases = load_feeds(spark, folder, (CASES,))[CASES.table]
    judged = reliable_checkpoint(cleaning.quarantine_cases(cases))
    store = _store(spark, "quarantine")
    store.replace(judged.where(F.col("reason").isNull()).drop("reason"), STAGING, "tb_cases_clean")
    return store.replace(cleaning.quarantined(judged), STAGING, "tb_cases_quarantine")


def repair_area_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Write the nine feeds with area codes found by name; what was found for each row without one."""
    wh = _wh(spark, folder)
    store = _store(spark, "repaired")
    found = store.replace(name_matching.found_codes(wh.feeds, wh.areas), STAGING, "found_codes")
    together({t: (lambda t=t: store.replace(name_matching.with_found_codes(wh.feeds[t], t, found), RAW, t))
              for t in wh.feeds})
    return found


# Marts ---------------------------------------------------------------------

def _write_mart(spark, df: DataFrame, name: str) -> DataFrame:
    return _store(spark, "marts").replace(df, ANALYTICS, name)


def area_summary(spark: SparkSession, folder: str) -> DataFrame:
    return _write_mart(spark, _wh(spark, folder).area_summary(), "area_summary")


def area_summary_allocated(spark: SparkSession, folder: str) -> DataFrame:
    return _wh(spark, folder).area_summary("allocate")


def sex_summary(spark: SparkSession, folder: str) -> DataFrame:
    return _write_mart(spark, _wh(spark, folder).sex_summary(), "sex_summary")


def age_summary(spark: SparkSession, folder: str) -> DataFrame:
    return _write_mart(spark, _wh(spark, folder).age_summary(), "age_summary")


def age_summary_allocated(spark: SparkSession, folder: str) -> DataFrame:
    return _wh(spark, folder).age_summary("allocate")


def kpi_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    return _wh(spark, folder).kpi_scorecard()


def kpi_achievement(spark: SparkSession, folder: str) -> DataFrame:
    return _write_mart(spark, _wh(spark, folder).kpi_dashboard(), "kpi_dashboard")


def high_burden_areas(spark: SparkSession, folder: str) -> DataFrame:
    mart = marts.high_burden(_wh(spark, folder).area_summary())
    return marts.ordered_burden(_write_mart(spark, mart, "high_burden_areas"))


def high_burden_all_years(spark: SparkSession, folder: str) -> DataFrame:
    return (marts.high_burden(_wh(spark, folder).area_summary(), year=None)
            .select("area_code", "area_name", "year", "incidence", "population",
                    "category", "priority"))


# Quality checks ------------------------------------------------------------

def check_completeness(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_completeness(load_feeds(spark, folder))


def check_consistency(spark: SparkSession, folder: str) -> DataFrame:
    wh = _wh(spark, folder)
    return quality.check_consistency(wh.fact(), wh.areas)


def check_outliers(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_outliers(_wh(spark, folder).area_summary())


def approx_outliers(spark: SparkSession, folder: str) -> DataFrame:
    return (quality.check_outliers(_wh(spark, folder).area_summary(), approximate=True)
            .select("area_code", "area_name", "cases", "outlier_status"))


def check_dimension_key(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_dimension_key(_wh(spark, folder).areas)


def check_rate_bounds(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_rate_bounds(_wh(spark, folder).area_summary())


def check_layer_counts(spark: SparkSession, folder: str) -> DataFrame:
    wh = _wh(spark, folder)
    return quality.check_layer_counts(wh.cases, wh.areas, wh.area_summary())


def approx_layer_counts(spark: SparkSession, folder: str) -> DataFrame:
    wh = _wh(spark, folder)
    return (quality.check_layer_counts(wh.cases, wh.areas, wh.area_summary(), approximate=True)
            .select("raw_regions", "staging_regions", "analytics_regions", "pipeline_status"))


def constraint_violations(spark: SparkSession, folder: str) -> DataFrame:
    wh = _wh(spark, folder)
    return quality.constraint_violations(wh.feeds, wh.areas)


def check_area_name_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    wh = _wh(spark, folder)
    return quality.check_area_name_conflicts(wh.feeds, wh.areas)


def check_stale_repeats(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_stale_repeats(load_feeds(spark, folder, (CASES,))[CASES.table])


def check_cascade_ratios(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_cascade_ratios(_wh(spark, folder).fact_adult())


def feed_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    feeds = load_feeds(spark, folder, (CASES, CASE_TOTALS))
    return quality.feed_reconciliation(feeds[CASES.table], feeds[CASE_TOTALS.table])


def feed_profile(spark: SparkSession, folder: str) -> DataFrame:
    return quality.feed_profile(load_feeds(spark, folder))


def feed_column_rules(spark: SparkSession, folder: str) -> DataFrame:
    return column_rules.column_rules(load_feeds(spark, folder))


def feed_coverage(spark: SparkSession, folder: str) -> DataFrame:
    return quality.feed_coverage(load_feeds(spark, folder))


def dropped_feed_counts(spark: SparkSession, folder: str) -> DataFrame:
    wh = _wh(spark, folder)
    return quality.dropped_feed_counts(wh.feeds, wh.areas, wh.years)


# Insights --------------------------------------------------------------------

def top_areas(spark: SparkSession, folder: str) -> DataFrame:
    return insights.top_areas(_wh(spark, folder).area_summary())


def flagship_top_areas(spark: SparkSession, folder: str) -> DataFrame:
    """From raw feeds to the ten largest 2019 areas in one unsaved plan."""
    return insights.top_areas(_wh(spark, folder).area_summary())


def sex_targets(spark: SparkSession, folder: str) -> DataFrame:
    return insights.sex_targets(_wh(spark, folder).sex_summary())


def care_cascade(spark: SparkSession, folder: str) -> DataFrame:
    return insights.care_cascade_report(_wh(spark, folder).fact())


def care_cascade_allocated(spark: SparkSession, folder: str) -> DataFrame:
    return insights.care_cascade_report(_wh(spark, folder).fact("allocate"))


def care_cascade_by_year(spark: SparkSession, folder: str) -> DataFrame:
    return insights.care_cascade_by_year(_wh(spark, folder).fact())


def disease_burden(spark: SparkSession, folder: str) -> DataFrame:
    return insights.disease_burden(load_feeds(spark, folder, (DISEASES,))[DISEASES.table])


def monthly_estimate(spark: SparkSession, folder: str) -> DataFrame:
    return insights.monthly_estimate(_wh(spark, folder).area_summary())


# Dashboard analyses ----------------------------------------------------------

def trend_table(spark: SparkSession, folder: str) -> DataFrame:
    return _write_mart(spark, monitoring.trend_table(_wh(spark, folder).area_summary()),
                       "tb_trend")


def case_totals_history(spark: SparkSession, folder: str) -> DataFrame:
    totals = load_feeds(spark, folder, (CASE_TOTALS,))[CASE_TOTALS.table]
    return monitoring.case_totals_history(totals)


def overview(spark: SparkSession, folder: str) -> DataFrame:
    return monitoring.overview(_wh(spark, folder).fact())


def priority_matrix(spark: SparkSession, folder: str) -> DataFrame:
    return (monitoring.priority_matrix(_wh(spark, folder).fact_adult())
            .select("area_code", "area_name", "cases", "treated", "succeeded", "success_rate",
                    "adherence_gap", "median_cases", "median_success", "high_burden",
                    "high_success"))


def approx_priority_matrix(spark: SparkSession, folder: str) -> DataFrame:
    return (monitoring.priority_matrix(_wh(spark, folder).fact_adult(), approximate=True)
            .select("area_code", "cases", "success_rate", "adherence_gap", "high_burden",
                    "high_success"))


def urban_rural(spark: SparkSession, folder: str) -> DataFrame:
    return monitoring.urban_rural(_wh(spark, folder).area_summary())


def area_trend_breaks(spark: SparkSession, folder: str) -> DataFrame:
    return trend_breaks.trend_breaks(load_feeds(spark, folder, (CASE_TOTALS,))[CASE_TOTALS.table])


def growth_hotspots(spark: SparkSession, folder: str) -> DataFrame:
    return monitoring.growth_hotspots(_wh(spark, folder).area_summary())


def risk_alerts(spark: SparkSession, folder: str) -> DataFrame:
    return monitoring.risk_alerts(_wh(spark, folder).area_summary())


def adherence_gaps(spark: SparkSession, folder: str) -> DataFrame:
    return monitoring.adherence_gaps(_wh(spark, folder).fact_adult())


def top_areas_by_province(spark: SparkSession, folder: str) -> DataFrame:
    wh = _wh(spark, folder)
    return monitoring.top_areas_by_province(wh.area_summary(), wh.areas)


def year_filtered_overview(spark: SparkSession, folder: str, year: int | None = None,
                           province_code: str | None = None) -> DataFrame:
    """All analyses of each area and year; ``year`` and ``province_code`` choose rows."""
    wh = _wh(spark, folder)
    mart = _write_mart(spark, wh.area_summary(), "area_summary")
    return monitoring.filtered_overview(mart, wh.fact(), wh.fact_adult(), wh.areas, year, province_code)


def indicator_table(spark: SparkSession, folder: str) -> DataFrame:
    table = indicators.indicator_table(load_feeds(spark, folder))
    return _store(spark, "indicators").replace(table, ANALYTICS, "indicator_table")


def missing_count_estimates(spark: SparkSession, folder: str) -> DataFrame:
    return estimates.missing_counts(indicator_table(spark, folder))


def cases_by_sex_and_age(spark: SparkSession, folder: str) -> DataFrame:
    table = indicator_table(spark, folder)
    return estimates.cases_by_sex_and_age(table, estimates.missing_counts(table))


def stable_death_rates(spark: SparkSession, folder: str) -> DataFrame:
    feeds = load_feeds(spark, folder, (DEATHS, CASE_TOTALS))
    return stable_rates.stable_death_rates(feeds[DEATHS.table], feeds[CASE_TOTALS.table])


# Planning ----------------------------------------------------------------------

def case_forecast(spark: SparkSession, folder: str) -> DataFrame:
    return planning.case_forecast(load_feeds(spark, folder, (CASE_TOTALS,))[CASE_TOTALS.table])


def agreeing_forecasts(spark: SparkSession, folder: str) -> DataFrame:
    table = indicator_table(spark, folder)
    totals = forecasts.complete_totals(table, estimates.missing_counts(table), _wh(spark, folder).areas)
    return forecasts.agreeing_forecasts(reliable_checkpoint(totals))


def risk_groups(spark: SparkSession, folder: str) -> DataFrame:
    profiles = planning.area_profiles(_wh(spark, folder).area_summary())
    return planning.risk_groups(_write_mart(spark, profiles, "area_profiles"))


def dashboard_filter_totals(spark: SparkSession, folder: str) -> DataFrame:
    return planning.filter_totals(_wh(spark, folder).fact())


def area_figure_summaries(spark: SparkSession, folder: str) -> DataFrame:
    """Store summaries of all provinces and years; the figures they give for every filter."""
    wh = _wh(spark, folder)
    mart = wh.area_summary("allocate").join(wh.areas.select("area_code", "province_code"), "area_code")
    stored = _store(spark, "summaries").replace_partitions(
        summaries.area_summaries(mart), ANALYTICS, "area_figures", ["year"])
    return summaries.figures_by_filter(stored)
