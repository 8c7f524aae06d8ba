"""The warehouse load as a sequence of restartable steps.

``raw -> dimensions -> fact -> marts -> quality``. Every step reads only
tables that earlier steps completed and writes whole tables with Spark's
commit protocol, so a stop at any point leaves complete tables or none.
Steps are idempotent: dimensions keep stored ids and only add new codes,
the fact replaces the years it loads, marts are replaced, and the quality
report replaces the lines of its own run. A restart therefore either skips
a completed step (``resume=True``) or redoes it with the same result.
"""

from __future__ import annotations

import datetime as dt
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import dimensions, facts, marts, quality
from ..operators.keys import insert_if_absent, partitions_by_rows
from ..sources.feeds import ALL_FEEDS, CASES, load_feeds
from ..sources.tables import ANALYTICS, RAW, STAGING, Store, apply_defaults, reliable_checkpoint

DIMENSIONS = ("dim_area", "dim_period", "dim_demographic")
MARTS = ("area_summary", "sex_summary", "kpi_dashboard", "high_burden_areas", "age_summary")
STEPS = ("raw", "dimensions", "fact", "marts", "quality")
TABLE_LAYERS = {**{d: STAGING for d in DIMENSIONS}, "fact_cases": STAGING,
                **{m: ANALYTICS for m in MARTS}, "quality_report": ANALYTICS}


class Stopped(RuntimeError):
    """Raised when a load is asked to stop after a given step."""


def together(actions: dict, workers: int = 4) -> dict:
    """Run independent Spark actions as concurrent jobs of this application.

    Each action writes its own table; Spark interleaves the jobs' tasks, so
    small jobs do not leave the cluster idle one after another. The first
    failure is raised after all actions have ended.
    """
    if workers <= 1 or len(actions) <= 1:
        return {name: act() for name, act in actions.items()}
    with ThreadPoolExecutor(max_workers=min(workers, len(actions))) as pool:
        futures = {name: pool.submit(act) for name, act in actions.items()}
    return {name: f.result() for name, f in futures.items()}


def _checkpointed(df: DataFrame) -> DataFrame:
    """Cut lineage before rows are added to a table that they were read from."""
    return reliable_checkpoint(df)


class WarehouseLoad:
    """One warehouse under ``root`` loaded from one delivery folder."""

    def __init__(self, spark: SparkSession, feeds_folder: str, root: str,
                 fmt: str | None = None, allow_repeated_keys: bool = False,
                 concurrent_jobs: int = 4):
        self.spark = spark
        self.workers = concurrent_jobs
        self.folder = feeds_folder
        self.fmt = fmt
        self.store = Store(spark, root)
        self.allow_repeated_keys = allow_repeated_keys
        self.run_id, self.run_ts = self._run_identity()

    # Progress -----------------------------------------------------------
    def _progress_path(self) -> str:
        return f"{self.store.root}/_progress"

    def _progress(self) -> DataFrame | None:
        from ..sources.tables import exists
        if not exists(self.spark, f"{self._progress_path()}/_SUCCESS"):
            return None
        return self.spark.read.parquet(self._progress_path())

    def _run_identity(self):
        """Reuse the unfinished run's id and time on restart, else start a new run."""
        log = self._progress()
        if log is not None:
            last = (log.orderBy(F.desc("finished_at")).select("run_id", "run_ts", "step")
                    .limit(1).collect())
            if last and last[0].step != STEPS[-1]:
                return last[0].run_id, last[0].run_ts
        return uuid.uuid4().hex, dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)

    def _done_steps(self) -> set[str]:
        log = self._progress()
        if log is None:
            return set()
        return {r.step for r in log.where(F.col("run_id") == self.run_id)
                .select("step").distinct().collect()}

    def _mark(self, step: str) -> None:
        row = [(self.run_id, self.run_ts, step,
                dt.datetime.now(dt.timezone.utc).replace(tzinfo=None))]
        df = self.spark.createDataFrame(
            row, "run_id string, run_ts timestamp_ntz, step string, finished_at timestamp_ntz")
        df.write.mode("append").parquet(self._progress_path())

    # Steps --------------------------------------------------------------
    def raw_feeds(self) -> dict[str, DataFrame]:
        return {s.table: self.store.read(RAW, s.table) for s in ALL_FEEDS}

    def load_raw(self) -> None:
        self.store.create_layers()
        feeds = load_feeds(self.spark, self.folder, ALL_FEEDS, self.fmt)
        together({t: (lambda t=t: self.store.replace(feeds[t], RAW, t)) for t in feeds},
                 self.workers)

    def _append_new(self, merged: DataFrame, table: str) -> DataFrame:
        """Append a dimension's new rows; stored rows are never written again.

        A write that fails leaves the stored rows as they were.
        """
        fresh = _checkpointed(merged.where("is_new").drop("is_new"))
        if fresh.isEmpty():
            return self.store.read(STAGING, table)
        return self.store.append(fresh, STAGING, table)

    def load_dimensions(self) -> None:
        cases = self.store.read(RAW, CASES.table)

        def areas():
            if self.store.complete(STAGING, "dim_area"):
                stored = self.store.read(STAGING, "dim_area")
                return self._append_new(dimensions.merge_areas(stored, cases), "dim_area")
            return self.store.replace(dimensions.dim_area(cases), STAGING, "dim_area")

        def periods():
            fresh = dimensions.dim_period(cases)
            if self.store.complete(STAGING, "dim_period"):
                stored = self.store.read(STAGING, "dim_period")
                merged = insert_if_absent(stored, fresh.drop("period_id"), ["year"],
                                          "period_id")
                return self._append_new(merged, "dim_period")
            return self.store.replace(fresh, STAGING, "dim_period")

        def demographics():
            return self.store.replace(dimensions.dim_demographic(self.spark), STAGING,
                                      "dim_demographic")

        together({"dim_area": areas, "dim_period": periods,
                  "dim_demographic": demographics}, self.workers)

    def dims(self) -> dict[str, DataFrame]:
        return {d: self.store.read(STAGING, d) for d in DIMENSIONS}

    def load_fact(self, whole: bool = False) -> None:
        """Replace the fact's years that the feeds hold, or with ``whole`` all of it."""
        feeds = self.raw_feeds()
        if not self.allow_repeated_keys:
            violations = quality.constraint_violations(feeds, self.store.read(STAGING, "dim_area"))
            quality.enforce_unique_keys(violations)
        d = self.dims()
        # Tasks of a fixed size: each sorts its rows by area for the join and by year for the files.
        partitions = partitions_by_rows(feeds.values(), 1_000_000)
        counts = facts.area_year_counts(feeds, partitions=partitions)
        areas = d["dim_area"].repartition(partitions, "area_code")
        fact = facts.with_row_ids(facts.expand_fact(counts, areas, d["dim_period"]))
        fact = apply_defaults(fact.select("fact_id", *facts.FACT_COLUMNS),
                              {c: 0 for c in facts.COUNTS}, self.run_ts)
        write = self.store.replace if whole else self.store.replace_partitions
        write(fact, STAGING, "fact_cases", ["year"])

    def fact(self) -> DataFrame:
        return self.store.read(STAGING, "fact_cases")

    def refresh_marts(self) -> dict[str, DataFrame]:
        """Replace the five marts; the area mart first, since two others read it."""
        fact = self.fact()
        areas = self.store.read(STAGING, "dim_area")
        out = {"area_summary": self.store.replace(marts.area_summary(fact, areas),
                                                  ANALYTICS, "area_summary")}
        area_mart = out["area_summary"]
        rest = {
            "sex_summary": marts.sex_summary(fact),
            "kpi_dashboard": marts.kpi_achievement(marts.kpi_scorecard(fact, area_mart)),
            "high_burden_areas": marts.high_burden(area_mart),
            "age_summary": marts.age_summary(fact),
        }
        out.update(together({m: (lambda m=m: self.store.replace(rest[m], ANALYTICS, m))
                             for m in rest}, self.workers))
        return out

    def check_results(self) -> dict:
        """Builders of every check's result over the stored tables."""
        feeds = self.raw_feeds()
        fact = self.fact()
        areas = self.store.read(STAGING, "dim_area")
        area_mart = self.store.read(ANALYTICS, "area_summary")
        return {
            "check_completeness": lambda: quality.check_completeness(feeds),
            "check_consistency": lambda: quality.check_consistency(fact, areas),
            "check_outliers": lambda: quality.check_outliers(area_mart),
            "check_dimension_key": lambda: quality.check_dimension_key(areas),
            "check_rate_bounds": lambda: quality.check_rate_bounds(area_mart),
            "check_layer_counts": lambda: quality.check_layer_counts(feeds[CASES.table], areas,
                                                                     area_mart),
            "constraint_violations": lambda: quality.constraint_violations(feeds, areas),
        }

    def run_quality(self) -> DataFrame:
        """Write every check's full result, then this run's summary lines."""
        builders = self.check_results()
        stored = together({n: (lambda n=n: self.store.replace(builders[n](), ANALYTICS,
                                                              f"quality/{n}"))
                           for n in builders}, self.workers)
        summary = quality_summary(stored).withColumns({
            "run_id": F.lit(self.run_id),
            "run_ts": F.lit(self.run_ts).cast("timestamp_ntz")})
        self.store.replace_partitions(summary, ANALYTICS, "quality_report", ["run_id"])
        return (self.store.read(ANALYTICS, "quality_report")
                .where(F.col("run_id") == self.run_id).select("check", "findings", "passed"))

    # Running the steps --------------------------------------------------
    def run(self, stop_after: str | None = None, resume: bool = True) -> DataFrame:
        done = self._done_steps() if resume else set()
        actions = {"raw": self.load_raw, "dimensions": self.load_dimensions,
                   "fact": self.load_fact, "marts": self.refresh_marts,
                   "quality": self.run_quality}
        for step in STEPS:
            if step not in done:
                actions[step]()
                self._mark(step)
            if step == stop_after:
                raise Stopped(step)
        return self.table_rows()

    def table_rows(self) -> DataFrame:
        """Row count of every table written after the raw layer, in one job."""
        parts = []
        for table, layer in TABLE_LAYERS.items():
            df = self.store.read(layer, table)
            if table == "quality_report":
                df = df.where(F.col("run_id") == self.run_id)
            parts.append(df.agg(F.count(F.lit(1)).alias("rows"))
                         .select(F.lit(table).alias("table_name"), "rows"))
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out


def quality_summary(results: dict[str, DataFrame]) -> DataFrame:
    """One line per check: the number of findings and whether it passed."""
    n = F.count(F.lit(1))
    s = lambda *cols: F.coalesce(sum((F.sum(c) for c in cols[1:]), F.sum(cols[0])), F.lit(0))
    findings = {
        "check_completeness": results["check_completeness"].agg(s("null_cases", "null_regions")),
        "check_consistency": results["check_consistency"].agg(n),
        "check_outliers": results["check_outliers"].agg(n),
        "check_dimension_key": results["check_dimension_key"].agg(
            F.max(F.when(F.col("integrity_status") == "UNIQUE CONSTRAINT OK", 0).otherwise(1))),
        "check_rate_bounds": results["check_rate_bounds"].agg(
            s("invalid_recovery_rate", "invalid_mortality_rate", "negative_recovery_rate",
              "negative_mortality_rate")),
        "check_layer_counts": results["check_layer_counts"].agg(
            F.max(F.when(F.col("pipeline_status") == "DATA LOSS DETECTED", 1).otherwise(0))),
        "constraint_violations": results["constraint_violations"].agg(s("violations")),
    }
    parts = [df.select(F.lit(name).alias("check"),
                       F.coalesce(F.col(df.columns[0]), F.lit(0)).cast("long").alias("findings"))
             for name, df in findings.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("passed", F.col("findings") == 0)


def build_warehouse(spark: SparkSession, feeds_folder: str, root: str,
                    allow_repeated_keys: bool = False, stop_after: str | None = None,
                    resume: bool = True) -> DataFrame:
    """Run the whole load into ``root`` and return each written table's rows.

    The load fails when a joined feed repeats a business key, unless
    ``allow_repeated_keys`` is set; then the row with the largest id is used.
    """
    return WarehouseLoad(spark, feeds_folder, root,
                         allow_repeated_keys=allow_repeated_keys).run(stop_after, resume)
