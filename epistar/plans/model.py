"""An unsaved warehouse over one delivery of feeds.

``Warehouse`` builds dimensions, facts and marts lazily as DataFrames, so a
report reads the raw feeds once in a single Spark plan and nothing is
written. Id-free variants of the dimensions are used wherever surrogate ids
are not part of the result, which spares the sort that numbering needs.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import dimensions, facts, marts
from ..sources.feeds import ALL_FEEDS, CASES, load_feeds


class Warehouse:
    """Dimensions, facts and marts of one delivery, built on demand."""

    def __init__(self, feeds, spark: SparkSession | None = None):
        self.feeds = feeds
        self.spark = spark or next(iter(feeds.values())).sparkSession
        self._built: dict[tuple, DataFrame] = {}

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str, fmt: str | None = None) -> "Warehouse":
        return cls(load_feeds(spark, folder, ALL_FEEDS, fmt), spark)

    @property
    def cases(self) -> DataFrame:
        return self.feeds[CASES.table]

    # Dimensions -----------------------------------------------------------
    @cached_property
    def areas(self) -> DataFrame:
        """Area attributes per code, without surrogate ids."""
        return dimensions.area_choices(self.cases)

    @cached_property
    def dim_area(self) -> DataFrame:
        return dimensions.dim_area(self.cases)

    @cached_property
    def years(self) -> DataFrame:
        """Reporting years of the period dimension, without ids."""
        return self.cases.select("year").where(F.col("year") >= 2010).distinct()

    @cached_property
    def dim_period(self) -> DataFrame:
        return dimensions.dim_period(self.cases)

    @cached_property
    def dim_demographic(self) -> DataFrame:
        return dimensions.dim_demographic(self.spark)

    # Facts ----------------------------------------------------------------
    def fact(self, grain: str = "repeat", ids: bool = False) -> DataFrame:
        """Adult and child fact rows; ``ids`` adds the dimension ids.

        Built once per grain, so marts that read the fact share one plan.
        """
        key = ("fact", grain, ids)
        if key not in self._built:
            area = self.dim_area if ids else self.areas
            period = self.dim_period if ids else self.years
            self._built[key] = facts.build_fact(self.feeds, area, period, grain)
        return self._built[key]

    def fact_adult(self, ids: bool = False) -> DataFrame:
        area = self.dim_area if ids else self.areas
        period = self.dim_period if ids else self.years
        return facts.fact_adult(self.feeds, area, period)

    def fact_child(self, ids: bool = False) -> DataFrame:
        area = self.dim_area if ids else self.areas
        period = self.dim_period if ids else self.years
        return facts.fact_child(self.feeds, area, period)

    # Marts ----------------------------------------------------------------
    def area_summary(self, grain: str = "repeat") -> DataFrame:
        key = ("area_summary", grain)
        if key not in self._built:
            self._built[key] = marts.area_summary(self.fact(grain))
        return self._built[key]

    def sex_summary(self) -> DataFrame:
        return marts.sex_summary(self.fact())

    def age_summary(self, grain: str = "repeat") -> DataFrame:
        return marts.age_summary(self.fact(grain))

    def kpi_scorecard(self) -> DataFrame:
        return marts.kpi_scorecard(self.fact(), self.area_summary())

    def kpi_dashboard(self) -> DataFrame:
        return marts.kpi_achievement(self.kpi_scorecard())

    def high_burden_areas(self) -> DataFrame:
        return marts.high_burden_areas(self.area_summary())
