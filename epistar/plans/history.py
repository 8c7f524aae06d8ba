"""Every version of the fact over successive deliveries, in one stored history.

The history holds changes only: the fact rows that a delivery added or revised, and the
keys it no longer yields. Each load writes a folder of its own and leaves the earlier ones
as they are, so figures known at any past delivery can be read back. Only completed
folders are read, of each delivery the newest: a load that fails leaves the history as it
was, and loading the latest delivery again takes the place of its first load.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators.facts import BY_AREA, BY_SEX, COUNTS, FACT_KEY, area_year_counts, expand_fact
from ..operators.keys import partitions_by_rows
from ..sources.tables import FILES, complete_folders
from .model import Warehouse


class FactHistory:
    """The stored history under ``root``; deliveries are numbered in the order they arrive."""

    SCHEMA = ("area_code string, year int, sex string, age_group string, "
              + ", ".join(f"{c} long" for c in COUNTS) + ", gone boolean, delivery int")

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, f"{root.rstrip('/')}/fact_changes"

    def loads(self) -> dict[int, str]:
        """The folder of each delivery's newest completed load."""
        found = {}
        for path in complete_folders(self.spark, f"{self.root}/delivery=*/load=*"):
            found[int(path.split("/delivery=")[1].split("/")[0])] = path  # loads are named in their order
        return found

    def changes(self, until: int | None = None) -> DataFrame:
        """(key, counts, gone, delivery) of the deliveries up to ``until``."""
        paths = [p for d, p in self.loads().items() if until is None or d <= until]
        if not paths:
            return self.spark.createDataFrame([], self.SCHEMA)
        return self.spark.read.schema(self.SCHEMA).option("basePath", self.root).parquet(*paths).drop("load")

    def load(self, delivery: int, fact: DataFrame, partitions: int | None = None) -> None:
        """Store what ``fact`` changes against the delivery before it."""
        later = [d for d in self.loads() if d > delivery]
        if later:
            raise ValueError(f"delivery {min(later)} is already loaded, so {delivery} can't follow it")
        at = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
        changed = self.changed_rows(delivery, fact, partitions)
        changed.write.options(**FILES).parquet(f"{self.root}/delivery={delivery}/load={at}")

    def changed_rows(self, delivery: int, fact: DataFrame, partitions: int | None = None) -> DataFrame:
        """Rows that ``fact`` adds or revises, and keys that are gone from it.

        A fact that is dealt by area over ``partitions`` stays where it is: the stored rows
        come to it, and both are compared in one grouping.
        """
        known = self.changes(delivery - 1).select(*FACT_KEY, *COUNTS, "gone", "delivery")
        if partitions:
            known = known.repartition(partitions, "area_code")
        fresh = fact.select(*FACT_KEY, *COUNTS, F.lit(False).alias("gone"), F.lit(delivery).alias("delivery"))
        new = F.col("delivery") == delivery
        at = F.when(~new, F.col("delivery"))
        rows = fresh.unionByName(known).groupBy(*FACT_KEY).agg(
            F.bool_or(new).alias("is_now"), (~F.max_by("gone", at)).alias("was"),
            *[F.max(F.when(new, F.col(c))).alias(c) for c in COUNTS], *[F.max_by(c, at).alias(f"was_{c}") for c in COUNTS])
        was = F.coalesce("was", F.lit(False))
        revised = reduce(Column.__or__, [~F.col(c).eqNullSafe(F.col(f"was_{c}")) for c in COUNTS])
        return rows.where((F.col("is_now") != was) | (F.col("is_now") & revised)).select(
            *FACT_KEY, *COUNTS, (~F.col("is_now")).alias("gone"))

    def as_of(self, delivery: int) -> DataFrame:
        """The fact as it was loaded with ``delivery`` (or the last one before it)."""
        newest = self.changes(delivery).groupBy(*FACT_KEY).agg(
            F.max_by(F.struct(*COUNTS, "gone"), "delivery").alias("row"))
        return newest.where("NOT row.gone").select(*FACT_KEY, *[f"row.{c}" for c in COUNTS])

    def versions(self) -> DataFrame:
        """Every version of each fact row, from the delivery that brought it to the first without it.

        A key has one row per change, so its window holds no more rows than there are deliveries.
        """
        order = Window.partitionBy(*FACT_KEY).orderBy("delivery")
        return (self.changes().repartition("area_code").withColumn("valid_to", F.lead("delivery").over(order)).where("NOT gone")
                .select(*FACT_KEY, *COUNTS, F.col("delivery").alias("valid_from"), "valid_to"))


def fact_history(spark: SparkSession, root: str, deliveries: Mapping[int, Mapping[str, DataFrame]]) -> DataFrame:
    """Load deliveries of feeds one after another into the history at ``root``; all versions."""
    history = FactHistory(spark, root)
    newest = deliveries[max(deliveries)]  # as a rule the largest
    partitions = partitions_by_rows([newest[s.table] for s in (*BY_SEX, *BY_AREA)], 1_000_000)
    for number in sorted(deliveries):
        delivery = Warehouse(deliveries[number], spark)
        counts = area_year_counts(delivery.feeds, partitions=partitions)
        areas = delivery.areas.repartition(partitions, "area_code")
        history.load(number, expand_fact(counts, areas, delivery.years), partitions)
    return history.versions()
