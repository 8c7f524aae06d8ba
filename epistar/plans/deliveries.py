"""Later deliveries: load them over an earlier one and report what changed."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import marts
from ..operators.facts import COUNTS, FACT_KEY
from ..operators.keys import partitions_by_rows
from ..sources.feeds import ALL_FEEDS
from ..sources.tables import ANALYTICS, STAGING, Store, new_run_folder
from .warehouse import WarehouseLoad

AREA_FIGURES = {"cases": "prev_cases", "cured": "prev_cured", "deaths": "prev_deaths", "rank_by_cases": "prev_rank"}


def load_delivery(spark: SparkSession, folder: str, root: str) -> WarehouseLoad:
    """Load a whole delivery's dimensions and fact; the fact holds its rows only.

    Stored areas keep their ids, and with them the fact rows keep theirs.
    """
    load = WarehouseLoad(spark, folder, root, allow_repeated_keys=True)
    load.load_raw()
    load.load_dimensions()
    load.load_fact(whole=True)
    return load


def differs(columns: dict[str, str]) -> Column:
    return reduce(Column.__or__, [~F.col(new).eqNullSafe(F.col(old)) for new, old in columns.items()])


def load_next_delivery(spark: SparkSession, earlier: str, later: str) -> DataFrame:
    """Load two deliveries into one warehouse; the stored fact with each row's change.

    Rows are ``added``, ``revised`` (a count differs) or ``kept``; ``previous_cases``
    is the earlier delivery's count. Rows that the later one no longer yields are gone.
    """
    root = new_run_folder(spark, "warehouse")
    store = Store(spark, root)
    before = store.replace(load_delivery(spark, earlier, root).fact(), STAGING, "fact_cases_before")
    fact = load_delivery(spark, later, root).fact()
    old = {c: f"previous_{c}" for c in COUNTS}
    known = before.select(*FACT_KEY, *[F.col(c).alias(o) for c, o in old.items()], F.lit(True).alias("known"))
    change = F.when(F.col("known").isNull(), "added").when(differs(old), "revised").otherwise("kept")
    return fact.join(known, FACT_KEY, "left").select(
        "fact_id", "area_id", *FACT_KEY, *COUNTS, change.alias("change"), "previous_cases")


def refresh_area_mart(store: Store, fresh: DataFrame, at: dt.datetime) -> DataFrame:
    """Bring the stored area mart up to ``fresh``; the changes of each row.

    Unchanged rows keep their load time, added and revised ones get ``at``, and rows
    missing from ``fresh`` are deleted. The changes are a table of their own, written
    first: a refresh that stops while it writes the mart is finished from them by the
    next one.
    """
    key = ["area_code", "year"]
    if store.complete(ANALYTICS, "area_mart"):
        stored = store.read(ANALYTICS, "area_mart")
    elif store.complete(ANALYTICS, "area_changes"):
        stored = _current(store.read(ANALYTICS, "area_changes"))
        stored = store.replace(stored, ANALYTICS, "area_mart")
    else:
        stored = fresh.withColumn("loaded_at", F.lit(at)).limit(0)
    old = stored.select(*key, *[F.col(c).alias(o) for c, o in AREA_FIGURES.items()],
                        F.col("loaded_at").alias("stored_at"), F.lit(True).alias("was"))
    both = fresh.select(*key, *AREA_FIGURES, F.lit(True).alias("now")).join(old, key, "full")
    change = (F.when(F.col("now").isNull(), "removed").when(F.col("was").isNull(), "added")
              .when(differs(AREA_FIGURES), "revised").otherwise("kept"))
    loaded = F.when(F.col("change") == "kept", F.col("stored_at")).when(F.col("change") != "removed", F.lit(at))
    changes = both.withColumn("change", change).select(
        *key, *AREA_FIGURES, *AREA_FIGURES.values(), "change", loaded.alias("loaded_at"))
    changes = store.replace(changes, ANALYTICS, "area_changes")
    store.replace(_current(changes), ANALYTICS, "area_mart")
    return changes


def _current(changes: DataFrame) -> DataFrame:
    return changes.where(F.col("change") != "removed").select("area_code", "year", *AREA_FIGURES, "loaded_at")


def refresh_changed_areas(spark: SparkSession, earlier: str, later: str) -> DataFrame:
    """Load two deliveries and refresh the area mart after each; the second's changes."""
    root = new_run_folder(spark, "warehouse")
    for folder in (earlier, later):
        load = load_delivery(spark, folder, root)
        mart = marts.area_summary(load.fact(), load.dims()["dim_area"])
        changes = refresh_area_mart(load.store, mart, dt.datetime.now(dt.timezone.utc))
    return changes


def delivered_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Load a delivery into the raw layer; its rows by feed and id, with their copies."""
    load = WarehouseLoad(spark, folder, new_run_folder(spark, "raw"))
    load.load_raw()
    feeds = load.raw_feeds()
    place = ["province_code", "province_name", "area_code", "area_name"]
    rows = reduce(DataFrame.unionByName, [feeds[s.table].select(
        F.lit(s.table).alias("feed"), "id", *place,
        (F.col(s.category) if s.category else F.lit(None).cast("string")).alias("category"),
        F.col(s.count).alias("value"), "unit", "year") for s in ALL_FEEDS])
    # Rows differ as a rule, so combining them before they move would only fill the tasks' memory.
    dealt = rows.repartition(partitions_by_rows(feeds.values()), "province_code", "area_code")
    return dealt.groupBy(*rows.columns).agg(F.count(F.lit(1)).alias("copies"))
