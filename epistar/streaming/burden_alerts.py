"""Alerts from the running case feed when an area's yearly cases reach high burden.

State per area and year: the current count of each sex, the last id seen and the alert
that stands. A later row replaces one of its area, year and sex, so a
correction can withdraw an alert. Rows must arrive in order of id over the micro-batches, which
tells copies of earlier rows apart; inside a batch they are put in order.

A batch follows all its area-years at once in windows over their rows. It writes its alerts and the states it
changed together, in a folder named by its number: a batch repeated after a restart takes the place of its first
run, so an alert is neither lost nor repeated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..sources.feeds import CASES, FEMALE, MALE, SEXES
from ..sources.tables import complete_folders
from .ingest import feed_stream, state_partitions

#: An area-year has high burden above so many cases.
HIGH_BURDEN = 3000
#: Every so many batches one writes all states, so that the next ones need not read further back.
WHOLE_STATE = 10
KEY = ["area_code", "year"]
STATE = "area_code string, year int, last long, male long, female long, raised_by long"
LOG = STATE + ", events array<struct<raised_by: long, cases_when_raised: long, withdrawn_by: long>>"


def _states(spark: SparkSession, log: str, batch: int) -> DataFrame:
    """The state of every area-year before ``batch``."""
    number = lambda path: int(path.rsplit("=", 1)[1])
    since = (batch - 1) // WHOLE_STATE * WHOLE_STATE
    paths = [p for p in complete_folders(spark, f"{log}/batch=*") if since <= number(p) < batch]
    if not paths:
        return spark.createDataFrame([], STATE)
    return (spark.read.schema(STATE).parquet(*paths).groupBy(*KEY)
            .agg(F.max_by(F.struct("last", "male", "female", "raised_by"), "last").alias("s")).select(*KEY, "s.*"))


def follow(states: DataFrame, rows: DataFrame, whole: bool = False) -> DataFrame:
    """States after new rows, with the alerts that these raise or withdraw; with ``whole`` also unchanged states."""
    count = lambda sex: F.when(F.col("r.sex") == sex, F.col("r.cases"))
    fresh = rows.groupBy(*KEY, "id").agg(F.min(F.struct("sex", "cases")).alias("r")).select(
        *KEY, "id", count(MALE).alias("male"), count(FEMALE).alias("female"), F.lit(None).cast("long").alias("stood"), F.lit(True).alias("new"))
    known = states.select(*KEY, F.col("last").alias("id"), "male", "female", F.col("raised_by").alias("stood"), F.lit(False).alias("new"))
    by_id = Window.partitionBy(*KEY).orderBy("id", "new")
    now = lambda c: F.last(c, ignorenulls=True).over(by_id)
    seen = F.max(F.when(~F.col("new"), F.col("id"))).over(Window.partitionBy(*KEY))
    steps = (fresh.unionByName(known).withColumn("seen", seen)
             .where(~F.col("new") | F.col("seen").isNull() | (F.col("id") > F.col("seen")))  # the others are copies
             .withColumns({"male": F.coalesce(now("male"), F.lit(0)), "female": F.coalesce(now("female"), F.lit(0))})
             .withColumn("cases", F.col("male") + F.col("female")).withColumn("high", F.col("cases") > HIGH_BURDEN)
             .withColumn("was", F.lag("high", 1, False).over(by_id))
             .withColumn("raised_by", now(F.when(~F.col("new"), F.col("stood")).when(F.col("high") & ~F.col("was"), F.col("id")))))
    event = F.when(F.col("new") & (F.col("high") != F.col("was")), F.struct(
        "raised_by", F.when(F.col("high"), F.col("cases")).alias("cases_when_raised"),
        F.when(~F.col("high"), F.col("id")).alias("withdrawn_by")))
    state = F.struct(F.col("id").alias("last"), "male", "female", F.when(F.col("high"), F.col("raised_by")).alias("raised_by"))
    return (steps.groupBy(*KEY).agg(F.max_by(state, "id").alias("s"), F.collect_list(event).alias("events"), F.bool_or("new").alias("changed"))
            .where(F.col("changed") | F.lit(whole)).select(*KEY, "s.*", "events"))


def run_burden_alerts(spark: SparkSession, landing: str, events: str, checkpoint: str,
                      max_files_per_trigger: int | None = None, partitions: int | None = None) -> None:
    """Process whatever case rows have arrived in ``landing``, then stop (``availableNow``)."""
    rows = (feed_stream(spark, landing, CASES, max_files_per_trigger)
            .where(F.col("area_code").isNotNull() & F.col("year").isNotNull() & F.col("sex").isin(*SEXES))
            # A missing or negative count takes the place of an earlier one too, as 0.
            .select("area_code", "year", "id", "sex", F.greatest(F.coalesce("cases", F.lit(0)), F.lit(0)).alias("cases")))

    def write_batch(batch: DataFrame, number: int) -> None:
        states = _states(batch.sparkSession, events, number)
        (follow(states, batch, number % WHOLE_STATE == 0)
         .write.mode("overwrite").parquet(f"{events}/batch={number}"))

    with state_partitions(spark, partitions):
        (rows.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start().awaitTermination())


def alerts(spark: SparkSession, events: str) -> DataFrame:
    """Every alert ever raised; ``withdrawn_by`` is null while it stands."""
    return (spark.read.schema(LOG).parquet(events).select(*KEY, F.inline("events")).groupBy(*KEY, "raised_by")
            .agg(F.max("cases_when_raised").alias("cases_when_raised"), F.max("withdrawn_by").alias("withdrawn_by")))
