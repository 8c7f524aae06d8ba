"""Running case totals per area and year over the case feed as a stream.

The streaming aggregation is keyed by (area_code, year) and keeps, per sex,
the count of the row with the largest id (``max_by(cases, id)``): a re-sent
copy changes nothing and a correction with a larger id replaces the earlier
row, whatever order rows arrive in. Updated totals are emitted in update
mode; each micro-batch's updates are written to a changelog partition named
by the batch id, so a batch replayed after a restart overwrites itself. The
current totals are the latest changelog line per key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.feeds import CASES, FEMALE, MALE, SEXES
from .ingest import ROCKSDB, feed_stream, state_partitions


def _latest(sex: str) -> Column:
    hit = F.col("sex") == sex
    return F.max_by(F.when(hit, F.col("cases")), F.when(hit, F.col("id")))


def area_totals(rows: DataFrame) -> DataFrame:
    """Totals of current qualifying rows per area-year (batch or stream)."""
    g = (rows.where(F.col("area_code").isNotNull() & F.col("year").isNotNull()
                    & F.col("sex").isin(*SEXES))
         .groupBy("area_code", "year")
         .agg(_latest(MALE).alias("_m"), _latest(FEMALE).alias("_f")))
    m = F.when(F.col("_m") > 0, F.col("_m"))
    f = F.when(F.col("_f") > 0, F.col("_f"))
    return g.select("area_code", "year",
                    (F.coalesce(m, F.lit(0)) + F.coalesce(f, F.lit(0))).cast("long").alias("cases"),
                    (m.isNotNull().cast("long") + f.isNotNull().cast("long")).alias("sexes"))


def run_area_totals(spark: SparkSession, landing: str, changelog: str, checkpoint: str,
                    max_files_per_trigger: int | None = None,
                    state_store: str | None = ROCKSDB, partitions: int | None = None) -> None:
    """Process whatever has arrived in ``landing``, then stop (``availableNow``)."""
    if state_store:
        spark.conf.set("spark.sql.streaming.stateStore.providerClass", state_store)
    totals = area_totals(feed_stream(spark, landing, CASES, max_files_per_trigger))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        (batch.withColumn("batch_id", F.lit(batch_id).cast("long"))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("batch_id").parquet(changelog))

    with state_partitions(spark, partitions):
        q = (totals.writeStream.outputMode("update").foreachBatch(write_batch)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
        q.awaitTermination()


def current_totals(spark: SparkSession, changelog: str) -> DataFrame:
    """The latest emitted totals per area-year, keeping areas with a current row."""
    log = spark.read.parquet(changelog)
    latest = (log.groupBy("area_code", "year")
              .agg(F.max_by(F.struct("cases", "sexes"), "batch_id").alias("_t")))
    return (latest.select("area_code", "year", F.col("_t.cases").alias("cases"),
                          F.col("_t.sexes").alias("sexes"))
            .where(F.col("sexes") > 0))
