"""Continuous ingest of feed files into the raw layer, exactly once.

Each feed's landing folder is read as a file stream with the feed's fixed
layout. Re-sent copies are dropped by ``dropDuplicates(["id"])``, whose state
(one entry per id, spread over the shuffle partitions) lives in the query's
checkpoint together with the source offsets; the Parquet file sink commits
each micro-batch in its own log. A stop at any point therefore neither loses
nor repeats rows: the restarted query resumes after the last committed batch.
"""

from __future__ import annotations

from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..plans.warehouse import together
from ..sources.feeds import ALL_FEEDS, CSV_OPTIONS, FeedSpec, bind_by_position, stored_schema

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


@contextmanager
def state_partitions(spark: SparkSession, n: int | None):
    """Start streaming queries with ``n`` state partitions.

    A stateful query fixes its number of state partitions (the shuffle
    partitions) in its checkpoint when it first starts; later restarts keep
    it. The session setting is restored afterwards.
    """
    if not n:
        yield
        return
    key = "spark.sql.shuffle.partitions"
    before = spark.conf.get(key)
    spark.conf.set(key, str(n))
    try:
        yield
    finally:
        spark.conf.set(key, before)


def feed_stream(spark: SparkSession, landing: str, spec: FeedSpec,
                max_files_per_trigger: int | None = None, fmt: str = "parquet") -> DataFrame:
    """The feed's landing folder as a stream of rows, bound by position to its layout.

    Files whose columns are named differently from each other are rejected.
    """
    if fmt == "csv":
        reader = spark.readStream.schema(spec.schema).options(**CSV_OPTIONS)
    else:
        reader = spark.readStream.schema(stored_schema(spark, landing))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.csv(landing) if fmt == "csv" else bind_by_position(reader.parquet(landing), spec)


def ingest_feed(spark: SparkSession, landing: str, raw_table: str, checkpoint: str,
                spec: FeedSpec, max_files_per_trigger: int | None = None,
                fmt: str = "parquet") -> None:
    """Ingest whatever has arrived for one feed, then stop (``availableNow``)."""
    rows = feed_stream(spark, landing, spec, max_files_per_trigger, fmt).dropDuplicates(["id"])
    q = (rows.writeStream.format("parquet").option("checkpointLocation", checkpoint)
         .outputMode("append").trigger(availableNow=True).start(raw_table))
    q.awaitTermination()


def ingest_feeds(spark: SparkSession, landing_root: str, raw_root: str, checkpoint_root: str,
                 specs=ALL_FEEDS, max_files_per_trigger: int | None = None,
                 state_store: str | None = ROCKSDB, partitions: int | None = None,
                 fmt: str = "parquet", concurrent_feeds: int = 4) -> None:
    """Run one ingest pass for every feed: ``<landing_root>/<table>`` into
    ``<raw_root>/<table>``, with progress in ``<checkpoint_root>/<table>``.

    The RocksDB state store keeps the id state on local disk with
    incremental checkpoints, so it is not bounded by executor memory. Feeds are
    independent of each other, so ``concurrent_feeds`` of them are ingested at a time.
    """
    if state_store:
        spark.conf.set("spark.sql.streaming.stateStore.providerClass", state_store)
    with state_partitions(spark, partitions):
        together({s.table: (lambda s=s: ingest_feed(
            spark, f"{landing_root}/{s.table}", f"{raw_root}/{s.table}", f"{checkpoint_root}/{s.table}", s,
            max_files_per_trigger, fmt)) for s in specs}, concurrent_feeds)


def ingest_summary(spark: SparkSession, raw_root: str, specs=ALL_FEEDS) -> DataFrame:
    """Per feed: ingested rows (distinct ids) and the sum of non-null counts."""
    parts = []
    for spec in specs:
        raw = spark.read.schema(spec.schema).parquet(f"{raw_root}/{spec.table}")
        parts.append(raw.agg(F.count_distinct("id").alias("rows"),
                             F.coalesce(F.sum(spec.count), F.lit(0)).cast("long")
                             .alias("count_total"))
                     .select(F.lit(spec.table).alias("table_name"), "rows", "count_total"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
