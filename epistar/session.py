"""A Spark session configured for the warehouse jobs."""

from __future__ import annotations

from pyspark.sql import SparkSession


def spark_session(master: str | None = None, partitions: int = 8,
                  app: str = "epistar", driver_memory: str | None = None) -> SparkSession:
    """Session with adaptive execution, ANSI arithmetic and UTC timestamps.

    ``partitions`` sets the initial shuffle width; adaptive execution
    coalesces small partitions, splits skewed join partitions and turns
    joins with small sides into broadcasts at run time. ``driver_memory``
    matters in local mode, where the executors run inside the driver JVM.
    """
    b = SparkSession.builder.appName(app)
    if master:
        b = b.master(master)
    if driver_memory:
        b = b.config("spark.driver.memory", driver_memory)
    return (b.config("spark.sql.shuffle.partitions", str(partitions))
            .config("spark.sql.adaptive.enabled", "true")
            .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
            .config("spark.sql.adaptive.skewJoin.enabled", "true")
            .config("spark.sql.ansi.enabled", "true")
            .config("spark.sql.session.timeZone", "UTC")
            .config("spark.ui.enabled", "false")
            .config("spark.ui.showConsoleProgress", "false")
            .getOrCreate())


def partitions_for(spark: SparkSession, folder: str, target_mb: int = 128,
                   minimum: int = 8) -> int:
    """Shuffle partitions for a delivery: about one per ``target_mb`` of input.

    Reads only the folder's size from the file system. Adaptive execution
    then coalesces the smaller shuffles that follow the first aggregation.
    """
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    size = fs.getContentSummary(path).getLength()
    return max(minimum, -(-size // (target_mb * 1024 * 1024)))
