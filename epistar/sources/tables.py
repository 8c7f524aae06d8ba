"""The layered Parquet store: ``raw``, ``staging`` and ``analytics`` folders.

Tables are folders of Parquet files written with Spark's commit protocol, so
a table is complete exactly when its ``_SUCCESS`` marker exists; a step that
stops mid-write leaves no marker and is redone. Whole tables are replaced
with ``overwrite``; the fact replaces only the years it loads (dynamic
partition overwrite).
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

RAW, STAGING, ANALYTICS = "raw", "staging", "analytics"
LAYERS = (RAW, STAGING, ANALYTICS)
# Feeds repeat names and codes, which this codec stores in less space than Spark's default.
FILES = {"compression": "zstd"}


def shared_folder(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and job outputs.

    Read from ``spark.checkpoint.dir``. When it is unset a local session gets
    a private folder (as in tests); a cluster session must name one, since a
    machine-local folder is not visible to other executors.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if not base:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        base = tempfile.mkdtemp(prefix="epistar-")
        spark.sparkContext.setCheckpointDir(base)
    elif spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(base)
    return base.rstrip("/")


def reliable_checkpoint(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared folder and cut its lineage.

    A reliable checkpoint survives the loss of the executors that computed it,
    unlike a local checkpoint or a cache.
    """
    shared_folder(df.sparkSession)
    return df.checkpoint(eager=True)


def new_run_folder(spark: SparkSession, name: str = "run") -> str:
    """A folder no earlier run has used, under the shared folder."""
    return f"{shared_folder(spark)}/epistar/{name}-{uuid.uuid4().hex}"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def make_dirs(spark: SparkSession, path: str) -> None:
    fs, p = _fs(spark, path)
    fs.mkdirs(p)


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def complete_folders(spark: SparkSession, pattern: str) -> list[str]:
    """The folders matching ``pattern`` that a write has completed, by name."""
    fs, p = _fs(spark, f"{pattern}/_SUCCESS")
    return sorted(str(found.getPath().getParent()) for found in fs.globStatus(p) or [])


class Store:
    """Tables of one warehouse under ``root``: ``root/<layer>/<table>``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def create_layers(self) -> None:
        for layer in LAYERS:
            make_dirs(self.spark, f"{self.root}/{layer}")

    def path(self, layer: str, table: str) -> str:
        return f"{self.root}/{layer}/{table}"

    def complete(self, layer: str, table: str) -> bool:
        return exists(self.spark, f"{self.path(layer, table)}/_SUCCESS")

    def read(self, layer: str, table: str) -> DataFrame:
        return self.spark.read.parquet(self.path(layer, table))

    def replace(self, df: DataFrame, layer: str, table: str,
                partition_by: list[str] | None = None) -> DataFrame:
        """Replace the whole table and return it as read back."""
        w = df.write.mode("overwrite").options(**FILES)
        if partition_by:
            w = w.partitionBy(*partition_by)
        w.parquet(self.path(layer, table))
        return self.read(layer, table)

    def replace_partitions(self, df: DataFrame, layer: str, table: str,
                           partition_by: list[str]) -> DataFrame:
        """Replace only the partitions present in ``df`` (a rerun never appends twice)."""
        (df.write.mode("overwrite").options(**FILES).option("partitionOverwriteMode", "dynamic")
         .partitionBy(*partition_by).parquet(self.path(layer, table)))
        return self.read(layer, table)

    def append(self, df: DataFrame, layer: str, table: str,
               partition_by: list[str] | None = None) -> DataFrame:
        w = df.write.mode("append").options(**FILES)
        if partition_by:
            w = w.partitionBy(*partition_by)
        w.parquet(self.path(layer, table))
        return self.read(layer, table)


def literal_table(spark: SparkSession, rows, schema) -> DataFrame:
    """An inline ``VALUES`` relation with a declared schema."""
    return spark.createDataFrame(list(rows), schema)


def apply_defaults(df: DataFrame, columns: dict, run_ts=None,
                   stamp: str = "loaded_at") -> DataFrame:
    """Fill omitted columns with their defaults and stamp one load time per run.

    ``columns`` maps each declared column to its default; columns missing
    from ``df`` are added with it (present columns, NULLs included, are kept,
    as a column default applies to omitted columns only).
    """
    out = df.withColumns({c: F.lit(v) for c, v in columns.items() if c not in df.columns})
    if run_ts is not None:
        out = out.withColumn(stamp, F.lit(run_ts).cast("timestamp_ntz"))
    return out


def append_rows(store: "Store", df: DataFrame, layer: str, table: str,
                columns: list[str] | None = None) -> DataFrame:
    """``INSERT ... SELECT``: append by a column list (or by position)."""
    existing = store.read(layer, table).columns if store.complete(layer, table) else None
    if columns is not None:
        df = df.select(*columns)
    elif existing is not None:
        df = df.toDF(*existing)
    return store.append(df, layer, table)
