"""Declared layouts of the nine surveillance feeds and how to read them.

Every feed has the same positional layout: ``id, province_code,
province_name, area_code, area_name, [category], <count>, unit, year``.
Exporters name the count column inconsistently, so files are always bound
by position to the declared schema, never by header name.
"""

from __future__ import annotations

import os
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (IntegerType, LongType, StringType, StructField,
                               StructType)

from .tables import exists


@dataclass(frozen=True)
class FeedSpec:
    """One raw feed: its table name, optional category column and count column."""

    table: str
    count: str
    category: str | None = None

    @property
    def key(self) -> list[str]:
        """Business key: area and year, plus the category where there is one."""
        return ["area_code", "year"] + ([self.category] if self.category else [])

    @property
    def columns(self) -> list[str]:
        cat = [self.category] if self.category else []
        return (["id", "province_code", "province_name", "area_code", "area_name"]
                + cat + [self.count, "unit", "year"])

    @property
    def schema(self) -> StructType:
        types = {"id": LongType(), self.count: LongType(), "year": IntegerType()}
        return StructType([StructField(c, types.get(c, StringType()), True)
                           for c in self.columns])


# The nine feeds: table name, count column, category column.
CASES = FeedSpec("tb_cases", "cases", "sex")
TREATED = FeedSpec("tb_treated", "treated", "sex")
CURED = FeedSpec("tb_cured", "cured", "sex")
SUCCEEDED = FeedSpec("tb_succeeded", "succeeded", "sex")
SUSPECTS = FeedSpec("tb_suspects", "suspects")
DEATHS = FeedSpec("tb_deaths", "deaths")
CHILDREN = FeedSpec("tb_children", "children")
CASE_TOTALS = FeedSpec("tb_case_totals", "cases")
DISEASES = FeedSpec("disease_cases", "cases", "disease")

ALL_FEEDS: tuple[FeedSpec, ...] = (CASES, TREATED, CURED, SUCCEEDED, SUSPECTS,
                                   DEATHS, CHILDREN, CASE_TOTALS, DISEASES)

# Quotes inside texts are doubled. The null marker is a character that no text holds:
# with an empty one Spark would read empty texts as null too.
CSV_OPTIONS = {"header": True, "mode": "FAILFAST", "enforceSchema": True, "columnPruning": False,
               "multiLine": True, "lineSep": "\n", "escape": '"', "nullValue": "\0", "emptyValue": ""}

# Sex labels that the fact load accepts, exactly as exported.
MALE = "LAKI-LAKI"
FEMALE = "PEREMPUAN"
SEXES = (MALE, FEMALE)
# Age groups of the demographic dimension: adults and children.
ADULT = "DEWASA"
CHILD = "ANAK"


def bind_by_position(df: DataFrame, spec: FeedSpec) -> DataFrame:
    """Rename and cast columns positionally to the feed's declared layout.

    Fails when the column count differs; casts run under ANSI rules, so a
    value that does not fit its declared type fails the job.
    """
    declared = [(f.name, f.dataType) for f in spec.schema.fields]
    if [(f.name, f.dataType) for f in df.schema.fields] == declared:
        return df  # stored exactly in the declared layout: nothing to rename or cast
    if len(df.columns) != len(spec.columns):
        raise ValueError(
            f"{spec.table}: expected {len(spec.columns)} columns "
            f"{spec.columns}, found {len(df.columns)} {df.columns}")
    return df.select([F.col(f"`{src}`").cast(field.dataType).alias(field.name)
                      for src, field in zip(df.columns, spec.schema.fields)])


def read_feed(spark: SparkSession, path: str, spec: FeedSpec,
              fmt: str = "parquet") -> DataFrame:
    """Read one feed file or folder with its fixed layout.

    CSV is read with the declared schema and ``FAILFAST``, so a malformed row
    fails the job instead of being dropped or nulled. An empty field is null, a
    quoted empty one is an empty text. Quoted texts may hold line breaks, so Spark
    reads a CSV file in one task: deliver large feeds as folders of files.
    Parquet is read as stored and bound by position.
    """
    if fmt == "csv":
        return (spark.read.schema(spec.schema).options(**CSV_OPTIONS).csv(path))
    if fmt == "parquet":
        stored = spark.read.schema(stored_schema(spark, path)).parquet(path)
        return bind_by_position(stored, spec)
    raise ValueError(f"unsupported feed format {fmt!r}")


def stored_schema(spark: SparkSession, path: str) -> StructType:
    """The schema of a Parquet file or of all files of a folder together.

    Files of one folder that name their columns differently give more columns
    than a feed has, which :func:`bind_by_position` rejects.
    """
    return spark.read.option("mergeSchema", True).parquet(path).schema


def feed_path(folder: str, spec: FeedSpec, fmt: str = "parquet") -> str:
    return os.path.join(folder, f"{spec.table}.{fmt}")


class Feeds(Mapping):
    """Feeds of one delivery folder by table name, each read on first use."""

    def __init__(self, spark: SparkSession, folder: str, specs=ALL_FEEDS,
                 fmt: str | None = None):
        self.spark, self.folder, self.fmt = spark, folder, fmt
        self.specs = {s.table: s for s in specs}
        self._read: dict[str, DataFrame] = {}

    def __getitem__(self, table: str) -> DataFrame:
        if table not in self._read:
            spec = self.specs[table]
            fmt = self.fmt or self._format(spec)
            self._read[table] = read_feed(self.spark, feed_path(self.folder, spec, fmt), spec, fmt)
        return self._read[table]

    def _format(self, spec: FeedSpec) -> str:
        """CSV where the delivery holds the feed only as CSV, else Parquet."""
        found = {f: exists(self.spark, feed_path(self.folder, spec, f)) for f in ("parquet", "csv")}
        return "csv" if found["csv"] and not found["parquet"] else "parquet"

    def __iter__(self):
        return iter(self.specs)

    def __len__(self) -> int:
        return len(self.specs)


def load_feeds(spark: SparkSession, folder: str,
               specs=ALL_FEEDS, fmt: str | None = None) -> Feeds:
    """All feeds of a delivery folder by table name (read lazily)."""
    return Feeds(spark, folder, specs, fmt)
