"""Star-schema dimensions: areas, reporting years and demographic groups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from ..sources.feeds import ADULT, CHILD, FEMALE, MALE
from ..sources.tables import literal_table
from .keys import assign_keys, insert_if_absent

AREA_COLUMNS = ["area_id", "province_code", "province_name", "area_code", "area_name"]

# The demographic dimension: id, sex, age group (adults first, male first).
DEMOGRAPHICS = ((1, MALE, ADULT), (2, FEMALE, ADULT), (3, MALE, CHILD), (4, FEMALE, CHILD))


def area_choices(cases: DataFrame) -> DataFrame:
    """One row per area code of the case feed, without ids.

    Rows need a code and a name. Where a code has several spellings the row
    with the smallest area name, then province code, then province name wins
    (code-point order, nulls last); values are kept exactly as exported.
    """
    pick = F.min(F.struct(
        F.col("area_name"),
        F.col("province_code").isNull(), F.col("province_code"),
        F.col("province_name").isNull(), F.col("province_name"))).alias("_m")
    # Distinct spellings first: a hash aggregate over every row (string keys,
    # no buffers), leaving the ordered pick to a table of a few rows per code.
    spellings = (cases.where(F.col("area_code").isNotNull() & F.col("area_name").isNotNull())
                 .select("area_code", "area_name", "province_code", "province_name")
                 .distinct())
    return (spellings.groupBy("area_code").agg(pick)
            .select(F.col("_m.province_code").alias("province_code"),
                    F.col("_m.province_name").alias("province_name"),
                    "area_code",
                    F.col("_m.area_name").alias("area_name")))


def dim_area(cases: DataFrame) -> DataFrame:
    """The area dimension with ids 1..n in area-code order."""
    return assign_keys(area_choices(cases), ["area_code"], "area_id").select(*AREA_COLUMNS)


def merge_areas(stored: DataFrame, delivery_cases: DataFrame) -> DataFrame:
    """Upsert areas of a newer delivery: stored rows win, new codes are added once.

    New ids continue after the largest stored id, in area-code order.
    """
    incoming = area_choices(delivery_cases)
    return insert_if_absent(stored.select(*AREA_COLUMNS), incoming, ["area_code"],
                            "area_id").select(*AREA_COLUMNS, "is_new")


def period_quarter(year) -> F.Column:
    """Quarter derived from the year number: ``year % 4`` with 0 read as 4."""
    q = F.pmod(year, F.lit(4))
    return F.when(q == 0, F.lit(4)).otherwise(q).cast("int")


def period_semester(year) -> F.Column:
    """Semester derived from the year number: 1 for odd years, 2 for even."""
    return F.when(F.pmod(year, F.lit(2)) == 1, F.lit(1)).otherwise(F.lit(2)).cast("int")


def dim_period(cases: DataFrame, min_year: int = 2010) -> DataFrame:
    """One row per distinct reporting year from ``min_year`` on.

    The table is bounded by the number of distinct years, which does not
    grow with the data; ids are 1..n in year order.
    """
    years = cases.select("year").where(F.col("year") >= min_year).distinct()
    # One row per distinct year: a window without partitioning is bounded here.
    return years.select(F.row_number().over(Window.orderBy("year")).cast("long").alias("period_id"),
                        "year", period_quarter(F.col("year")).alias("quarter"),
                        period_semester(F.col("year")).alias("semester"))


def dim_demographic(spark: SparkSession) -> DataFrame:
    """The four fixed demographic rows."""
    schema = StructType([StructField("demographic_id", LongType(), False),
                         StructField("sex", StringType(), False),
                         StructField("age_group", StringType(), False)])
    return literal_table(spark, DEMOGRAPHICS, schema)


def demographic_id(sex, age_group) -> F.Column:
    """The demographic id of a (sex, age group) pair, as in :data:`DEMOGRAPHICS`."""
    expr = None
    for i, s, a in DEMOGRAPHICS:
        cond = (sex == s) & (age_group == a)
        expr = F.when(cond, F.lit(i)) if expr is None else expr.when(cond, F.lit(i))
    return expr.cast("long")
