"""All feeds as one long table with uniform labels and area names."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..sources.feeds import ALL_FEEDS, FEMALE, MALE, SEXES
from .keys import partitions_by_rows


def uniform(text: Column) -> Column:
    """Upper case, with single spaces between words and none at the ends.

    Most texts are spaced well already, so only the others go through the slower pattern.
    """
    odd = reduce(Column.__or__, [text.contains(space) for space in ("  ", "\t", "\r", "\n")])
    return F.upper(F.trim(F.when(odd, F.regexp_replace(text, r"[ \t\r\n]+", " ")).otherwise(text)))


def uniform_sex(text: Column) -> Column:
    label = uniform(text)
    return F.when(text.isin(*SEXES), text).when(label == "L", MALE).when(label == "P", FEMALE).otherwise(label)


def uniform_area(text: Column) -> Column:
    name = uniform(text)
    return F.when(name.startswith("KAB."), F.regexp_replace(name, r"^KAB\.", "KABUPATEN")).otherwise(name)


def carried_names(rows: DataFrame) -> DataFrame:
    """(area_code, area_name): the uniform name that most of an area's rows carry.

    ``rows`` holds indicator, id, area_code and the uniform area_name. Of equally
    frequent names the smallest counts.
    """
    carried = (rows.where(F.col("area_name").isNotNull()).groupBy("area_code", "area_name")
               .agg(F.count_distinct("indicator", "id").alias("n")))
    return carried.groupBy("area_code").agg(
        F.min_by("area_name", F.struct(-F.col("n"), "area_name")).alias("area_name"))


def area_names(feeds, specs=ALL_FEEDS) -> DataFrame:
    """The one uniform name of every area that has a name in any feed."""
    return carried_names(reduce(DataFrame.unionByName, [
        feeds[s.table].where(F.col("area_code").isNotNull()).select(
            F.lit(s.table).alias("indicator"), "id", "area_code", uniform_area(F.col("area_name")).alias("area_name"))
        for s in specs]))


def indicator_table(feeds, years=(2010, 2025), specs=ALL_FEEDS) -> DataFrame:
    """One row per feed, area, year and category with a positive count.

    Labels are made uniform before the largest id of a key is chosen, so a correction
    replaces a row that spelt its label differently. An area takes the name that most
    of its rows carry, whatever their feed or year.
    """
    parts = []
    for s in specs:
        category = (F.lit(None).cast("string") if s.category is None
                    else uniform_sex(F.col("sex")) if s.category == "sex" else uniform(F.col(s.category)))
        known = (F.lit(True) if s.category is None
                 else category.isin(*SEXES) if s.category == "sex" else category.isNotNull())
        parts.append(feeds[s.table].where(F.col("area_code").isNotNull()).select(
            F.lit(s.table).alias("indicator"), "id", "area_code", "year", category.alias("category"),
            F.col(s.count).alias("value"), uniform_area(F.col("area_name")).alias("spelling"),
            (F.coalesce(known, F.lit(False)) & F.coalesce(F.col("year").between(*years), F.lit(False))).alias("known")))
    # Rows move once, by area: all that follows is counted and chosen within an area.
    rows = reduce(DataFrame.unionByName, parts).repartition(
        partitions_by_rows([feeds[s.table] for s in specs]), "area_code").distinct()
    carried = F.when(F.col("spelling").isNotNull(), F.struct(
        -F.count("id").over(Window.partitionBy("area_code", "spelling")), "spelling"))
    named = rows.withColumn("carried", carried).withColumn(
        "area_name", F.min("carried").over(Window.partitionBy("area_code"))["spelling"])
    return (named.where("known").groupBy("indicator", "area_code", "area_name", "year", "category")
            .agg(F.max_by("value", "id").alias("value")).where(F.col("value") > 0))
