"""Area codes for feed rows that arrive without one, found by their misspelt area names.

Names are compared only with names that can be within ``EDITS`` edits, found by keys
that two such names must share, so no list of names is compared with all others.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..sources.feeds import ALL_FEEDS
from .indicators import area_names, uniform_area

#: Characters to insert, delete or replace between two spellings of a name, at most.
EDITS = 2
#: Longer names share a part instead of what is left after deletions, which grows with the square of the length.
SHORT = 40


def _deletions(name: Column) -> Column:
    """The name with up to two characters deleted: two names within two edits share one of these."""
    cut = lambda text, i: F.concat(F.substring(text, F.lit(1), i - 1), F.substring(text, i + 1, F.length(text)))
    every = lambda text: F.transform(F.sequence(F.lit(1), F.greatest(F.length(text), F.lit(1))), lambda i: cut(text, i))
    once = F.array_distinct(every(name))
    return F.array_union(F.array_union(F.array(name), once), F.flatten(F.transform(once, every)))


def _part(name: Column, length: Column, k: int, shift: int = 0) -> Column:
    """Part k of three of a name of ``length`` characters, read ``shift`` characters later."""
    third = F.floor(length / 3).cast("int")
    size = third if k < 2 else length - 2 * third
    return F.struct(length.alias("length"), F.lit(k).alias("part"),
                    F.substring(name, third * k + 1 + shift, size).alias("text"))


def near_names(asked: DataFrame, known: DataFrame) -> DataFrame:
    """(asked, name, edits): all pairs of names within two edits.

    Both tables hold distinct names in their only column ``name``. Two edits leave one of a long
    name's three parts as it is, moved by two characters at most.

    A name has some hundred keys. So names are dealt to all tasks before their keys are made, and keys
    are merged rather than broadcast: they are far larger in memory than the names that Spark measures.
    """
    width = int(asked.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    asked, known = asked.repartition(width), known.repartition(width)
    name, n = F.col("name"), F.length("name")
    hashed = lambda keys: F.explode(F.array_distinct(F.transform(keys, lambda k: F.xxhash64(k)))).alias("key")
    parts = F.array(*[_part(name, n, k) for k in range(3)])
    moved = F.array(*[_part(name, n + more, k, shift) for more in range(-EDITS, EDITS + 1)
                      for k in range(3) for shift in range(-EDITS, EDITS + 1)])
    keyed = lambda rows, short, long, edge: rows.where(n <= SHORT + edge).select("name", hashed(_deletions(name))).unionByName(
        rows.where(n > SHORT - edge).select("name", hashed(long)))
    left = keyed(asked, _deletions, moved, 0).withColumnRenamed("name", "asked")
    pairs = left.join(keyed(known, _deletions, parts, EDITS).hint("merge"), "key").select("asked", "name").distinct()
    return pairs.withColumn("edits", F.levenshtein("asked", "name", EDITS)).where("edits >= 0")


def found_codes(feeds, dim_area: DataFrame, specs=ALL_FEEDS) -> DataFrame:
    """(feed, id, area_name, area_code, edits) of every row without a code.

    A row gets the code of the one area of its province whose name is nearest, within two
    edits. Without such an area, or with several equally near, code and edits are null. A
    province that is null on either side fits any.
    """
    lost = reduce(DataFrame.unionByName, [
        feeds[s.table].where(F.col("area_code").isNull()).groupBy("id").agg(
            F.first(F.struct("area_name", "province_code")).alias("r"))  # copies of a row are equal
        .select(F.lit(s.table).alias("feed"), "id", "r.*") for s in specs])
    lost = lost.withColumn("asked", uniform_area(F.col("area_name")))
    # Areas of one name and province give no code, so their number is enough.
    places = (dim_area.select("area_code", F.col("province_code").alias("place")).join(area_names(feeds, specs), "area_code")
              .groupBy(F.col("area_name").alias("name"), "place").agg(F.count("*").alias("areas"), F.min("area_code").alias("code")))
    questions = lost.where("asked IS NOT NULL").select("asked", F.col("province_code").alias("within")).distinct()
    near = near_names(questions.select(F.col("asked").alias("name")).distinct(), places.select("name").distinct())
    fits = F.col("within").isNull() | F.col("place").isNull() | (F.col("within") == F.col("place"))
    nearest = (questions.join(near, "asked").join(places, "name").where(fits)
               .groupBy("asked", "within", "edits").agg(F.sum("areas").alias("areas"), F.min("code").alias("code"))
               .groupBy("asked", "within").agg(F.min(F.struct("edits", "areas", "code")).alias("best"))
               .where("best.areas = 1"))
    same = (lost.asked == nearest.asked) & lost.province_code.eqNullSafe(nearest.within)
    return lost.join(nearest, same, "left").select(
        "feed", "id", "area_name", F.col("best.code").alias("area_code"), F.col("best.edits").alias("edits"))


def with_found_codes(feed: DataFrame, table: str, found: DataFrame) -> DataFrame:
    """The feed's rows, codes filled in where they were found; rows with a code stay as they are."""
    codes = found.where((F.col("feed") == table) & F.col("area_code").isNotNull()).select("id", F.col("area_code").alias("found"))
    filled = feed.where("area_code IS NULL").join(codes, "id", "left").withColumn("area_code", F.col("found"))
    return feed.where("area_code IS NOT NULL").unionByName(filled.select(*feed.columns))
