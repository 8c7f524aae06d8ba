"""Feed cleaning: re-sent copies and superseded corrections.

Exporters re-send rows (same ``id``, identical content) and send corrections
(same business key, new ``id``, different count) without marking them. The
cleaning rule used by every load is: rows with the same id count once, and
per business key only the row with the largest id survives.

All cleaning is a ``groupBy`` on the key with ``max_by(..., id)``, which Spark
pre-aggregates in each map task. A key or a group of copies that holds a
large share of all rows is therefore collapsed before the shuffle instead of
landing in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources.feeds import ALL_FEEDS, FeedSpec, SEXES


def latest_by_key(df: DataFrame, spec: FeedSpec) -> DataFrame:
    """One row per business key (nulls equal): the row with the largest id."""
    rest = [c for c in df.columns if c not in spec.key]
    return (df.groupBy(*spec.key)
            .agg(F.max_by(F.struct(*rest), "id").alias("_r"))
            .select(*spec.key, *[F.col(f"_r.{c}").alias(c) for c in rest])
            .select(*df.columns))


def dedup_stats(df: DataFrame, spec: FeedSpec) -> DataFrame:
    """Counts of one feed's cleaning: rows in, re-sent, superseded, rows out.

    Rows with one id are copies, so they share a key; distinct ids are
    therefore counted per key and summed.
    """
    per_key = (df.groupBy(*spec.key)
               .agg(F.count(F.lit(1)).alias("n"), F.count_distinct("id").alias("ids")))
    totals = per_key.agg(F.sum("n").alias("rows_in"), F.sum("ids").alias("ids"),
                         F.count(F.lit(1)).alias("rows_out"))
    return totals.select(
        F.lit(spec.table).alias("feed"),
        F.coalesce("rows_in", F.lit(0)).cast("long").alias("rows_in"),
        F.coalesce(F.col("rows_in") - F.col("ids"), F.lit(0)).cast("long").alias("resent"),
        F.coalesce(F.col("ids") - F.col("rows_out"), F.lit(0)).cast("long").alias("superseded"),
        F.col("rows_out").cast("long").alias("rows_out"))


def feed_dedup(feeds: dict[str, DataFrame], specs=ALL_FEEDS) -> DataFrame:
    """Cleaning statistics of every feed, one row per feed."""
    out = None
    for spec in specs:
        part = dedup_stats(feeds[spec.table], spec)
        out = part if out is None else out.unionByName(part)
    return out


def clean_feeds(feeds: dict[str, DataFrame], specs=ALL_FEEDS) -> dict[str, DataFrame]:
    """Every feed cleaned by :func:`latest_by_key`."""
    return {s.table: latest_by_key(feeds[s.table], s) for s in specs}


# Reasons a case row is kept out of the fact, in the order they are tested.
QUARANTINE_REASONS = ("null_area", "null_year", "year_out_of_range", "bad_sex",
                      "null_count", "non_positive", "superseded")


def quarantine_cases(cases: DataFrame, years=(2010, 2025)) -> DataFrame:
    """Case rows, one per id, with the first fact-load rule they fail (or NULL).

    The largest id per key is found by a pre-aggregated ``groupBy`` joined
    back on the key, rather than a window, so a key with very many rows is
    not sorted in one task; adaptive skew-join handling splits it.
    """
    rows = cases.dropDuplicates(["id"])
    latest = (rows.groupBy("area_code", "year", "sex")
              .agg(F.max("id").alias("_latest")))
    joined = rows.join(latest, ["area_code", "year", "sex"], "left")
    lo, hi = years
    reason = (F.when(F.col("area_code").isNull(), "null_area")
              .when(F.col("year").isNull(), "null_year")
              .when(~F.col("year").between(lo, hi), "year_out_of_range")
              .when(F.col("sex").isNull() | ~F.col("sex").isin(*SEXES), "bad_sex")
              .when(F.col("cases").isNull(), "null_count")
              .when(F.col("cases") <= 0, "non_positive")
              .when(F.col("id") < F.col("_latest"), "superseded"))
    return joined.select(*cases.columns, reason.alias("reason"))


def quarantined(judged: DataFrame) -> DataFrame:
    """The rows that fail a rule, with what the rules read."""
    return (judged.where(F.col("reason").isNotNull())
            .select("id", "area_code", "year", "sex", "cases", "reason"))


def quarantine_bad_rows(cases: DataFrame) -> DataFrame:
    """Case rows that the fact load drops, with the first failing reason."""
    return quarantined(quarantine_cases(cases))
