"""Judge URLs by allow and block rules for hosts and paths.

A rule names a host (its subdomains included) and the start of a path. Each distinct
URL is expanded into the host suffixes and path prefixes that a rule could name;
expansions and rules meet on a short prefix of their SHA-256 digests and are then
confirmed by the whole digest. Of the rules that fit, the longest wins; of equally
long ones the longer host, then ``block``. Without a rule, a URL is allowed.

Rows: a null URL, or one without ``://``, has an empty host and path and fits no
rule; equal URLs are judged once and reported on each row; an empty table gives an
empty result; columns other than the URL are kept.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from epistar.sources.tables import new_run_folder

#: Hexadecimal digits of the digest that expansions and rules are joined on.
SHORT = 8
DEFAULT = "allow"
RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"),
         ("example.com", "/de/", "block"), ("org", "/fr/", "allow")]
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def split_url(url: Column) -> tuple[Column, Column]:
    """Host in lower case and path of a URL; both empty without ``://``."""
    part = lambda k: F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", k), F.lit(""))
    return F.translate(part(1), UPPER, LOWER), part(2)


def judge(pages: DataFrame, rules: DataFrame, url: str = "url") -> DataFrame:
    """``row`` (the page's columns) with host, path, rule and verdict; rules: host, path, verdict."""
    host, path = split_url(F.col(url))
    pages = pages.select(F.struct("*").alias("row"), host.alias("host"), path.alias("path"))
    shape = rules.agg(F.max(F.size(F.split("host", r"\."))).alias("labels"),
                      F.sort_array(F.collect_set(F.length("path"))).alias("lengths")).first()
    if shape.labels is None:
        return pages.withColumns({"rule": F.lit(None).cast("string"), "verdict": F.lit(DEFAULT)})
    labels = F.split("host", r"\.")
    suffixes = F.transform(F.sequence(F.lit(1), F.least(F.size(labels), F.lit(shape.labels))),
                           lambda k: F.array_join(F.slice(labels, -k, k), "."))
    lengths = F.filter(F.array(*map(F.lit, shape.lengths)), lambda n: n <= F.length("path"))
    digest = F.sha2(F.concat("suffix", "prefix").cast("binary"), 256)
    expanded = (pages.where("host != ''").select("host", "path").distinct()
                .withColumn("suffix", F.explode(suffixes))
                .withColumn("prefix", F.explode(F.transform(lengths, lambda n: F.substring("path", F.lit(1), n))))
                .select("host", "path", digest.alias("digest"), F.substring(digest, 1, SHORT).alias("short")))
    name = F.concat("host", "path")
    rank = F.struct(F.length(name).alias("length"), F.length("host").alias("host_length"),
                    (F.col("verdict") == "block").alias("blocks"), name.alias("rule"), "verdict")
    known = F.sha2(name.cast("binary"), 256)
    listed = rules.select(known.alias("known"), F.substring(known, 1, SHORT).alias("short"), rank.alias("rank"))
    best = (expanded.join(listed, "short").where(F.col("digest") == F.col("known"))
            .groupBy("host", "path").agg(F.max("rank").alias("rank")))
    # Spark can split the rows of a very frequent URL only if the join's other side is a plain table.
    path = new_run_folder(pages.sparkSession, "url-rules")
    best.write.parquet(path)
    best = pages.sparkSession.read.parquet(path)
    return (pages.join(best, ["host", "path"], "left")
            .select("row", "host", "path", F.col("rank.rule").alias("rule"),
                    F.coalesce("rank.verdict", F.lit(DEFAULT)).alias("verdict")))


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Host, path, deciding rule and verdict of every page."""
    pages = spark.read.parquet(f"{folder}/pages.parquet").select("page_id", "url")
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    return judge(pages, rules).select("row.page_id", "host", "path", "rule", "verdict")
