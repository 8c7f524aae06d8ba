"""Prepare a corpus for training: filter, deduplicate, decontaminate, redact and mix.

Each stage takes (spark, docs, folder) and returns documents; ``run`` writes every
stage's result to the shared folder and reads it back, so a failed run loses at most
one stage. ``folder`` holds the labels and the benchmark that stages refer to. Stages
decide by a document's text or id; further columns pass through. An empty table stays
empty.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from epistar.llm import decontamination, mixing, near_duplicates, personal_data, toxicity
from epistar.sources.tables import new_run_folder


#: Column of the last stage's result that gives the training order; a column of this name is replaced.
POSITION = "training_position"


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep documents whose toxicity score stays below the threshold."""
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    scored = toxicity.score(docs, toxicity.train(docs, labels))
    return scored.where(F.col("score") < toxicity.THRESHOLD).select("row.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates.

    Rows are told apart by id and text, so different texts that share an id are judged each on
    its own, and of equal rows one stays. Rows without an id come after all others.
    """
    key = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", F.xxhash64("text").alias("digest"))
    rows = docs.select(F.struct(*docs.columns).alias("row"), key.alias("key"), "text")
    linked = near_duplicates.near_duplicate_components(rows, key="key")
    same = reduce(Column.__and__, [F.col(f"key.{c}").eqNullSafe(F.col(f"component_id.{c}")) for c in ("doc_id", "digest")])
    others = linked.where(~same).select("key").distinct()
    return rows.select("row", "key").join(others, "key", "left_anti").dropDuplicates(["key"]).select("row.*")


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep documents that repeat no benchmark passage of ten words or more."""
    digest = F.sha2(F.col("text").cast("binary"), 256)
    items = spark.read.parquet(f"{folder}/benchmark.parquet")
    # A shorter item may be a common phrase that says nothing about the benchmark.
    found = decontamination.contamination(docs.select(digest.alias("digest"), "text"), items, key="digest",
                                          least=decontamination.WINDOW)
    hit = found.where(F.size("matches") > 0).select(F.col("key").alias("digest")).distinct()
    rows = docs.select(F.struct(*docs.columns).alias("row"), digest.alias("digest"))
    return rows.join(hit, "digest", "left_anti").select("row.*")


def redact_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace personal data in the texts by its kind; ``n_chars`` follows the new text."""
    found = personal_data.personal_spans(docs)
    text = personal_data.redact(F.col("row.text"), F.col("spans"))
    clean = found.select("row", text.alias("clean"))
    changed = {"text": F.col("clean"), "n_chars": F.length("clean").cast("long")}
    return clean.select(*[changed.get(c, F.col("row").getField(c)).alias(c) for c in docs.columns])


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take each source by its weight; ``POSITION`` holds each document's place in training."""
    return mixing.mix(docs.drop(POSITION), position=POSITION)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("personal data", redact_personal_data),
    ("source mix", mix_sources),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents; the result is in training order."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    base = new_run_folder(spark, "corpus")
    for k, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{base}/{k}")
        docs = spark.read.parquet(f"{base}/{k}")
    return docs.orderBy(POSITION).drop(POSITION)
