"""Count tokens of whole texts, encoding each distinct text once per tokenizer version.

Counts are kept in a Parquet cache keyed by two digests: of the tokenizer's file and
of the text. A run joins its texts to the cache, encodes the distinct texts that are
missing, appends their counts and reads all counts from the cache. Texts are not
normalised beyond reading null as empty, since these tokenizers tell apart case,
white space and Unicode forms.

Rows: null and empty texts have 0 tokens; equal texts share one count and keep their
rows; an empty table gives an empty result; further columns are ignored.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epistar.llm.words import pieces
from epistar.sources.tables import exists, new_run_folder

VOCABULARY = "byte_bpe_50k.json"
LIMIT = 512
CACHE = "version string, digest string, n_tokens long"
#: Bytes of text encoded at once; the encoder needs many times as much memory.
ENCODE_BYTES = 1 << 18


def _encoder(model: bytes, suffix: str):
    """A function from texts to token counts, without begin, end or other added tokens."""
    if suffix == ".model":
        import sentencepiece
        processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        return lambda texts: [len(x) for x in processor.encode(texts, num_threads=1)]
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_str(model.decode())
    tokenizer.no_padding()
    tokenizer.no_truncation()
    return lambda texts: [len(x) for x in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]


def encode_counts(texts: DataFrame, tokenizer: str) -> DataFrame:
    """(digest, n_tokens) for each row (digest, text), by the tokenizer file at ``tokenizer``."""
    with open(tokenizer, "rb") as f:
        sent = texts.sparkSession.sparkContext.broadcast(f.read())
    suffix = os.path.splitext(tokenizer)[1]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = _encoder(sent.value, suffix)
        for batch in pieces(batches, "text", ENCODE_BYTES):
            yield pa.RecordBatch.from_arrays(
                [batch.column("digest"), pa.array(encode(batch.column("text").to_pylist()), pa.int64())],
                names=["digest", "n_tokens"])

    return texts.select("digest", "text").mapInArrow(count, "digest string, n_tokens long")


def token_counts(docs: DataFrame, tokenizer: str, cache: str, key: str = "doc_id",
                 text: str = "text") -> DataFrame:
    """Key, n_bytes and n_tokens of every document; new counts are appended to ``cache``."""
    spark = docs.sparkSession
    with open(tokenizer, "rb") as f:
        version = hashlib.sha256(f.read()).hexdigest()
    content = F.coalesce(F.col(text).cast("string"), F.lit(""))
    texts = docs.select(F.col(key).alias("key"), content.alias("text"), F.sha2(content, 256).alias("digest"))
    missing = texts.select("digest", "text")
    if exists(spark, cache):
        stored = spark.read.schema(CACHE).parquet(cache).where(F.col("version") == version)
        missing = missing.join(stored.select("digest"), "digest", "left_anti")
    fresh = missing.groupBy("digest").agg(F.first("text").alias("text"))
    (encode_counts(fresh, tokenizer).select(F.lit(version).alias("version"), "digest", "n_tokens")
     .write.mode("append").parquet(cache))
    # Two runs that append at the same time may both store a text.
    counts = (spark.read.schema(CACHE).parquet(cache).where(F.col("version") == version)
              .join(texts.select("digest").distinct(), "digest", "left_semi")
              .groupBy("digest").agg(F.first("n_tokens").alias("n_tokens")))
    # Spark can split the rows of a very frequent text only if the join's other side is a plain table.
    found = new_run_folder(spark, "found-counts")
    counts.write.parquet(found)
    counts = spark.read.parquet(found)
    return (texts.select("key", "digest", F.octet_length("text").cast("long").alias("n_bytes"))
            .join(counts, "digest").select("key", "n_bytes", "n_tokens"))


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every document and whether they exceed a context of ``LIMIT`` tokens."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    counts = token_counts(docs, os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY),
                          new_run_folder(spark, "token-counts"))
    return counts.select(F.col("key").alias("doc_id"), "n_bytes", "n_tokens",
                         (F.col("n_tokens") > LIMIT).alias("over_limit"))
