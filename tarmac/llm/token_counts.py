"""Token counts of whole texts, with a cache of counts by content digest.

A text's count depends on its content and the tokenizer alone. Both are digested,
counts already stored are joined in, and each distinct text that is missing is
encoded once and appended to the cache.
"""

from __future__ import annotations

import hashlib

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from tarmac.llm.common import compute_columns, stored, table
from tarmac.llm.tokens import token_counter, tokenizer_path
from tarmac.sources.store import new_run_folder

CACHE_SCHEMA = "tokenizer string, digest binary, n_tokens long"


def tokenizer_digest(path: str) -> str:
    """Digest of the vocabulary file, so a changed tokenizer misses the cache."""
    with open(path, "rb") as file:
        return hashlib.file_digest(file, "sha256").hexdigest()


def count_tokens(docs: DataFrame, path: str, cache: str) -> DataFrame:
    """``doc_id, n_bytes, n_tokens`` for every row of ``docs``.

    ``cache`` is a folder of Parquet files shared by all executors; it need not exist.
    A null text counts as an empty one. Equal texts are encoded once, by the row with
    the smallest id.
    """
    spark = docs.sparkSession
    version = tokenizer_digest(path)
    content = F.coalesce("text", F.lit(""))
    digests = stored(
        docs.select("doc_id", F.octet_length(content).cast("long").alias("n_bytes"), F.unhex(F.sha2(content.cast("binary"), 256)).alias("digest")),
        "token-digests",
    )
    try:
        known = spark.read.schema(CACHE_SCHEMA).parquet(cache).filter(F.col("tokenizer") == version)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        known = spark.createDataFrame([], CACHE_SCHEMA)
    known = known.groupBy("digest").agg(F.max("n_tokens").alias("n_tokens"))
    firsts = digests.groupBy("digest").agg(F.min("doc_id").alias("doc_id")).join(known, "digest", "left_anti")
    texts = docs.select("doc_id", content.alias("text")).join(firsts, "doc_id")
    # Rows that repeat an id may carry other texts than the one digested.
    misses = texts.filter(F.unhex(F.sha2(F.col("text").cast("binary"), 256)) == F.col("digest"))

    def build():
        count = token_counter(path)
        return lambda values: [count(values)]

    counted = compute_columns(misses, "text", StructType([StructField("n_tokens", LongType())]), build)
    fresh = counted.select(F.lit(version).alias("tokenizer"), "digest", "n_tokens")
    fresh.write.mode("append").parquet(cache)
    counts = spark.read.schema(CACHE_SCHEMA).parquet(cache).filter(F.col("tokenizer") == version)
    per_text = counts.groupBy("digest").agg(F.max("n_tokens").alias("n_tokens"))
    return digests.join(per_text, "digest").select("doc_id", "n_bytes", "n_tokens")


def cache_folder(spark: SparkSession) -> str:
    """The cache named by ``spark.tarmac.token.cache``, or a new one for this run."""
    return spark.conf.get("spark.tarmac.token.cache", None) or f"{new_run_folder(spark, 'token-counts')}/cache"


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds 512 tokens."""
    docs = table(spark, tables_dir, "documents")
    counted = count_tokens(docs, tokenizer_path("byte_bpe_50k.json"), cache_folder(spark))
    return counted.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > 512).alias("over_limit"))
