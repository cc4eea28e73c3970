"""From raw documents to packed training sequences, in five stored steps.

Each stage takes ``(spark, docs, tables_dir)`` and returns the documents it keeps,
with the columns of ``documents``; mixing adds each one's training ``position``, and
packing returns packed pieces in that order. ``tables_dir`` holds the other tables a
stage may need, such as ``labels``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tarmac.llm.common import stored, table
from tarmac.llm.mixing import in_training_order
from tarmac.llm.near_duplicates import keep_one_of_each
from tarmac.llm.packing import training_sequences
from tarmac.llm.pseudonyms import with_pseudonyms
from tarmac.llm.toxicity import drop_toxic


def reject_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that the toxicity model rejects."""
    return drop_toxic(spark, docs, tables_dir)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return keep_one_of_each(spark, docs, tables_dir)


def replace_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace personal data and secrets with pseudonyms of the same format."""
    return with_pseudonyms(spark, docs, tables_dir)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat or leave out documents so that sources meet their target weights."""
    return in_training_order(spark, docs, tables_dir)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Tokenize the documents and pack them into training sequences."""
    return training_sequences(spark, docs, tables_dir)


STAGES = [
    ("toxicity", reject_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("personal_data", replace_personal_data),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply every stage to ``documents``, storing what each one returns."""
    docs = table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), f"corpus-{name}")
    return docs
