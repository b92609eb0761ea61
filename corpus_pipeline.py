"""From raw documents to packed training sequences.

Each stage gets the documents that the one before kept, and returns documents with the same columns; the
last one returns the pieces of the training sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logloom.llm import exact_dedup, packing, pii, quality, simhash
from logloom.llm.common import read_corpus, stored


def keep_good(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return quality.keep_good(docs)


def drop_copies(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """One document of each text."""
    return exact_dedup.drop_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return simhash.drop_near_duplicates(docs)


def blank_personal_data(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents with personal data and what discloses it blanked, and ``n_chars`` counted anew."""
    clean = pii.sanitise(docs).withColumn("text", F.col("clean_text"))
    if "n_chars" in docs.columns:
        clean = clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return clean.select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Token ids of all documents, placed in training sequences."""
    return packing.pack(docs, packing.tokenizer_file("byte_bpe_50k.json"))


STAGES = [
    ("quality rules", keep_good),
    ("exact duplicates", drop_copies),
    ("near duplicates", drop_near_copies),
    ("personal data", blank_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """All stages over the documents in ``base_dir``; each stage's result is written before the next."""
    docs = read_corpus(spark, base_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, base_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, base_dir)
