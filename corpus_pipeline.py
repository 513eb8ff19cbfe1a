"""A training corpus in five stages: quality, exact copies, near copies, source mix, packed sequences.

Each stage takes (spark, docs, base_dir) and works on all that the stage
before it kept; all but the last return the columns of the documents table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyspark.llm import exact_dedup, mixing, ngram_quality, packing, simhash
from tallyspark.llm.queries import tokenizer_file
from tallyspark.llm.scratch import discard, settled


def quality(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents whose perplexity is usual for trusted text of their language."""
    return ngram_quality.good_documents(docs, spark.read.parquet(f"{base_dir}/labels.parquet"))


def exact_copies(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    return exact_dedup.without_exact_copies(docs)


def near_copies(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """One document of each near-duplicate component."""
    return simhash.without_near_copies(docs, shingle_words=3, max_bits=2)


def source_mix(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents as often as the weighted mix of their sources takes them."""
    return mixing.mixed_rows(docs, weights=(3, 1, 2), budget_share=1.5, max_epochs=2)


def sequences(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Token pieces with their place in sequences of 4096 tokens."""
    return packing.pack(docs, tokenizer_file(), end_id=2, capacity=4096)


STAGES = [
    ("quality classifier", quality),
    ("exact dedup", exact_copies),
    ("near-duplicate removal", near_copies),
    ("source mix", source_mix),
    ("packing", sequences),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """All stages over the documents table; each result is written and read again, then what it was made from is deleted."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    for name, stage in STAGES:
        kept = settled(lambda: stage(spark, docs, base_dir), name.replace(" ", "-"))
        discard(docs)
        docs = kept
    return docs
