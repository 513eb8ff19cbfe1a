"""Ready-made runs of the training-data operators over a folder of tables.

Each function takes (spark, base_dir), applies one operator with production
settings to its whole table and returns the full result.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from tallyspark.llm import (divergence_rules, exact_dedup, hadamard_clusters, jaccard_join, license_scan, middle_fill, mixing,
                            packing, scratch, simhash, substring_dedup, token_files, url_filter)

URL_RULES = (("allow", "com/"), ("block", "example.com/en/"), ("allow", "www.example.com/en/"), ("block", "net/es/"), ("block", "net/fr/"))


def tokenizer_file() -> str:
    """The word tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def _table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir}/{name}.parquet")


def url_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Host, path, deciding rule and verdict of every page."""
    return url_filter.filter_urls(_table(spark, base_dir, "pages"), URL_RULES)


def packed_sequences(spark: SparkSession, base_dir: str) -> DataFrame:
    """Place of every piece of every document in sequences of 4096 tokens."""
    return packing.pack(_table(spark, base_dir, "documents"), tokenizer_file(), end_id=2, capacity=4096).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")


def repeated_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words removed from every document because they stand in repeated 35-word windows."""
    return substring_dedup.remove_repeats(_table(spark, base_dir, "documents"), window=35).drop("kept_text")


def quality_rules(spark: SparkSession, base_dir: str) -> DataFrame:
    """Repetition counts, distances to the language's usual text, and the verdict for every document."""
    return divergence_rules.judge_by_rules(_table(spark, base_dir, "documents"))


def simhash_components(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate component of every document."""
    return simhash.near_duplicates(_table(spark, base_dir, "documents"), shingle_words=3, max_bits=2).drop("text_key")


def source_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words that the mix of sources takes from every document."""
    return mixing.mix(_table(spark, base_dir, "documents"), weights=(3, 1, 2), budget_share=1.5, max_epochs=2).select(
        "doc_id", "size", "source_size", "target", "taken", "source")


def token_file_index(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's place, length and checksum, as read back from the written token files."""
    path = scratch.new_path(spark, "token-files")
    token_files.write_token_files(_table(spark, base_dir, "documents"), path, tokenizer_file(), end_id=1)
    return token_files.read_token_files(spark, path).drop("ids")


def license_matches(spark: SparkSession, base_dir: str) -> DataFrame:
    """Known licences that stand as whole documents, paragraphs or lines."""
    return license_scan.scan_licenses(_table(spark, base_dir, "documents"))


def exact_copies(spark: SparkSession, base_dir: str) -> DataFrame:
    """The row that stays for every document, by text without white space."""
    return exact_dedup.exact_duplicates(_table(spark, base_dir, "documents")).drop("text_key")


def middles_moved(spark: SparkSession, base_dir: str) -> DataFrame:
    """How every document is rearranged for filling in its middle, with digests of the result and of the text it gives back."""
    texts = middle_fill.fill_in_middle(_table(spark, base_dir, "documents"), percent=90, suffix_first_percent=20)
    return texts.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                        F.sha2(middle_fill.restored("output", "form"), 256).alias("restored_sha256"))


def vector_clusters(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cluster and distance of every embedding after five rounds with 40 centroids."""
    return hadamard_clusters.cluster_vectors(_table(spark, base_dir, "embeddings"), clusters=40, rounds=5, scale=256)


def jaccard_components(spark: SparkSession, base_dir: str) -> DataFrame:
    """Component of every document among those that share 85 % of their four-word shingles."""
    return jaccard_join.similar_documents(_table(spark, base_dir, "documents"), shingle_words=4, percent=85)
