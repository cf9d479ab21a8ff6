"""Ready jobs over a folder of tables: each takes ``(spark, tables_dir)`` and runs one operator on a whole table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventloom.llm import language_kernel, line_dedup, mixing, near_dedup, packing, paragraph_sketch, quality_rules, sharding, suffix_dedup, vector_topk, window_dedup
from eventloom.llm.common import read_table


def packed_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Length buckets and token-budget batches of all documents."""
    return packing.pack_batches(read_table(spark, tables_dir, "documents"))


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The shard of each document, none over its byte limit."""
    return sharding.assign_shards(read_table(spark, tables_dir, "documents"))


def documents_without_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines per document, how many an earlier document has too, and the digest of the text without them."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return line_dedup.drop_repeated_lines(docs).select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words a mix by source weights takes of each document."""
    return mixing.mix_sources(read_table(spark, tables_dir, "documents"))


def documents_without_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words per document, how many lie in passages of 13 words of an earlier document, and the digest of the rest."""
    return window_dedup.remove_repeated_windows(read_table(spark, tables_dir, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"), "removed")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A quality score for every document from rules learned on the labelled ones that are not held out."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    rules = quality_rules.fit_quality_rules(docs, read_table(spark, tables_dir, "labels"))
    return quality_rules.score_documents(docs, rules).select(
        "doc_id", quality_rules.held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten best matches among all vectors for every hundredth one."""
    vectors = vector_topk.quantized(read_table(spark, tables_dir, "embeddings"), "vec_id", "embedding")
    return vector_topk.top_k(vectors.filter(F.col("_id") % 100 == 0), vectors)


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share at least 80 % of their word pairs, and the one of each group to keep."""
    return near_dedup.near_duplicates(read_table(spark, tables_dir, "documents"), shingle_words=2, percent=80)


def documents_without_repeated_strings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes per document, how many lie in 50-byte strings of an earlier document, and the digest of the rest."""
    return suffix_dedup.remove_repeated_strings(read_table(spark, tables_dir, "documents"), length=50).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A subtractable fingerprint of each document, and how near it is to an edited version and to the next document."""
    return paragraph_sketch.fingerprints(read_table(spark, tables_dir, "documents"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from the column ``lang`` of the two thirds that are not held out."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    found = language_kernel.identify_languages(docs, language_kernel.fit_language_kernel(docs.filter(~held_out)))
    return found.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "lang_pred", "score")
