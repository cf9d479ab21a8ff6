"""From raw documents to training batches, one stage after the other.

Each stage takes ``(spark, docs, tables_dir)`` and returns a DataFrame; all but
the last have the columns of ``documents``, and from the source mixing on
``mix_slot``, their place in the mix.  ``run`` stores every stage's result
as Parquet in the cluster's shared folder, so that a lost executor costs one
stage at most, and the next stage reads it from there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventloom.llm.common import read_table, word_count
from eventloom.llm.line_dedup import drop_repeated_lines
from eventloom.llm.mixing import mixed_documents
from eventloom.llm.near_dedup import near_duplicates
from eventloom.llm.packing import pack_batches
from eventloom.llm.quality_rules import fit_quality_rules, score_documents
from eventloom.session import shared_dir

LEAST_QUALITY = 0.3


def drop_low_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the rules learned from ``labels`` score below LEAST_QUALITY go."""
    rules = fit_quality_rules(docs, read_table(spark, tables_dir, "labels"))
    return score_documents(docs, rules).filter(F.col("score") >= LEAST_QUALITY).select(*docs.columns)


def drop_boilerplate_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Lines stay only in the first document that has them; ``n_chars`` follows the text.

    A document that loses all its words that way is a copy and goes as well.
    """
    kept = drop_repeated_lines(docs).filter((F.col("n_dropped") == 0) | (word_count(F.col("text")) > 0))
    return kept.select(*[F.char_length("text").cast(docs.schema[c].dataType).alias(c) if c == "n_chars" else F.col(c) for c in docs.columns])


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near copies stays."""
    kept = near_duplicates(docs).filter("kept").select(F.col("doc_id").alias("_kept"))
    return docs.join(kept, F.col("doc_id").eqNullSafe(F.col("_kept")), "left_semi")


def mix_by_source(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents of sources below their target repeat, those of sources above it are left out in part."""
    return mixed_documents(docs)


def pack_into_batches(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The place of each document in the training batches, in the order of the mix; a loader takes the texts from the stage before by ``doc_id``."""
    return pack_batches(docs, order="mix_slot")


STAGES = [
    ("quality classifier", drop_low_quality),
    ("line dedup", drop_boilerplate_lines),
    ("near-duplicate removal", drop_near_copies),
    ("source mixing", mix_by_source),
    ("packing", pack_into_batches),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``."""
    docs, folder = read_table(spark, tables_dir, "documents"), shared_dir(spark, "corpus")
    for i, (_, stage) in enumerate(STAGES):
        result, path = stage(spark, docs, tables_dir), f"{folder}/{i}"
        result.write.parquet(path)
        docs = spark.read.schema(result.schema).parquet(path)
    return docs
