"""Column expressions and running totals that the corpus operators share.

The table of documents has ``doc_id`` (long), ``text``, ``lang``, ``source``
and ``n_chars``; operators read only the columns they need, so further columns
are either carried along untouched or ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: A word is a run of characters other than space, tab, line feed, vertical tab, form feed and carriage return.
WORD = r"[^\x20\x09-\x0D]+"
LAST_ID = 2**63 - 1


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def id_order(doc_id: Column) -> Column:
    """Ids as longs for comparing; a document without an id comes after all others."""
    return F.coalesce(doc_id.cast("long"), F.lit(LAST_ID))


def shard_bits(spark: SparkSession) -> int:
    """Bits that cut one group into at least as many pieces as the session has shuffle partitions."""
    return max(2, (int(spark.conf.get("spark.sql.shuffle.partitions")) - 1).bit_length())


def running_total(df: DataFrame, group: str, order: str, value: str, out: str) -> DataFrame:
    """Add ``out``: the sum of ``value`` over the rows of the same group that come earlier.

    ``order`` is a 64-bit hash, so its leading bits cut every group into even
    pieces: each piece is summed in its own window and the totals of the pieces
    before it are added.  A group that holds most rows is spread over as many
    tasks as any other data.  ``df`` is read twice: pass stored rows.
    """
    piece = F.shiftrightunsigned(F.col(order), 64 - shard_bits(df.sparkSession)).alias("_piece")
    cut = df.select("*", piece)
    before = Window.partitionBy(group, "_piece").orderBy(order, value).rowsBetween(Window.unboundedPreceding, -1)
    pieces = Window.partitionBy("_g").orderBy("_p").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (cut.groupBy(F.col(group).alias("_g"), F.col("_piece").alias("_p")).agg(F.sum(value).alias("_sum"))
               .select("_g", "_p", F.coalesce(F.sum("_sum").over(pieces), F.lit(0)).alias("_offset")))
    within = cut.withColumn("_within", F.coalesce(F.sum(value).over(before), F.lit(0)))
    joined = within.join(offsets, (F.col("_piece") == F.col("_p")) & F.col(group).eqNullSafe(F.col("_g")))
    return joined.withColumn(out, F.col("_offset") + F.col("_within")).drop("_piece", "_within", "_g", "_p", "_offset")
