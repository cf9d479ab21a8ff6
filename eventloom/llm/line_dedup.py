"""Removal of lines that an earlier document already has.

Boilerplate (menus, licence notes, cookie banners) repeats line by line.  Only
line hashes are exchanged: they are range-partitioned and sorted by document
and position, so the first holder of each line comes first in its run and all
later ones can go.  What returns to the documents is a bitmap of their lines.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventloom.llm.common import id_order, shard_bits
from eventloom.session import reliable_checkpoint

BLANKS = " \t\n\x0b\f\r"


def line_key(line: Column) -> Column:
    """The line without blanks at its ends and with A-Z in lower case."""
    return F.translate(F.btrim(line, F.lit(BLANKS)), string.ascii_uppercase, string.ascii_lowercase)


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def repeated_line_bitmaps(docs: DataFrame, min_chars: int = 10) -> DataFrame:
    """``_id, _text_hash, _dropped``: per document with repeated lines, the numbers of its 64-line groups
    with the bits of the lines to drop.  Groups without such lines are left out."""
    spark = docs.sparkSession
    id_, pieces = id_order(F.col("doc_id")), 2 ** shard_bits(spark)
    # The text is hashed before it is taken apart, once and not for every line.
    lines = (docs.select(id_.alias("_id"), F.xxhash64("text").alias("_text_hash"), "text")
             .select("_id", "_text_hash", F.posexplode(_lines(F.col("text"))).alias("_pos", "_line"))
             .select("_id", "_text_hash", "_pos", line_key(F.col("_line")).alias("_key"))
             .filter(F.length("_key") >= min_chars)
             .select("_id", "_text_hash", "_pos", F.xxhash64("_key").alias("_h"), F.hash("_key").alias("_h2"),
                     F.pmod(F.hash("_id"), F.lit(pieces)).alias("_piece")))
    # A line that very many documents share is cut into pieces by document, each with its own first holder ...
    run = Window.partitionBy("_h", "_h2", "_piece").orderBy("_id", "_pos")
    runs = reliable_checkpoint(
        lines.repartitionByRange(int(spark.conf.get("spark.sql.shuffle.partitions")), "_h", "_piece")
        .withColumn("_first", F.first("_id").over(run)))
    later = runs.filter(F.col("_id") > F.col("_first"))
    # ... and then the first holders of the pieces are compared with each other.
    heads = (runs.filter(F.col("_id") == F.col("_first"))
             .withColumn("_first", F.first("_id").over(Window.partitionBy("_h", "_h2").orderBy("_id", "_pos")))
             .filter(F.col("_id") > F.col("_first")))
    bit = F.expr("shiftleft(1L, _pos % 64)")
    return (later.unionByName(heads)
            .groupBy("_id", "_text_hash", F.expr("_pos div 64").cast("int").alias("_group")).agg(F.bit_or(bit).alias("_bits"))
            .groupBy("_id", "_text_hash").agg(F.collect_list(F.struct("_group", "_bits")).alias("_dropped")))


def _places(dropped: str) -> Column:
    """The line numbers that the bits of a document's groups stand for."""
    def of_group(group: Column) -> Column:
        places = F.sequence(group["_group"] * 64, group["_group"] * 64 + 63)
        return F.filter(places, lambda i: F.call_function("shiftleft", F.lit(1).cast("long"), i % 64).bitwiseAND(group["_bits"]) != 0)
    return F.flatten(F.transform(dropped, of_group))


def drop_repeated_lines(docs: DataFrame, min_chars: int = 10) -> DataFrame:
    """The documents with ``text`` cut to the lines that stay, plus ``n_lines`` and ``n_dropped``.

    A line of at least ``min_chars`` characters stays only in the document with
    the smallest id that has it, there as often as it occurs; case of A-Z and
    blanks at the ends don't count.  Shorter lines always stay.  A null text is
    one empty line.  Rows without an id count as one last document.  Repeated
    rows are one document and keep the same lines.  Other columns stay as they
    are, except ones named ``n_lines`` or ``n_dropped``, which are replaced.
    """
    bitmaps = repeated_line_bitmaps(docs, min_chars)
    rows = docs.select(F.struct("*").alias("_doc"), id_order(F.col("doc_id")).alias("_id"), F.xxhash64("text").alias("_text_hash"), "text")
    joined = (rows.join(bitmaps, ["_id", "_text_hash"], "left")
              .select("_doc", _lines(F.col("text")).alias("_lines"), F.coalesce(_places("_dropped"), F.array().cast("array<int>")).alias("_gone")))
    stay = F.array_except(F.sequence(F.lit(0), F.size("_lines") - 1), "_gone")
    kept = F.when(F.size("_gone") == 0, F.col("_lines")).otherwise(F.transform(stay, lambda i: F.get("_lines", i)))
    return joined.select(
        *[F.array_join(kept, "\n").alias("text") if c == "text" else F.col("_doc")[c].alias(c) for c in docs.columns if c not in ("n_lines", "n_dropped")],
        F.size("_lines").cast("long").alias("n_lines"), F.size("_gone").cast("long").alias("n_dropped"))
