"""Shards of bounded size by extendible hashing.

Documents are placed by the leading bits of a hash of their id.  A bucket over
the byte limit splits on one more bit, the others stay as they are, so the
shards of a corpus that grows are split one by one and never dealt anew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventloom.session import reliable_checkpoint

MAX_DEPTH = 62


def _prefix(value: str, bits: int):
    return F.shiftrightunsigned(F.col(value), 64 - bits) if bits else F.lit(0).cast("long")


def shard_directory(sizes: DataFrame, max_bytes: int) -> tuple[DataFrame, int]:
    """The directory (``entry, depth, shard_bytes``) and its number of bits.

    ``sizes`` has ``_hash`` and ``n_bytes``.  Every non-empty entry of the
    directory points to the shortest prefix whose documents fit the limit.
    """
    total = sizes.agg(F.sum("n_bytes")).first()[0] or 0
    bits = min(MAX_DEPTH, max(1, (total // max_bytes).bit_length() + 1))
    while True:
        entries = reliable_checkpoint(sizes.groupBy(_prefix("_hash", bits).alias("entry")).agg(
            F.sum("n_bytes").alias("n_bytes"), (F.min("_hash") != F.max("_hash")).alias("divisible")))
        if bits == MAX_DEPTH or entries.filter((F.col("n_bytes") > max_bytes) & F.col("divisible")).isEmpty():
            break
        bits = min(MAX_DEPTH, bits + 2)
    above = (entries.select("entry", "n_bytes", F.explode(F.sequence(F.lit(0), F.lit(bits))).alias("depth"))
             .withColumn("node", F.expr(f"shiftright(entry, {bits} - depth)")))
    nodes = above.groupBy("depth", "node").agg(F.sum("n_bytes").alias("node_bytes"))
    fits = (F.col("node_bytes") <= max_bytes) | (F.col("depth") == bits)
    chosen = (above.join(nodes, ["depth", "node"]).filter(fits).groupBy("entry")
              .agg(F.min(F.struct("depth", "node_bytes")).alias("_leaf")))
    return chosen.select("entry", "_leaf.depth", F.col("_leaf.node_bytes").alias("shard_bytes")), bits


def assign_shards(docs: DataFrame, max_bytes: int = 64 * 2**20) -> DataFrame:
    """One row per document: ``doc_id, n_bytes, shard, depth, shard_bytes``.

    ``shard`` is the hash prefix as a string of ``depth`` bits (empty when one
    shard holds everything).  The texts of a shard have at most ``max_bytes``
    bytes of UTF-8, unless a single id is larger by itself; such a shard has
    only that id, and ``shard_bytes`` shows its size.  Null texts have no bytes.
    Rows with the same id, or without one, stay together.
    """
    sizes = reliable_checkpoint(docs.select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), F.xxhash64("doc_id").alias("_hash")))
    directory, bits = shard_directory(sizes, max_bytes)
    name = F.expr(f"substring(lpad(bin(entry), {bits}, '0'), 1, depth)")
    return (sizes.withColumn("entry", _prefix("_hash", bits)).join(directory, "entry")
            .select("doc_id", "n_bytes", name.alias("shard"), "depth", "shard_bytes"))


def write_shards(docs: DataFrame, path: str, max_bytes: int = 64 * 2**20) -> None:
    """Write the documents to ``path``, one folder ``shard=<bits>`` for each shard."""
    shards = assign_shards(docs, max_bytes).select(F.col("doc_id").alias("_id"), F.concat(F.lit("b"), "shard").alias("shard")).distinct()
    (docs.drop("shard").join(shards, F.col("doc_id").eqNullSafe(F.col("_id"))).drop("_id")
     .repartition("shard").write.partitionBy("shard").parquet(path))
