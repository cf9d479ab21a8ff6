"""A manifest of a table of documents as Merkle trees: one per source, and one over the sources.

Every document is a leaf.  Sixteen neighbours make one node of the next level,
until one digest stands for a whole source and one for the whole table.  Blocks
of aligned subtrees are the unit of storage and of work.  Inside a block the
digests lie in van Emde Boas order: the tree is cut at half its height, the
upper part comes first and the lower subtrees follow, each laid out the same
way, so that a way from a leaf to the root touches few stretches of memory
whatever the cache.  The roots of the blocks are the leaves of the blocks above.

With the manifest, one document can be checked with the digests beside its way
to the root, without reading any other document.
"""

from __future__ import annotations

import hashlib
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventloom.session import reliable_checkpoint

FAN_OUT = 16
#: Levels of hashing in one block: a block has up to 16**2 leaves.
HEIGHT = 2
BLOCK = FAN_OUT**HEIGHT
DIGEST = 32
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


def leaf_digest(*values: Column | str) -> Column:
    """SHA-256 over the values, each as its length in UTF-8 bytes, a colon and the value; a null is a dash."""
    texts = [(F.col(v) if isinstance(v, str) else v).cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


# -- layout of a block ------------------------------------------------------------

def _size(levels: int) -> int:
    return (FAN_OUT**levels - 1) // (FAN_OUT - 1)


@lru_cache
def addresses(levels: int) -> list[np.ndarray]:
    """Where the nodes of a full tree lie: for each depth from the root, the places from left to right."""
    if levels == 1:
        return [np.zeros(1, dtype=np.int64)]
    top = levels // 2
    below = _size(top) + _size(levels - top) * np.arange(FAN_OUT**top)
    return addresses(top) + [(below[:, None] + inner).ravel() for inner in addresses(levels - top)]


def widths(leaves: int, of_tree: int) -> list[int]:
    """Nodes at each depth of a block, root first.

    A block that holds its whole tree stops as soon as one node is left; any
    other one is hashed over its full height, as its neighbours are.
    """
    out = [leaves]
    while len(out) <= HEIGHT and (out[-1] > 1 or of_tree > BLOCK):
        out.append(-(-out[-1] // FAN_OUT))
    return out[::-1]


def _sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


@F.pandas_udf(T.BinaryType())
def laid_out(leaves: pd.Series, of_tree: pd.Series) -> pd.Series:
    """All nodes over the leaves of a block, in van Emde Boas order."""
    blocks = []
    for row, n in zip(leaves, of_tree, strict=True):
        row = list(row)
        counts = widths(len(row), n)
        places = addresses(len(counts))
        nodes = np.zeros((1 + max(int(p[:c].max()) for p, c in zip(places, counts, strict=True)), DIGEST), dtype=np.uint8)
        for depth in range(len(counts) - 1, -1, -1):
            nodes[places[depth][:len(row)]] = np.frombuffer(bytes.fromhex("".join(row)), dtype=np.uint8).reshape(-1, DIGEST)
            row = [_sha("".join(row[i:i + FAN_OUT])) for i in range(0, len(row), FAN_OUT)]
        blocks.append(nodes.tobytes())
    return pd.Series(blocks, dtype=object)


def _ways(nodes: bytes, leaves: int, of_tree: int) -> list[list[str]]:
    """For each leaf of a block, the digests left and right of its way up, level by level: ``[left, right, left, ...]``."""
    counts, data = widths(leaves, of_tree), np.frombuffer(nodes, dtype=np.uint8).reshape(-1, DIGEST)
    places, ways, hexes = addresses(len(counts)), [[] for _ in range(leaves)], 2 * DIGEST
    for up, depth in enumerate(range(len(counts) - 1, 0, -1)):
        level, step = data[places[depth][:counts[depth]]].tobytes().hex(), FAN_OUT**up
        for leaf, way in enumerate(ways):
            at = leaf // step
            run = at - at % FAN_OUT
            way += level[run * hexes:at * hexes], level[(at + 1) * hexes:(run + FAN_OUT) * hexes]
    return ways


@F.pandas_udf(T.ArrayType(T.ArrayType(T.StringType())))
def ways_below(nodes: pd.Series, leaves: pd.Series, of_tree: pd.Series, above: pd.Series) -> pd.Series:
    """The ways from each leaf of a block to the end of the way ``above`` its root."""
    return pd.Series([[way + list(rest) for way in _ways(*block)] for *block, rest in zip(nodes, leaves, of_tree, above, strict=True)], dtype=object)


@F.pandas_udf(T.ArrayType(T.StructType([T.StructField("proof", T.StringType()), T.StructField("folded", T.StringType())])))
def folded(nodes: pd.Series, leaves: pd.Series, of_tree: pd.Series, above: pd.Series) -> pd.Series:
    """For each leaf to check: a digest of the digests beside its way, and the root that it leads to with them."""
    out = []
    for data, checked, n, rest in zip(nodes, leaves, of_tree, above, strict=True):
        rest, ends, answers = list(rest), {}, []
        for node, way in zip(checked, _ways(data, len(checked), n), strict=True):
            proof = _sha("".join(way) + "".join(rest))
            for i in range(0, len(way), 2):
                node = _sha(way[i] + node + way[i + 1])
            if node not in ends:
                end = node
                for i in range(0, len(rest), 2):
                    end = _sha(rest[i] + end + rest[i + 1])
                ends[node] = end
            answers.append({"proof": proof, "folded": ends[node]})
        out.append(answers)
    return pd.Series(out, dtype=object)


# -- trees --------------------------------------------------------------------------

def numbered(rows: DataFrame, order: list[str]) -> DataFrame:
    """Add ``pos``, the place of a row in its ``tree`` by ``order`` from 0, and ``of_tree``, how many rows that has.

    Rows are range-partitioned, so a tree that holds most rows is ordered by
    many tasks; only one number for each tree and partition crosses them.
    """
    n = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    placed = reliable_checkpoint(rows.repartitionByRange(n, "tree", *order).sortWithinPartitions("tree", *order)
                                 .select("*", F.spark_partition_id().alias("_part"), F.monotonically_increasing_id().alias("_row")))
    parts = placed.groupBy("tree", "_part").agg(F.min("_row").alias("_first"), F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy("tree").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("tree", "_part", (F.coalesce(F.sum("_n").over(earlier), F.lit(0)) - F.col("_first")).alias("_shift"),
                         F.sum("_n").over(Window.partitionBy("tree")).alias("of_tree"))
    return placed.join(parts, ["tree", "_part"]).withColumn("pos", F.col("_row") + F.col("_shift")).drop("_part", "_row", "_shift")


def _gathered(rows: DataFrame, *columns: str) -> DataFrame:
    """The rows of each block in order, as one array for each column; a block has at most ``BLOCK`` rows."""
    items = F.sort_array(F.collect_list(F.struct("pos", *columns)))
    blocks = rows.groupBy("tree", "of_tree", F.floor(F.col("pos") / BLOCK).alias("block")).agg(items.alias("_items"))
    return blocks.select("tree", "of_tree", "block", *[F.col("_items")[c].alias(c) for c in columns])


def stored_levels(rows: DataFrame) -> list[DataFrame]:
    """The blocks over ``tree, pos, of_tree, digest``: first those over the rows, then those over their roots, and so on.

    Each level is stored and has ``tree, of_tree, block, leaves, nodes, root``.
    """
    levels = []
    while not levels or not rows.isEmpty():
        blocks = _gathered(rows, "digest").withColumn("nodes", laid_out("digest", "of_tree"))
        levels.append(reliable_checkpoint(blocks.select(
            "tree", "of_tree", "block", F.size("digest").alias("leaves"), "nodes", F.lower(F.hex(F.substring("nodes", 1, DIGEST))).alias("root"))))
        rows = levels[-1].filter(F.col("of_tree") > BLOCK).select(
            "tree", F.col("block").alias("pos"), F.ceil(F.col("of_tree") / BLOCK).alias("of_tree"), F.col("root").alias("digest"))
    return levels


def tree_roots(levels: list[DataFrame]) -> DataFrame:
    """``tree, digest``: the root of each tree."""
    tops = [level.filter(F.col("of_tree") <= BLOCK).select("tree", F.col("root").alias("digest")) for level in levels]
    for more in tops[1:]:
        tops[0] = tops[0].unionByName(more)
    return tops[0]


def with_ways(levels: list[DataFrame], above_trees: DataFrame) -> DataFrame:
    """The lowest blocks with ``above``: the way on from their roots, which ends with the one ``above_trees`` has for the tree."""
    known = None
    for level in reversed(levels):
        blocks = level.filter(F.col("of_tree") <= BLOCK).join(above_trees, "tree")
        if known is not None:
            blocks = blocks.unionByName(level.filter(F.col("of_tree") > BLOCK).join(known, ["tree", "block"]))
        known = (blocks.select("tree", F.col("block").alias("_upper"), F.posexplode(ways_below("nodes", "leaves", "of_tree", "above")).alias("_i", "above"))
                 .select("tree", (F.col("_upper") * BLOCK + F.col("_i")).alias("block"), "above"))
    return blocks


def merkle_manifest(docs: DataFrame) -> DataFrame:
    """One row per document: ``doc_id, leaf, subroot, root, proof_sha256, folded_root, verified``.

    ``leaf`` is the digest of the document's fields, ``subroot`` that of its
    source, ``root`` that of the table.  ``folded_root`` is worked out from the
    leaf and the digests beside its way alone; ``proof_sha256`` is the digest of
    those, from the leaf's neighbours up and from left to right.  ``verified``
    says whether it is the root.

    To check other copies of the documents against the manifest, pass in
    ``docs`` a column ``checked_leaf`` with their digests (see ``leaf_digest``).

    A null source is a source of its own and comes first; an empty one is
    another.  Documents of a source are ordered by id, rows without one first,
    rows that share an id by their digests; repeated rows are leaves of their
    own.  Null fields differ from empty ones.  An empty table gives no rows.
    Columns other than those of ``FIELDS`` and ``checked_leaf`` are ignored.
    """
    leaf = leaf_digest(*FIELDS)
    checked = F.col("checked_leaf") if "checked_leaf" in docs.columns else F.lit(None).cast("string")
    # The texts are read here and never again.  "=" sets sources apart from the null one and keeps their order.
    leaves = reliable_checkpoint(docs.select(
        "doc_id", F.coalesce(F.concat(F.lit("="), "source"), F.lit("")).alias("tree"), leaf.alias("digest"), checked.alias("checked")))
    leaves = reliable_checkpoint(numbered(leaves.withColumn("checked", F.coalesce("checked", "digest")), ["doc_id", "digest", "checked"]))
    levels = stored_levels(leaves)
    subroots = tree_roots(levels)

    sources = reliable_checkpoint(numbered(subroots.select(F.lit("all").alias("tree"), F.col("tree").alias("of"), "digest"), ["of"]))
    upper = stored_levels(sources)
    root = tree_roots(upper).first()
    end = sources.select("tree").distinct().withColumn("above", F.array().cast("array<string>"))
    tops = with_ways(upper, end)
    to_root = (tops.select(F.col("block").alias("_upper"), F.posexplode(ways_below("nodes", "leaves", "of_tree", "above")).alias("_i", "above"))
               .select((F.col("_upper") * BLOCK + F.col("_i")).alias("pos"), "above"))
    above_trees = sources.join(to_root, "pos").select(F.col("of").alias("tree"), "above")

    documents = _gathered(leaves, "doc_id", "digest", "checked").join(with_ways(levels, above_trees).drop("of_tree", "leaves", "root"), ["tree", "block"])
    ends = documents.select("tree", F.arrays_zip("doc_id", "digest", folded("nodes", "checked", "of_tree", "above").alias("end")).alias("_rows"))
    rows = ends.join(subroots.withColumnRenamed("digest", "subroot"), "tree").select("subroot", F.inline("_rows"))
    return rows.select("doc_id", F.col("digest").alias("leaf"), "subroot", F.lit(root and root["digest"]).cast("string").alias("root"),
                       F.col("end.proof").alias("proof_sha256"), F.col("end.folded").alias("folded_root"),
                       (F.col("end.folded") == F.lit(root and root["digest"])).alias("verified"))
