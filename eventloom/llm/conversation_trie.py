"""A prefix tree of conversations, built shard by shard from sorted matrices of turn ids.

Conversations that begin with the same turns share the nodes of these turns,
and with them the work of reading the turns when a model is trained on the tree.

Every turn becomes a 128-bit digest, so a conversation is a row of ids, padded
at its end.  Conversations are cut into ranges in the order of these rows.  In
a range the rows are sorted with NumPy; a node starts wherever a row differs
from the one before it in some column up to the node's own, and what a node
holds is a reduction over the rows from its start to the next.  Each range also
gets the last row before it and the first one behind it, so that it counts only
what starts or ends in it; nodes that reach over an edge then just add up.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventloom.llm.common import word_count
from eventloom.session import reliable_checkpoint

TURN_BYTES = 16
#: Columns of a matrix.  Longer conversations go on in the next one, which has only them, so padding stays small.
COLUMNS = 32
#: Turns of one range, about; a range is sorted in memory.
RANGE_TURNS = 2_000_000

SUMS = ["n_convs", "n_children", "n_leaves", "saved_tokens"]
#: ``key`` and ``parent_key`` name nodes that reach over the edge of a range; ``ends`` has the ids that end in the node there.
PART = ("range long, depth long, conv_id long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, "
        "ends_sha256 string, ends string, key binary, parent_key binary")


class Rows:
    """The conversations of a range in the order of their turns, with a row of the neighbouring ranges at either end."""

    def __init__(self, table: pa.Table):
        table = table.combine_chunks()
        self.conv = table["conv_id"].to_numpy()
        self.side = table["side"].to_numpy()
        self.paths = table["path"].to_pylist()
        self.length = np.array([len(p) // TURN_BYTES for p in self.paths], dtype=np.int64)
        self.first = np.concatenate([[0], np.cumsum(self.length)])
        digests = np.frombuffer(b"".join(self.paths), dtype=">u8").reshape(-1, 2)
        # One number for each distinct turn, from 1 and in the order of the digests; 0 is padding.
        by_digest = np.lexsort((digests[:, 1], digests[:, 0]))
        ordered = digests[by_digest]
        self.turn = np.empty(len(digests), dtype=np.int64)
        self.turn[by_digest] = 1 + np.cumsum(np.concatenate([[0], (ordered[1:] != ordered[:-1]).any(axis=1)])[:len(ordered)])
        words = table["words"].combine_chunks()
        self.words = words.flatten().to_numpy()
        self.order = self._sorted()

    def matrix(self, rows: np.ndarray, depth: int, values: np.ndarray) -> np.ndarray:
        """``values`` of the turns ``depth + 1`` to ``depth + COLUMNS`` of some rows, padded with 0."""
        at = depth + np.arange(COLUMNS)
        inside = at < self.length[rows][:, None]
        out = np.zeros(inside.shape, dtype=np.int64)
        out[inside] = values[(self.first[rows][:, None] + at)[inside]]
        return out

    def _sorted(self) -> np.ndarray:
        """Rows by their turns, then by side and id: the last columns are sorted first, and later sorts keep that order."""
        order = np.lexsort((self.conv, self.side))
        for depth in range(int(self.length.max(initial=0) - 1) // COLUMNS * COLUMNS, -1, -COLUMNS):
            longer = self.length[order] > depth
            rows = order[longer]
            turns = self.matrix(rows, depth, self.turn)
            order = np.concatenate([order[~longer], rows[np.lexsort(turns.T[::-1])]])
        return order


def _changes(rows: Rows) -> tuple[list[tuple[int, np.ndarray, np.ndarray]], np.ndarray]:
    """For each matrix its depth, places in the order and change masks; and how many turns each row shares with the one before it."""
    matrices, shared = [], np.zeros(len(rows.order), dtype=np.int64)
    changed = np.zeros(len(rows.order), dtype=bool)
    changed[:1] = True
    for depth in range(0, int(rows.length.max(initial=0)), COLUMNS):
        places = np.flatnonzero(rows.length[rows.order] > depth)
        now = rows.matrix(rows.order[places], depth, rows.turn)
        before = rows.matrix(rows.order[places - 1], depth, rows.turn)
        mask = now != before
        mask[:, 0] |= changed[places]
        mask = np.logical_or.accumulate(mask, axis=1)
        changed[places] = mask[:, -1]
        shared[places] += (~mask & (now > 0)).sum(axis=1)
        matrices.append((depth, places, mask))
    return matrices, shared


def _keys(path: bytes, depth: int) -> list[bytes]:
    """A digest of the first 0, 1, ... ``depth`` turns of a row: the name of these nodes in every range."""
    sofar, out = hashlib.blake2b(digest_size=TURN_BYTES), []
    for d in range(depth + 1):
        out.append(sofar.copy().digest())
        sofar.update(path[d * TURN_BYTES:(d + 1) * TURN_BYTES])
    return out


def _nodes(table: pa.Table) -> Iterator[dict[str, np.ndarray | list]]:
    """The nodes of one range, depth by depth from the deepest, each with what this range adds to it."""
    rows = Rows(table)
    matrices, shared = _changes(rows)
    own = np.flatnonzero(rows.side[rows.order] == 0)
    lo, hi = int(own[0]), int(own[-1]) + 1
    conv, length = rows.conv[rows.order], rows.length[rows.order]
    # Nodes down to these depths began in an earlier range, or go on in a later one; the root always does if there is one.
    from_before, to_next = (int(shared[lo]) if lo else -1), (int(shared[hi]) if hi < len(conv) else -1)
    before, behind = _keys(rows.paths[rows.order[lo]], from_before), _keys(rows.paths[rows.order[hi - 1]], to_next)
    # A row ends in a childless node, and is the last to do so, if the next one doesn't begin with all its turns.
    last_here = np.ones(len(conv), dtype=np.int64)
    last_here[:-1] = shared[1:] < length[:-1]

    saved = np.zeros(len(conv), dtype=np.int64)
    below = None
    for d in range(int(length[lo:hi].max()), -1, -1):
        if d:
            depth, places, mask = matrices[(d - 1) // COLUMNS]
            column = d - 1 - depth
            here = (length[places] >= d) & (places >= lo) & (places < hi)
            at, new = places[here], mask[here, column]
            turn = rows.first[rows.order[at]] + d - 1
            saved[at] += np.where(new, 0, rows.words[turn])
        else:
            at, new = np.arange(lo, hi), np.zeros(hi - lo, dtype=bool)
            new[0] = lo == 0
        starts = new.copy()
        starts[0] = True
        starts = np.flatnonzero(starts)
        n = len(starts)
        keys = [None] * n
        if d <= to_next:
            keys[-1] = behind[d]
        if d <= from_before:
            keys[0] = before[d]
        smallest = np.minimum.reduceat(conv[at], starts)
        ends = np.flatnonzero(length[at] == d)
        texts = [""] * n
        if len(ends):
            holder = np.searchsorted(starts, ends, side="right") - 1
            cuts = np.flatnonzero(np.diff(holder)) + 1
            for node, ids in zip(holder[np.concatenate([[0], cuts])].tolist(), np.split(conv[at[ends]], cuts), strict=True):
                texts[node] = ",".join(map(str, ids.tolist()))
        children = np.zeros(n, dtype=np.int64)
        if below is not None:
            parent = np.searchsorted(at[starts], below["at"], side="right") - 1
            np.add.at(children, parent, below.pop("new"))
            below.pop("at")
            yield {**below, "parent_conv_id": smallest[parent], "parent_key": [keys[p] for p in parent.tolist()]}
        below = {"at": at[starts], "new": new[starts].astype(np.int64), "depth": np.full(n, d), "conv_id": smallest,
                 "n_convs": np.diff(np.append(starts, len(at))), "n_children": children,
                 "n_leaves": np.add.reduceat(last_here[at], starts), "saved_tokens": np.add.reduceat(saved[at], starts),
                 "ends_sha256": [None if k else hashlib.sha256(t.encode()).hexdigest() for k, t in zip(keys, texts, strict=True)],
                 "ends": [t if k else None for k, t in zip(keys, texts, strict=True)], "key": keys}
    yield {**{k: v for k, v in below.items() if k not in ("at", "new")}, "parent_conv_id": [None] * n, "parent_key": [None] * n}


def _range_nodes(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
    schema = pa.schema([("range", pa.int64()), ("depth", pa.int64()), ("conv_id", pa.int64()), ("parent_conv_id", pa.int64()),
                        *[(c, pa.int64()) for c in SUMS], ("ends_sha256", pa.string()), ("ends", pa.string()), ("key", pa.binary()), ("parent_key", pa.binary())])
    parts = [pa.table({"range": pa.repeat(key[0], len(nodes["depth"])), **nodes}).select(schema.names).cast(schema) for nodes in _nodes(table)]
    return pa.concat_tables(parts)


def _digests_in_order(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One digest for each key over its texts, joined by commas; rows come sorted, and only the open digest is held."""
    key, digest, empty = None, None, True
    for batch in batches:
        for new, text in zip(batch["key"].to_pylist(), batch["ends"].to_pylist(), strict=True):
            if new != key:
                if digest:
                    yield pa.RecordBatch.from_pydict({"key": [key], "ends_sha256": [digest.hexdigest()]}, pa.schema([("key", pa.binary()), ("ends_sha256", pa.string())]))
                key, digest, empty = new, hashlib.sha256(), True
            if text:
                digest.update((text if empty else "," + text).encode())
                empty = False
    if digest:
        yield pa.RecordBatch.from_pydict({"key": [key], "ends_sha256": [digest.hexdigest()]}, pa.schema([("key", pa.binary()), ("ends_sha256", pa.string())]))


def turn_paths(turns: DataFrame) -> DataFrame:
    """``conv_id, path, words``: the digests of a conversation's turns end to end, and the number of words of each.

    Turns are ordered by ``turn`` with nulls first, then by role and a hash of
    the text; a null role or text is an empty one.  Rows without ``conv_id``
    belong to no conversation and are left out.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    digest = F.unhex(F.md5(F.concat(F.char_length(role), F.lit(":"), role, text)))
    rows = turns.filter(F.col("conv_id").isNotNull()).select(
        F.col("conv_id").cast("long"), F.struct("turn", role.alias("role"), F.xxhash64(text).alias("text"), digest.alias("digest"), word_count(text).alias("n")).alias("t"))
    convs = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("t"))
    return convs.select("conv_id", F.col("t.digest").alias("path"), F.col("t.n").alias("words"))


def prefix_trie(conversations: DataFrame) -> DataFrame:
    """The nodes over ``conv_id, path, words``, one row each.

    ``path`` (an array of digests) and ``words`` have an entry for each turn,
    see ``turn_paths``; ids are unique.
    ``conv_id`` is the smallest id whose conversation begins with the node's
    turns and ``depth`` their number; with ``parent_conv_id`` of the node above
    they name a node.  ``n_convs, n_children, n_leaves`` count conversations,
    children and childless nodes below.  ``saved_tokens`` are the words of the
    subtree that needn't be read again because conversations share them.
    ``ends_sha256`` is the digest of the ids that end in the node, in ascending
    order and joined by commas.

    A conversation without turns ends in the root.  An empty table gives no
    rows.  A digest over many ids can't be worked out in parts, so the ids that
    end in one node go through one task at last, as text in pieces and with
    constant memory; everything else of a node adds up.
    """
    session = conversations.sparkSession
    rows = reliable_checkpoint(conversations.select("conv_id", F.array_join(F.transform("path", F.hex), "").alias("path"), "words"))
    n = max(int(session.conf.get("spark.sql.shuffle.partitions")), -(-(rows.agg(F.sum(F.size("words") + 1)).first()[0] or 0) // RANGE_TURNS))
    ranges = reliable_checkpoint(rows.repartitionByRange(n, "path", "conv_id").select(
        F.spark_partition_id().cast("long").alias("range"), F.lit(0).alias("side"), "conv_id", F.unhex("path").alias("path"), "words"))

    # The last row of the range before and the first of the one behind; one row for each range crosses here.
    place = F.struct("path", "conv_id", "words")
    edges = ranges.groupBy("range").agg(F.min(place).alias("first"), F.max(place).alias("last"))
    in_order = Window.orderBy("range")
    edges = edges.select("range", F.lag("last").over(in_order).alias("before"), F.lead("first").over(in_order).alias("behind"))
    neighbours = edges.select("range", F.explode(F.array(
        F.struct(F.lit(-1).alias("side"), F.col("before").alias("r")), F.struct(F.lit(1).alias("side"), F.col("behind").alias("r")))).alias("e"))
    neighbours = neighbours.filter("e.r is not null").select("range", "e.side", "e.r.conv_id", "e.r.path", "e.r.words")
    parts = reliable_checkpoint(ranges.unionByName(neighbours).groupBy("range").applyInArrow(_range_nodes, PART))

    over_edges = parts.filter("key is not null")
    digests = (over_edges.select("key", "range", "ends").repartition("key").sortWithinPartitions("key", "range")
               .mapInArrow(_digests_in_order, "key binary, ends_sha256 string"))
    joined = over_edges.groupBy("key").agg(F.min("depth").alias("depth"), F.min("conv_id").alias("conv_id"), F.max("parent_key").alias("parent_key"),
                                           *[F.sum(c).alias(c) for c in SUMS])
    joined = reliable_checkpoint(joined.join(digests, "key"))
    # Each range gets the ids of its own few nodes that reach over an edge, so their many children don't meet in one task.
    names = over_edges.select("range", F.col("key").alias("parent_key")).join(joined.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("_id")), "parent_key")
    columns = ["conv_id", "depth", "parent_conv_id", *SUMS, "ends_sha256"]
    inside = parts.filter("key is null")
    below_edge = inside.filter("parent_key is not null").join(names, ["range", "parent_key"]).withColumn("parent_conv_id", F.col("_id"))
    upper = joined.join(joined.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("parent_conv_id")), "parent_key", "left")
    return (inside.filter("parent_key is null").select(*columns).unionByName(below_edge.select(*columns)).unionByName(upper.select(*columns)))
