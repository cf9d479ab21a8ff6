"""Linking comments to tickets by vector similarity within a block.

Exact top-k cosine search, laid out as a blocked matrix product: within each
block, comments and tickets are hashed into chunks of about ``chunk`` vectors,
every (comment chunk, ticket chunk) pair of a block meets in one cogroup, and
NumPy scores the pair tile by tile and keeps each comment's best ``k``.  A
final ranking over at most ``k`` candidates per ticket chunk gives the answer.

A vector is sent once for every chunk of the other side.  Chunks are therefore
as large as a task can hold, not as small as a product needs: a block has few
of them, and what is shuffled stays in proportion to the input until both sides
have many times ``chunk`` vectors.  No task holds more than two chunks, however
large a block is, and no pair of vectors is ever materialised as a row.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.broadcast import bounded_broadcast

CANDIDATES = "comment_id string, ticket_id string, cosine double"
#: Vectors of a chunk: about 25 MB at 32 components.
CHUNK = 1 << 17
#: Comments and tickets scored at once: 8 MB of products.
TILE = 512, 2048
#: Products of equal vectors may differ by rounding with their place in a tile; whatever is this close is scored again.
ROUNDING = 1e-9


def _usable_vectors(df: DataFrame) -> DataFrame:
    """Rows with a block and a vector other than zero."""
    vec = F.col("embedding")
    norm = F.aggregate(vec, F.lit(0.0).cast("double"), lambda acc, x: acc + x.cast("double") * x.cast("double"))
    return df.filter(F.col("block").isNotNull() & vec.isNotNull()).filter(norm > 0).select("entity_id", "kind", "block", "embedding")


def _units(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Ids in ascending order and their vectors, scaled to unit length."""
    table = table.select(["entity_id", "embedding"]).sort_by("entity_id").combine_chunks()
    flat = table["embedding"].combine_chunks().flatten().to_numpy(zero_copy_only=False).astype("float64")
    vectors = flat.reshape(table.num_rows, -1)
    return table["entity_id"].to_numpy(), vectors / np.sqrt((vectors * vectors).sum(axis=1, keepdims=True))


def _first_copies(vectors: np.ndarray, k: int) -> np.ndarray:
    """Places of the first ``k`` copies of each vector: later ones lose every tie to them."""
    _, group = np.unique(np.ascontiguousarray(vectors).view(f"V{vectors.shape[1] * 8}").ravel(), return_inverse=True)
    order = np.argsort(group, kind="stable")
    sorted_groups = group[order]
    nth = np.arange(len(order)) - np.searchsorted(sorted_groups, sorted_groups)
    return np.sort(order[nth < k])


def _best(comments: np.ndarray, tickets: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rows ``(comment, ticket, cosine)`` of the ``k`` best tickets of each comment, the earlier ticket first on ties."""
    row = ticket = np.empty(0, dtype="int64")
    score, bar = np.empty(0), np.full(len(comments), -np.inf)
    for start in range(0, len(tickets), TILE[1]):
        tile = tickets[start:start + TILE[1]]
        products = comments @ tile.T
        if np.isnan(products).any():
            products[np.isnan(products)] = -np.inf
        rows = np.flatnonzero(products.max(axis=1) >= bar - ROUNDING)
        if not len(rows):
            continue
        products = products[rows]
        if len(tile) >= k:
            bar[rows] = np.maximum(bar[rows], np.partition(products, -k, axis=1)[:, -k])
        r, t = np.nonzero(products >= bar[rows, None] - ROUNDING)
        r, t = rows[r], t + start
        row, ticket, score = np.concatenate([row, r]), np.concatenate([ticket, t]), np.concatenate([score, (comments[r] * tickets[t]).sum(axis=1)])
        order = np.lexsort((ticket, -score, row))
        row, ticket, score = row[order], ticket[order], score[order]
        nth = np.arange(len(row)) - np.searchsorted(row, row)
        row, ticket, score, nth = (x[nth < k] for x in (row, ticket, score, nth))
        full = nth == k - 1
        bar[row[full]] = np.fmax(bar[row[full]], score[full])
    return row, ticket, score


def _top_k_fn(k: int):
    def top_k(comments: pa.Table, tickets: pa.Table) -> pa.Table:
        found = []
        if comments.num_rows and tickets.num_rows:
            (cids, c), (tids, t) = _units(comments), _units(tickets)
            first = _first_copies(t, k)
            tids, t = tids[first], t[first]
            for start in range(0, len(c), TILE[0]):
                row, ticket, score = _best(c[start:start + TILE[0]], t, k)
                found.append((cids[start + row], tids[ticket], score))
        columns = [np.concatenate(x) for x in zip(*found)] if found else [[], [], []]
        return pa.table({"comment_id": pa.array(columns[0], pa.string()), "ticket_id": pa.array(columns[1], pa.string()),
                         "cosine": pa.array(columns[2], pa.float64())})
    return top_k


def link_by_embedding(vectors: DataFrame, k: int = 3, chunk: int = CHUNK) -> DataFrame:
    """The ``k`` most similar tickets of the same block for each comment."""
    usable = _usable_vectors(vectors)
    sizes = usable.groupBy("block", "kind").count()
    chunks = sizes.groupBy("block").agg(
        F.greatest(F.lit(1), F.ceil(F.max(F.when(F.col("kind") == "comment", F.col("count"))) / chunk)).alias("nc"),
        F.greatest(F.lit(1), F.ceil(F.max(F.when(F.col("kind") == "ticket", F.col("count"))) / chunk)).alias("nt"))
    usable = usable.join(bounded_broadcast(chunks), "block")
    own_chunk = lambda n: F.pmod(F.xxhash64("entity_id"), F.col(n)).cast("int")
    comments = (usable.filter(F.col("kind") == "comment")
                .select("block", "entity_id", "embedding", own_chunk("nc").alias("cc"),
                        F.explode(F.sequence(F.lit(0), F.col("nt").cast("int") - 1)).alias("tc")))
    tickets = (usable.filter(F.col("kind") == "ticket")
               .select("block", "entity_id", "embedding", own_chunk("nt").alias("tc"),
                       F.explode(F.sequence(F.lit(0), F.col("nc").cast("int") - 1)).alias("cc")))
    # Both sides come from the same scan; fresh aliases keep them distinct
    # inside the cogroup.  A pair of chunks is small to send but long to score,
    # so the number of tasks is given here instead of following from the size.
    pair, tasks = ["block", "cc", "tc"], 4 * vectors.sparkSession.sparkContext.defaultParallelism
    comments, tickets = (side.select(*[F.col(c).alias(c) for c in side.columns]).repartition(tasks, *pair) for side in (comments, tickets))
    candidates = (comments.groupBy(*pair).cogroup(tickets.groupBy(*pair))
                  .applyInArrow(_top_k_fn(k), CANDIDATES))
    w = Window.partitionBy("comment_id").orderBy(F.desc("cosine"), "ticket_id")
    return (candidates.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
            .select("comment_id", F.col("rank").cast("int"), "ticket_id", "cosine"))
