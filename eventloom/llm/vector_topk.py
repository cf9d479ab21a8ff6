"""Exact top-k search by inner product, term at a time.

Queries are sparse rows of weighted terms.  In a block of candidates each term
has a posting list; a query scatters its weight times the postings into a dense
array of scores, term after term, and the best of that array go on.  Every
candidate is scored, so the result is exact.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

QUERY_BLOCK, CANDIDATE_BLOCK, ROWS_AT_ONCE = 4096, 65_536, 64


def quantized(vectors: DataFrame, id_col: str, vector_col: str, scale: int = 1024) -> DataFrame:
    """``_id, _weights``: components as ``floor(scale * x)``; rows without an id or with a null, missing or
    non-finite component are left out."""
    sound = F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return (vectors.filter(F.col(id_col).isNotNull() & F.col(vector_col).isNotNull()).filter(sound)
            .select(F.col(id_col).cast("long").alias("_id"),
                    F.transform(vector_col, lambda x: F.floor(x.cast("double") * scale).cast("long")).alias("_weights")))


def _postings(rows: pa.Table) -> tuple[np.ndarray, dict[int, tuple[np.ndarray, np.ndarray]]]:
    """Ids in ascending order, and for each term the rows that have it with their weights."""
    rows = rows.sort_by("_id").combine_chunks()
    weights = rows["_weights"].combine_chunks()
    lengths = np.diff(weights.offsets.to_numpy())
    values, row = weights.flatten().to_numpy(), np.repeat(np.arange(len(rows)), lengths)
    term = np.arange(len(values)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    order = np.argsort(term, kind="stable")
    order = order[values[order] != 0]
    terms, starts = np.unique(term[order], return_index=True)
    return rows["_id"].to_numpy(), {int(t): (row[part], values[part]) for t, part in zip(terms, np.split(order, starts[1:]), strict=True)} if len(order) else {}


def _best(k: int):
    def run(queries: pa.Table, candidates: pa.Table) -> pa.Table:
        found = []
        if len(queries) and len(candidates):
            ids, postings = _postings(candidates)
            for at in range(0, len(queries), ROWS_AT_ONCE):
                query_ids, terms = _postings(queries.slice(at, ROWS_AT_ONCE))
                scores = np.zeros((len(query_ids), len(ids)), dtype=np.int64)
                for term, (rows, weights) in terms.items():
                    if term in postings:
                        holders, values = postings[term]
                        if len(holders) == len(ids):
                            for row, weight in zip(rows, weights, strict=True):
                                scores[row] += weight * values
                        else:
                            for row, weight in zip(rows, weights, strict=True):
                                scores[row, holders] += weight * values
                for query, row in zip(query_ids, scores, strict=True):
                    other = np.flatnonzero(ids != query)
                    row = row[other]
                    if len(row) > k:
                        least = np.partition(row, len(row) - k)[len(row) - k]
                        above, level = np.flatnonzero(row > least), np.flatnonzero(row == least)
                        part = np.concatenate([above, level[:k - len(above)]])
                    else:
                        part = np.arange(len(row))
                    found.append((np.full(len(part), query), ids[other[part]], row[part]))
        columns = [np.concatenate(c) for c in zip(*found, strict=True)] if found else [np.empty(0, dtype=np.int64)] * 3
        return pa.table(columns, names=["query_id", "vec_id", "score"])
    return run


def top_k(queries: DataFrame, candidates: DataFrame, k: int = 10) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` candidates with the largest integer inner product for each query.

    Both tables have ``_id`` and ``_weights`` (see ``quantized``).  Ties go to the
    smaller id.  A candidate with the query's own id is left out; ids that occur
    more than once are scored row by row.  Vectors of other lengths are compared
    over the components that both have.  With fewer candidates all are returned,
    and an empty side gives an empty result.  Queries and candidates meet block
    by block; within a block only ``k`` rows for each query go on.
    """
    session = queries.sparkSession
    n_queries = max(1, -(-queries.count() // QUERY_BLOCK))
    n_candidates = max(int(session.conf.get("spark.sql.shuffle.partitions")), -(-candidates.count() // CANDIDATE_BLOCK))

    def dealt(rows: DataFrame, own: str, n_own: int, other: str, n_other: int) -> DataFrame:
        return rows.select("_id", "_weights", F.pmod(F.xxhash64("_id"), F.lit(n_own)).cast("int").alias(own),
                           F.explode(F.sequence(F.lit(0), F.lit(n_other - 1))).alias(other))

    left = dealt(queries, "_q", n_queries, "_c", n_candidates).groupBy("_q", "_c")
    right = dealt(candidates, "_c", n_candidates, "_q", n_queries).select("_id", "_weights", "_q", "_c").groupBy("_q", "_c")
    best = left.cogroup(right).applyInArrow(_best(k), "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return best.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
