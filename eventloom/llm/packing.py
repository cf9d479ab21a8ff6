"""Length buckets with the least padding, and batches of a fixed token budget inside them.

A training batch is a rectangle: every sequence is padded to the longest one.
Sorting documents into a few length buckets keeps that padding small.  The
bucket limits come from an exact dynamic programme over the histogram of all
lengths, and each bucket is cut into batches that fill the token budget.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventloom.llm.common import running_total, word_count
from eventloom.session import reliable_checkpoint

def length_histogram(lengths: DataFrame) -> list[tuple[int, int]]:
    """(length, documents), ascending: a row for every length that occurs, so at most as many as the longest text has words."""
    return [(max(1, r["n_tokens"]), r["count"]) for r in lengths.groupBy("n_tokens").count().orderBy("n_tokens").collect()]


def bucket_limits(histogram: list[tuple[int, int]], n_buckets: int) -> list[int]:
    """The limits of at most ``n_buckets`` buckets that give the fewest padded tokens in all.

    A bucket over the lengths i..j pads all their documents to length j.  For a
    fixed i its cost, with the best cost of everything below i, is a straight
    line over the length j.  Lines come with ever smaller slopes and are asked at
    ever larger lengths, so the lowest one is found by moving on along their
    lower envelope, and each further bucket takes one pass over the lengths.
    """
    if not histogram:
        return []
    limit, total = [h[0] for h in histogram], [0, *accumulate(h[1] for h in histogram)]
    best, cuts = [limit[j] * total[j + 1] for j in range(len(limit))], []
    for _ in range(min(n_buckets, len(limit)) - 1):
        lines, front, cut, value = [], 0, [0] * len(limit), best[:]
        for j in range(1, len(limit)):
            new = -total[j], best[j - 1], j
            while len(lines) - front > 1 and _hidden(lines[-2], lines[-1], new):
                lines.pop()
            lines.append(new)
            while len(lines) - front > 1 and _at(lines[front + 1], limit[j]) <= _at(lines[front], limit[j]):
                front += 1
            cost = _at(lines[front], limit[j]) + limit[j] * total[j + 1]
            if cost < value[j]:
                value[j], cut[j] = cost, lines[front][2]
        best = value
        cuts.append(cut)
    limits, end = [], len(limit) - 1
    for cut in reversed(cuts):
        if cut[end]:
            limits.append(limit[end])
            end = cut[end] - 1
    return sorted({*limits, limit[end]})


def _at(line: tuple[int, int, int], length: int) -> int:
    return line[0] * length + line[1]


def _hidden(a: tuple[int, int, int], b: tuple[int, int, int], c: tuple[int, int, int]) -> bool:
    """Whether ``b`` is nowhere below both others; slopes fall from ``a`` to ``c``."""
    return (c[1] - a[1]) * (a[0] - b[0]) <= (b[1] - a[1]) * (a[0] - c[0])


def pack_batches(docs: DataFrame, n_buckets: int = 16, batch_tokens: int = 65_536, order: str | None = None) -> DataFrame:
    """One row per document: ``doc_id, n_tokens, bucket, padded_tokens, batch, slot``.

    ``bucket`` numbers the length buckets from 0 and ``padded_tokens`` is the
    bucket's limit.  A batch holds ``batch_tokens // padded_tokens`` documents
    (at least one, so a document above the budget is a batch of its own);
    only the last batch of a bucket can be smaller.  ``batch`` counts from 0 in
    each bucket and ``slot`` is the place in the batch.  Documents are dealt in
    an order that a hash of their id and length sets, the same on every run, or
    in that of the column ``order``, whole numbers from 0 (a null counts as 0).

    A token is a word.  Null and empty texts have 0 tokens and go to the first
    bucket.  Repeated rows are packed as often as they occur; an empty table
    gives an empty result.
    """
    place = F.coalesce(F.col(order).cast("long"), F.lit(0)) if order else F.lit(0).cast("long")
    bits = int(docs.agg(F.max(place)).first()[0] or 0).bit_length() if order else 0
    # The given order takes the upper bits, the hash those below.
    by_hash = F.shiftrightunsigned(F.xxhash64("doc_id", "n_tokens"), bits)
    lengths = reliable_checkpoint(docs.select("doc_id", word_count(F.col("text")).alias("n_tokens"), place.alias("_place"))
                                  .select("doc_id", "n_tokens", F.call_function("shiftleft", F.col("_place"), F.lit(64 - bits)).bitwiseOR(by_hash).alias("_order")
                                          if bits else by_hash.alias("_order")))
    limits = bucket_limits(length_histogram(lengths), n_buckets) or [1]
    bucket, padded = F.lit(len(limits) - 1), F.lit(limits[-1])
    for i, limit in reversed(list(enumerate(limits[:-1]))):
        bucket = F.when(F.col("n_tokens") <= limit, F.lit(i)).otherwise(bucket)
        padded = F.when(F.col("n_tokens") <= limit, F.lit(limit)).otherwise(padded)
    placed = lengths.select("*", bucket.cast("int").alias("bucket"), padded.cast("long").alias("padded_tokens"), F.lit(1).cast("long").alias("_one"))
    ranked = running_total(placed, "bucket", "_order", "_one", "_rank")
    room = F.greatest(F.floor(F.lit(batch_tokens) / F.col("padded_tokens")), F.lit(1))
    return ranked.select("doc_id", "n_tokens", "bucket", "padded_tokens",
                         F.floor(F.col("_rank") / room).cast("long").alias("batch"), (F.col("_rank") % room).cast("int").alias("slot"))
