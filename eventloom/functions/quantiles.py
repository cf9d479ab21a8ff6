"""Exact percentiles from additive lag histograms.

Latency facts are stored as ``(group..., lag_ms, c)`` histograms: they add up
across micro-batches and coarser time grains, and a cap on the lag bounds the
number of rows per group.  A percentile is then read by rank: with ``n`` lags
sorted ascending, the ``q``-quantile is the smallest lag whose cumulative
count exceeds ``floor(q * n)`` (for 10, 20, 30, 40 the median is 30).
``floor(q * n)`` is computed in integer arithmetic so that results never
depend on floating-point rounding of ``q``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

Q_SCALE = 10_000


def histogram_percentiles(hist: DataFrame, keys: list[str], quantiles: dict[str, float],
                          value: str = "lag_ms", count: str = "c", n_col: str | None = None) -> DataFrame:
    """Rank-rule percentiles per group of an additive histogram.

    ``hist`` may hold several rows per ``(keys, value)``; they are summed
    first with a map-side combine; the window then moves only the merged
    histogram (at most ``cap + 1`` rows per group when the lag is capped), and
    the final aggregate reuses the window's partitioning.
    """
    merged = hist.groupBy(*keys, value).agg(F.sum(count).alias("__c"))
    w_all = Window.partitionBy(*keys).orderBy(value).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    w_cum = Window.partitionBy(*keys).orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = merged.select(
        *keys, value, "__c",
        F.sum("__c").over(w_cum).alias("__cum"),
        F.sum("__c").over(w_all).alias("__n"),
    )
    aggs = []
    if n_col:
        aggs.append(F.first("__n").alias(n_col))
    for name, q in quantiles.items():
        qi = int(round(q * Q_SCALE))
        threshold = F.expr(f"div(__n * {qi}, {Q_SCALE})")
        aggs.append(F.min(F.when(F.col("__cum") > threshold, F.col(value))).alias(name))
    return ranked.groupBy(*keys).agg(*aggs)


RADIX_BITS = 16


def rank_select(hist: DataFrame, keys: list[str], targets: DataFrame, value: str = "lag_ms",
                count: str = "c") -> DataFrame:
    """Exact value at a 0-based rank of each group, without sorting any group.

    ``hist`` holds ``(keys, value, count)`` rows of non-negative integer
    values; ``targets`` holds ``(keys, name, rank)``.  The
    value is found digit by digit (16 bits per pass, most significant
    first): each pass counts the rows under the digits chosen so far per
    next digit, which is at most 65,536 counts per target, and picks the digit
    where the cumulative count passes the rank.  Counting aggregates
    partially on the map side, so a group holding a large share of all rows
    is never gathered in one task.  Every pass reads ``hist`` again, so pass
    a stored histogram (see :func:`eventloom.session.reliable_checkpoint`).
    Returns ``(keys, name, value)``.
    """
    fanout = 1 << RADIX_BITS
    state = targets.select(*keys, "name", F.col("rank").cast("long").alias("__r"),
                           F.lit(0).cast("long").alias("__prefix"))
    largest = hist.agg(F.max(value)).first()[0] or 0
    levels = max(1, -(-int(largest).bit_length() // RADIX_BITS))
    for level in range(levels):
        shift = RADIX_BITS * (levels - level - 1)
        chosen_so_far = F.shiftright(F.col(value), shift + RADIX_BITS) if level else F.lit(0).cast("long")
        rows = hist.select(*keys, chosen_so_far.alias("__prefix"),
                           F.shiftright(F.col(value), shift).bitwiseAND(F.lit(fanout - 1)).alias("__digit"),
                           F.col(count).alias("__c"))
        digits = (rows.join(state, [*keys, "__prefix"])
                  .groupBy(*keys, "name", "__prefix", "__r", "__digit").agg(F.sum("__c").alias("__n")))
        w = (Window.partitionBy(*keys, "name").orderBy("__digit")
             .rowsBetween(Window.unboundedPreceding, Window.currentRow))
        ranked = digits.withColumn("__cum", F.sum("__n").over(w))
        chosen = ranked.filter((F.col("__cum") - F.col("__n") <= F.col("__r")) & (F.col("__r") < F.col("__cum")))
        state = chosen.select(*keys, "name", (F.col("__r") - (F.col("__cum") - F.col("__n"))).alias("__r"),
                              (F.col("__prefix") * F.lit(fanout) + F.col("__digit")).alias("__prefix"))
    return state.select(*keys, "name", F.col("__prefix").alias(value))


def exact_percentiles(hist: DataFrame, keys: list[str], quantiles: dict[str, float],
                      value: str = "lag_ms", count: str = "c", n_col: str | None = None) -> DataFrame:
    """Rank-rule percentiles for unbounded values (see :func:`rank_select`).

    Same result as :func:`histogram_percentiles`; use it when values are not
    capped, so that no group is ever ordered as a whole in one task.
    """
    from ..session import reliable_checkpoint
    hist = reliable_checkpoint(hist.select(*keys, value, count))
    totals = hist.groupBy(*keys).agg(F.sum(count).alias("__n"))
    targets = None
    for name, q in quantiles.items():
        qi = int(round(q * Q_SCALE))
        t = totals.select(*keys, F.lit(name).alias("name"), F.expr(f"div(__n * {qi}, {Q_SCALE})").alias("rank"))
        targets = t if targets is None else targets.unionByName(t)
    picked = rank_select(hist, keys, targets, value, count)
    wide = picked.groupBy(*keys).pivot("name", list(quantiles)).agg(F.first(value))
    out = totals.join(wide, keys)
    cols = [*keys, *([F.col("__n").cast("long").alias(n_col)] if n_col else []), *quantiles]
    return out.select(*cols)
