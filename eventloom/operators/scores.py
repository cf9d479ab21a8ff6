"""Versioned rarity scores: latest version per key and event enrichment."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.broadcast import bounded_broadcast
from .views import vw_events

SCORE_KEYS = ["ns", "event_type", "op", "status"]


def compact_latest(rows: DataFrame, keys: list[str], version: str, value_cols: list[str]) -> DataFrame:
    """One row per key: the one with the greatest ``version``.

    Exact repeats collapse; among rows that tie on the version, the greatest
    values win, so the result is deterministic.  ``max_by`` aggregates
    partially on the map side, so a key with many versions is reduced before
    the shuffle.
    """
    ordering = F.struct(version, *value_cols)
    latest = rows.groupBy(*keys).agg(F.max_by(F.struct(version, *value_cols), ordering).alias("__r"))
    return latest.select(*keys, *[F.col(f"__r.{c}").alias(c) for c in [version, *value_cols]])


def compact_latest_scores(scores: DataFrame) -> DataFrame:
    """Current score per (ns, event_type, op, status)."""
    return compact_latest(scores.withColumn("surprisal", F.col("surprisal").cast("double")),
                          SCORE_KEYS, "asof_ts", ["surprisal"])


def vw_events_enriched(parsed: DataFrame, latest_scores: DataFrame) -> DataFrame:
    """Events with the current rarity score of their key, 0.0 when unscored.

    The score table has one row per key (a few thousand at most), so it is
    broadcast after a size check; this also works for a streaming left side.
    """
    scores = latest_scores.select(*SCORE_KEYS, F.col("surprisal").alias("surprisal_24h"))
    return (vw_events(parsed)
            .join(bounded_broadcast(scores), SCORE_KEYS, "left")
            .select("ts_event", "ts_ingest", "source", "ns", "event_type", "op", "status",
                    "severity", "event_id", "message",
                    F.coalesce("surprisal_24h", F.lit(0.0)).alias("surprisal_24h")))


def novel_events(parsed: DataFrame, versions: DataFrame, min_bits: float) -> DataFrame:
    """Kinds of event per arrival date whose score at the start of that date is missing or at least ``min_bits``.

    Dates without any score at their start give no rows.
    """
    in_force = versions.filter(F.col("asof_ts") == F.date_trunc("day", "asof_ts")).select(F.to_date("asof_ts").alias("d"), *SCORE_KEYS, "surprisal")
    seen = parsed.groupBy(F.to_date("ts_ingest").alias("d"), *SCORE_KEYS).agg(F.count(F.lit(1)).alias("events"))
    return (seen.join(in_force.select("d").distinct(), "d", "left_semi").join(in_force, ["d", *SCORE_KEYS], "left")
            .filter(F.col("surprisal").isNull() | (F.col("surprisal") >= min_bits))
            .select("d", *SCORE_KEYS, "events", "surprisal"))
