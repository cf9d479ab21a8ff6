"""Alert storms collapsed into episodes, and alerts that keep switching."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..schema import RECORD_KEY
from . import asof
from .dims import with_canonical_dims


def alert_episodes(parsed: DataFrame, aliases: DataFrame, gap_minutes: float = 30) -> DataFrame:
    """Per service, alerts that follow each other within ``gap_minutes``, and the incidents opened until that long after the last.

    Time is cut into pieces as wide as the gap.  All alerts of a piece belong to
    one episode, so each piece is reduced to its first and last alert before the
    pieces of a service are put in order; a service with most of the alerts
    costs no task more than its number of pieces.
    """
    gap = max(1, int(gap_minutes * 60_000_000))
    us, piece = F.unix_micros("ts_event"), F.floor(F.unix_micros("ts_event") / gap).alias("piece")
    wanted = (F.lower("event_type") == "alert") | ((F.col("event_type") == "incident") & (F.col("op") == "c"))
    rows = (with_canonical_dims(parsed.filter(wanted), aliases).filter("service != ''")
            .select("service", "ns", "event_id", us.alias("us"), piece, (F.lower("event_type") == "alert").alias("is_alert")))
    alerts = rows.filter("is_alert")

    pieces = alerts.groupBy("service", "piece").agg(F.min("us").alias("first"), F.max("us").alias("last"), F.count(F.lit(1)).alias("n"))
    in_order = Window.partitionBy("service").orderBy("piece")
    starts = F.when(F.col("first") - F.lag("last").over(in_order) <= gap, F.lit(None)).otherwise(F.col("first"))
    pieces = pieces.withColumn("start", starts).withColumn("started", F.last("start", ignorenulls=True).over(in_order))
    episodes = pieces.groupBy("service", "started").agg(F.max("last").alias("ended"), F.sum("n").alias("alerts"))

    entities = (alerts.select("service", "piece", "ns", "event_id").distinct().join(pieces.select("service", "piece", "started"), ["service", "piece"])
                .select("service", "started", "ns", "event_id").distinct().groupBy("service", "started").agg(F.count(F.lit(1)).alias("entities")))
    # Episodes with the gap behind them don't overlap, so an incident is in one at most.
    reach = episodes.select("service", "started", "ended", F.explode(F.sequence(
        F.floor(F.col("started") / gap), F.floor((F.col("ended") + gap) / gap))).alias("piece"))
    incidents = (rows.filter("not is_alert").join(reach, ["service", "piece"]).filter(F.col("us").between(F.col("started"), F.col("ended") + gap))
                 .groupBy("service", "started").agg(F.count(F.lit(1)).alias("incidents")))
    return (episodes.join(entities, ["service", "started"]).join(incidents, ["service", "started"], "left")
            .select("service", F.timestamp_micros("started").alias("started"), F.timestamp_micros("ended").alias("ended"), "alerts", "entities",
                    F.coalesce("incidents", F.lit(0)).alias("incidents")))


def alert_flapping(parsed: DataFrame, n: int = 3) -> DataFrame:
    """Alerts (``ns, event_id``) that switch between firing and resolved more than ``n`` times in an hour.

    A change counts in the hour of the event that makes it.  Other states are passed over.
    """
    status, order = F.lower(F.trim("status")), ["ts_event", "ts_ingest", *RECORD_KEY]
    states = (parsed.filter((F.lower("event_type") == "alert") & (F.col("event_id") != "") & status.isin("firing", "resolved"))
              .select("ns", "event_id", *order, status.alias("st")))
    changes = asof.previous_value(states, ["ns", "event_id"], order, "st", "before", "ts_event").filter("st != before")
    return (changes.groupBy(F.date_trunc("hour", "ts_event").alias("t_hour"), "ns", "event_id").agg(F.count(F.lit(1)).alias("changes"))
            .filter(F.col("changes") > n))
