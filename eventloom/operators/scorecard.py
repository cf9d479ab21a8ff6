"""Daily service health from alerts, incidents, deploys and detection time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.broadcast import bounded_broadcast
from .dims import with_canonical_dims
from .views import alert_rows, is_monitoring_vendor


def service_daily_scorecard(parsed: DataFrame, aliases: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per (event day, canonical service): alerts, incidents, deploys and failed deploys.

    One pass over the events with conditional counts (no join between event
    kinds); the service catalog is broadcast after a size check.
    """
    by_type = F.lower(F.col("event_type")).isin("alert", "incident")
    by_vendor = is_monitoring_vendor(F.col("source")) & F.col("severity").isin("warn", "error", "critical")
    dimmed = with_canonical_dims(parsed, aliases)
    daily = dimmed.groupBy(F.to_date("ts_event").alias("d"), "service").agg(
        F.count_if(by_type | by_vendor).alias("alerts"),
        F.count_if((F.col("event_type") == "incident") & (F.col("op") == "c")).alias("incidents"),
        F.count_if(F.col("event_type") == "deploy").alias("deploys"),
        F.count_if((F.col("event_type") == "deploy") & (F.col("status") == "failed")).alias("failed_deploys"),
    )
    active = daily.filter((F.col("alerts") + F.col("incidents") + F.col("deploys")) > 0)
    teams = catalog.select("service", "team")
    return (active.join(bounded_broadcast(teams), "service", "left")
            .select("d", "service", "team", "alerts", "incidents", "deploys", "failed_deploys"))
