"""Stable read views over the parsed event table.

Views are thin projections and filters: Catalyst inlines them, so filters and
column pruning still reach the Parquet scan underneath.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.broadcast import bounded_broadcast
from ..schema import EVENT_VIEW_COLUMNS, PAYLOAD_SCHEMA, RECORD_KEY

TICKET_ID_PATTERN = r"[A-Z][A-Z0-9]+-[0-9]+"
MONITORING_VENDORS = ("splunk", "dynatrace")
ALERT_TYPES = ("alert", "incident")
ALERT_SEVERITIES = ("warn", "error", "critical")
CHANGE_TYPES = ("cdc", "commit", "deploy", "change")

ALERT_COLUMNS = ["ts_event", "ts_ingest", "source", "ns", "event_id", "event_type",
                 "severity", "status", "message"]
CHANGE_COLUMNS = ["ts_event", "ts_ingest", "source", "ns", "event_id", "op", "status",
                  "commit_sha", "ticket_id", "message"]


def payload(col: str = "payload_json") -> Column:
    """The payload parsed once into its known text fields."""
    return F.from_json(F.col(col), PAYLOAD_SCHEMA)


def payload_text(field: str, col: str = "payload_json") -> Column:
    """One payload field as text, '' when absent (numbers as their text)."""
    return F.coalesce(F.get_json_object(F.col(col), f"$.{field}"), F.lit(""))


def vw_events(parsed: DataFrame) -> DataFrame:
    """Ten-column event view without the payload."""
    return parsed.select(
        "ts_event", "ts_ingest", "source", "ns", "event_type", "op",
        F.coalesce("status", F.lit("")).alias("status"),
        F.coalesce("severity", F.lit("")).alias("severity"),
        "event_id", "message",
    )


def is_monitoring_vendor(source: Column) -> Column:
    """The vendor name alone, or as the ``vendor_`` prefix of a lane id."""
    cond = F.lit(False)
    for vendor in MONITORING_VENDORS:
        cond = cond | (source == vendor) | source.startswith(f"{vendor}_")
    return cond


def alert_rows(parsed: DataFrame) -> DataFrame:
    """Alert and incident events, plus warn/error/critical events of the monitoring vendors."""
    by_type = F.lower(F.col("event_type")).isin(*ALERT_TYPES)
    by_vendor = is_monitoring_vendor(F.col("source")) & F.col("severity").isin(*ALERT_SEVERITIES)
    return parsed.filter(by_type | by_vendor)


def vw_alerts(parsed: DataFrame) -> DataFrame:
    return alert_rows(parsed).select(*ALERT_COLUMNS)


def change_rows(parsed: DataFrame) -> DataFrame:
    p = payload()
    return (parsed.filter(F.col("event_type").isin(*CHANGE_TYPES))
            .withColumn("commit_sha", F.coalesce(p["commit_sha"], F.lit("")))
            .withColumn("ticket_id", F.coalesce(p["ticket_id"], F.lit(""))))


def vw_changes(parsed: DataFrame) -> DataFrame:
    """Data changes, commits and deploys with the commit SHA and ticket id."""
    return change_rows(parsed).select(*CHANGE_COLUMNS)


def ticket_mentions(text: Column, pattern: str = TICKET_ID_PATTERN) -> Column:
    """Distinct ticket ids in ``text`` in order of first appearance (case-sensitive)."""
    return F.array_distinct(F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(pattern), 0))


def comment_rows(parsed: DataFrame, pattern: str = TICKET_ID_PATTERN) -> DataFrame:
    return (parsed.filter(F.col("event_type") == "comment")
            .withColumn("ticket_ids", ticket_mentions(F.col("message"), pattern)))


def vw_comments(parsed: DataFrame, pattern: str = TICKET_ID_PATTERN) -> DataFrame:
    """Chat comments with the ticket ids their text mentions."""
    return comment_rows(parsed, pattern).select(
        "ts_event", "ts_ingest", "source", "ns", "event_id", "message", "ticket_ids")


def canonicalize_severity(parsed: DataFrame, levels: DataFrame) -> DataFrame:
    """Standard severity level per event; unmapped severities pass through.

    The vendor is the lane id up to its first ``_``.  The mapping table is
    small and broadcast after a size check; if two raw spellings of a vendor
    differ only by case, the smallest level wins so each event keeps one row.
    """
    mapping = (levels.select(F.col("source").alias("__vendor"),
                             F.lower("raw_severity").alias("__raw"), "level")
               .groupBy("__vendor", "__raw").agg(F.min("level").alias("__level")))
    vendor = F.substring_index(F.col("source"), "_", 1)
    joined = parsed.join(
        bounded_broadcast(mapping),
        (vendor == F.col("__vendor")) & (F.col("severity") == F.col("__raw")),
        "left",
    )
    return joined.select(*RECORD_KEY, "source", "severity",
                         F.coalesce("__level", "severity").alias("level"))


def restricted_view(parsed: DataFrame, sensitive: tuple[str, ...] = ("message", "event_id"),
                    row_filter: str | Column = "ns <> 'security'") -> DataFrame:
    """Event view with sensitive columns replaced by SHA-256 hex and rows filtered."""
    events = vw_events(parsed)
    cond = F.expr(row_filter) if isinstance(row_filter, str) else row_filter
    events = events.filter(cond)
    cols = [F.sha2(F.col(c).cast("string"), 256).alias(c) if c in sensitive else F.col(c)
            for c in EVENT_VIEW_COLUMNS]
    return events.select(*cols)
