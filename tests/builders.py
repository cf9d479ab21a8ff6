"""Builders of small raw lane tables for tests.

All records below are made up for the tests: they imitate lane messages with
invented ids, times and text.
"""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import DataFrame, SparkSession

from eventloom.schema import LANE_REGISTRY_SCHEMA, RAW_LANE_SCHEMA

LANES = [
    ("acme.ops.mongodb.cdc.v1", "mongodb", "cdc", 1, True),
    ("acme.ops.jira.events.v1", "jira", "events", 1, True),
    ("acme.ops.splunk.alerts.v1", "splunk", "alerts", 1, True),
    ("acme.ops.dynatrace.alerts.v1", "dynatrace", "alerts", 1, True),
    ("acme.ops.servicenow.incidents.v1", "servicenow", "incidents", 1, True),
    ("acme.ops.git.events.v1", "git", "events", 1, True),
    ("acme.ops.teams.messages.v1", "teams", "messages", 1, True),
    ("acme.ops.cloudtrail.api.v1", "cloudtrail", "api", 1, True),
    ("acme.ops.pager.pages.v1", "pager", "pages", 1, False),
]
TOPIC = {f"{src}_{stream}": t for t, src, stream, _, _ in LANES}


def registry(spark: SparkSession) -> DataFrame:
    rows = [(t, "acme", "ops", src, stream, v, f"{src}_{stream}", en, ["fact_events_minute"])
            for t, src, stream, v, en in LANES]
    return spark.createDataFrame(rows, LANE_REGISTRY_SCHEMA)


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text.replace("Z", ""))


def envelope(ts_event, event_type="order", ns="orders", event_id="o-1", op="c", severity="info",
             status="created", message="", source="x", **payload) -> str:
    body = {"ts_event": ts_event, "source": source, "event_type": event_type, "ns": ns, "event_id": event_id,
            "severity": severity, "op": op, "payload": {"status": status, "message": message, **payload}}
    return json.dumps(body)


class Raw:
    """Accumulates raw records per lane with increasing offsets."""

    def __init__(self):
        self.rows = []
        self.offsets = {}

    def add(self, lane: str, value, ingest: str, key=None, offset=None, partition=0):
        topic = TOPIC[lane]
        if offset is None:
            offset = self.offsets.get((topic, partition), 0)
            self.offsets[(topic, partition)] = offset + 1
        self.rows.append((topic, partition, offset, key, ts(ingest), value))
        return self

    def copy_last(self):
        """Deliver the last record again at the same offset (an identical copy)."""
        self.rows.append(self.rows[-1])
        return self

    def df(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame(self.rows, RAW_LANE_SCHEMA)
