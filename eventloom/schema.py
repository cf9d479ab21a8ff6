"""Schemas and column layouts shared by the operators."""

from __future__ import annotations

from pyspark.sql import types as T

# Raw lane record as it lands from a message topic.
RAW_LANE_SCHEMA = T.StructType([
    T.StructField("topic", T.StringType(), False),
    T.StructField("kafka_partition", T.IntegerType(), False),
    T.StructField("kafka_offset", T.LongType(), False),
    T.StructField("msg_key", T.StringType(), True),
    T.StructField("ts_ingest", T.TimestampType(), False),
    T.StructField("value", T.StringType(), True),
])

RAW_CDC_SCHEMA = T.StructType([
    T.StructField("topic", T.StringType(), False),
    T.StructField("kafka_partition", T.IntegerType(), False),
    T.StructField("kafka_offset", T.LongType(), False),
    T.StructField("doc_key", T.StringType(), False),
    T.StructField("ts_ingest", T.TimestampType(), False),
    T.StructField("value", T.StringType(), True),
])

LANE_REGISTRY_SCHEMA = T.StructType([
    T.StructField("topic", T.StringType(), False),
    T.StructField("org", T.StringType(), False),
    T.StructField("domain", T.StringType(), False),
    T.StructField("source", T.StringType(), False),
    T.StructField("stream", T.StringType(), False),
    T.StructField("version", T.IntegerType(), False),
    T.StructField("lane", T.StringType(), False),
    T.StructField("enabled", T.BooleanType(), False),
    T.StructField("facts", T.ArrayType(T.StringType()), False),
])

# The seven envelope fields every lane message carries, plus the payload.
# All are read as text: numbers come back as their decimal text and a nested
# payload object comes back as compact JSON text.
ENVELOPE_FIELDS = ["ts_event", "source", "event_type", "ns", "event_id", "severity", "op"]
ENVELOPE_SCHEMA = T.StructType(
    [T.StructField(name, T.StringType()) for name in ENVELOPE_FIELDS]
    + [T.StructField("payload", T.StringType())]
)

# Payload fields the views and dimension rules read.
PAYLOAD_FIELDS = [
    "status", "message", "commit_sha", "ticket_id", "author", "repo", "service",
    "env", "host", "pod", "account_id", "region", "channel", "assignee", "priority",
]
PAYLOAD_SCHEMA = T.StructType(
    [T.StructField(name, T.StringType()) for name in PAYLOAD_FIELDS]
    + [T.StructField("labels", T.StructType([
        T.StructField("app", T.StringType()),
        T.StructField("env", T.StringType()),
    ]))]
)

RECORD_KEY = ["topic", "kafka_partition", "kafka_offset"]

# The typed event table every lane decodes into.
PARSED_COLUMNS = [
    "topic", "kafka_partition", "kafka_offset", "ts_event", "ts_ingest", "source",
    "event_type", "ns", "event_id", "severity", "op", "status", "message", "payload_json",
]

EVENT_VIEW_COLUMNS = [
    "ts_event", "ts_ingest", "source", "ns", "event_type", "op", "status",
    "severity", "event_id", "message",
]

COUNT_KEYS = ["t_min", "ns", "event_type", "op", "lane"]
COUNT_COLUMNS = COUNT_KEYS + ["c"]
LATENCY_KEYS = ["t_min", "ns", "lane"]
LATENCY_COLUMNS = LATENCY_KEYS + ["p50_ms", "p95_ms"]

QA_COLUMNS = ["check", "subject", "observed", "threshold", "passed"]
