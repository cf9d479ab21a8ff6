"""Decode raw lane records into the typed event table.

A record is accepted when its value, trimmed of white space, is exactly one
JSON object.  Everything else is quarantined with a reason:

``null``        the record has no value (a tombstone or a producer bug)
``blank``       the value is empty after trimming
``malformed``   not decodable JSON (truncated, bare words, trailing text)
``not_object``  valid JSON that is not an object (``[1]``, ``null``, ``"x"``)

Accepted envelopes keep seven text fields; missing or null fields become
``''`` and numbers become their decimal text.  ``source`` is overwritten with
the lane id of the topic, severity is lower-cased, ``ts_event`` is typed by
:func:`parse_event_time` with the ingest time as fallback, and the payload is
kept as compact JSON text from which ``status`` and ``message`` are read.

Copies of one record (same topic, partition and offset) collapse to one row;
a message re-sent under a new offset is a new record and is kept.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.broadcast import bounded_broadcast
from ..functions.jsonx import CORRUPT, is_one_value, json_object_text, parse_wrapped, strip_ws, text_or_empty
from ..functions.timeparse import event_time_or_ingest
from ..schema import ENVELOPE_SCHEMA, PARSED_COLUMNS, RECORD_KEY

REJECT_REASONS = ("null", "blank", "malformed", "not_object")

_STATUS_MESSAGE = T.StructType([
    T.StructField("status", T.StringType()),
    T.StructField("message", T.StringType()),
])


def enabled_lanes(registry: DataFrame) -> DataFrame:
    """``(topic, lane, version)`` of every enabled lane topic."""
    return registry.filter(F.col("enabled")).select("topic", "lane", "version")


def attach_lanes(raw: DataFrame, registry: DataFrame) -> DataFrame:
    """Keep records of enabled lanes and tag them with lane id and version.

    The registry holds one row per topic, so it is broadcast (after a size
    check) and the join is a narrow map-side lookup.
    """
    return raw.join(bounded_broadcast(enabled_lanes(registry)), "topic", "inner")


def reject_reason(value: Column, trimmed: Column, envelope: Column) -> Column:
    """Why a record cannot be decoded, or NULL when it is a JSON object.

    ``envelope`` must be a column reference to the already parsed envelope,
    so the record is parsed once.
    """
    return (
        F.when(value.isNull(), F.lit("null"))
        .when(trimmed == "", F.lit("blank"))
        .when(~is_one_value(trimmed), F.lit("malformed"))
        .when(envelope[CORRUPT].isNull() & envelope["v"].isNotNull(), F.lit(None).cast("string"))
        # Only rejected rows reach this branch, so the second parse is rare.
        .when(parse_wrapped(trimmed, T.StringType())[CORRUPT].isNull(), F.lit("not_object"))
        .otherwise(F.lit("malformed"))
    )


def spread(raw: DataFrame) -> DataFrame:
    """Give CPU-heavy decoding every core when the input arrives in few splits.

    A raw table stored as one large Parquet row group scans as a single task;
    JSON decoding would then run on one core.  Only in that case the records
    are redistributed before decoding, hash-partitioned on the record key so
    that removing copies later needs no second shuffle.  A table of many
    files or row groups (any production-size input) already has more splits
    than cores and is left alone, so no extra shuffle is added at scale.
    """
    if raw.isStreaming:
        return raw
    cores = raw.sparkSession.sparkContext.defaultParallelism
    if raw.rdd.getNumPartitions() < cores:
        return raw.repartition(cores, *RECORD_KEY)
    return raw


def distinct_records(df: DataFrame) -> DataFrame:
    """One row per record key.

    Copies of a record are identical rows, so any one of them is kept.  The
    key is unique per record, so the shuffle on it has no hot key; input that
    is already partitioned on the key (see :func:`spread`) is not shuffled
    again.  Copies share their ingest time; with it in the key, a filter on
    the ingest time passes this step and reaches the scan.
    """
    return df.dropDuplicates([*RECORD_KEY, "ts_ingest"])


def decode_records(raw: DataFrame, registry: DataFrame, dedupe: bool = False) -> DataFrame:
    """Raw lane records -> decoded rows (copies not yet removed by default).

    Output columns: the parsed-table columns plus ``lane``, ``version``,
    ``msg_key``, ``value`` and ``reject_reason`` (NULL for accepted rows).
    Each JSON text is parsed once: the envelope in one step, the payload in
    the next, and later steps only reference those results.
    :func:`parsed_events` and :func:`rejected_records` filter first and then
    collapse copies, and downstream selects prune whatever they do not use,
    so a count fact never carries message text through the shuffle.
    """
    tagged = attach_lanes(spread(raw), registry)
    staged = tagged.select(
        *RECORD_KEY, "msg_key", "ts_ingest", "value", "lane", "version",
        strip_ws(F.col("value")).alias("_trimmed"))
    staged = staged.withColumn("_env", parse_wrapped(F.col("_trimmed"), ENVELOPE_SCHEMA))
    env = F.col("_env.v")
    decoded = staged.select(
        *RECORD_KEY, "msg_key", "ts_ingest", "value", "lane", "version",
        reject_reason(F.col("value"), F.col("_trimmed"), F.col("_env")).alias("reject_reason"),
        event_time_or_ingest(env["ts_event"], F.col("ts_ingest")).alias("ts_event"),
        F.col("lane").alias("source"),
        text_or_empty(env["event_type"]).alias("event_type"),
        text_or_empty(env["ns"]).alias("ns"),
        text_or_empty(env["event_id"]).alias("event_id"),
        F.lower(text_or_empty(env["severity"])).alias("severity"),
        text_or_empty(env["op"]).alias("op"),
        F.coalesce(json_object_text(env["payload"]), F.lit("{}")).alias("payload_json"),
    )
    decoded = decoded.withColumn("_pf", F.from_json(F.col("payload_json"), _STATUS_MESSAGE))
    out = decoded.select(
        *RECORD_KEY, "ts_event", "ts_ingest", "source", "event_type", "ns", "event_id", "severity", "op",
        text_or_empty(F.col("_pf.status")).alias("status"),
        text_or_empty(F.col("_pf.message")).alias("message"),
        "payload_json", "lane", "version", "msg_key", "value", "reject_reason",
    )
    return distinct_records(out) if dedupe else out


def parsed_events(decoded: DataFrame) -> DataFrame:
    """Accepted rows in the parsed-table layout, one per record.

    Copies are collapsed before filtering on the reject reason: the reason
    is a JSON parse, and a filter placed earlier would be pushed down to the
    scan, ahead of the shuffle that spreads the decoding over all cores.
    """
    deduped = distinct_records(decoded.select(*PARSED_COLUMNS, "reject_reason"))
    return deduped.filter(F.col("reject_reason").isNull()).select(*PARSED_COLUMNS)


def rejected_records(decoded: DataFrame) -> DataFrame:
    """Quarantined rows with their reason and the untouched value, one per record."""
    deduped = distinct_records(decoded.select(
        *RECORD_KEY, "lane", "version", "msg_key", "ts_ingest", "value", "reject_reason"))
    return deduped.filter(F.col("reject_reason").isNotNull()).withColumnRenamed("reject_reason", "reason")


def parse_lanes(raw: DataFrame, registry: DataFrame) -> DataFrame:
    """Shortcut: raw records -> parsed events (rejects dropped)."""
    return parsed_events(decode_records(raw, registry))


def quarantine_report(rejects: DataFrame) -> DataFrame:
    """Rejected records per lane and reason with the first arrival time."""
    return rejects.groupBy("lane", "reason").agg(
        F.count(F.lit(1)).alias("rejects"),
        F.min("ts_ingest").alias("first_seen"),
    )
