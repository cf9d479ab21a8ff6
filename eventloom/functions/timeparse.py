"""Lenient event-time parsing for mixed-format sources.

Each source writes ``ts_event`` in its own format.  Every accepted format is
guarded by a regular expression before it is parsed, because a bare
``to_timestamp`` reads epoch numbers as NULL and gives a time without a date
today's date.  Accepted, all read as UTC:

* ISO 8601 with ``T`` or a space, optional fraction, optional ``Z`` or offset
  (``+09:00``, ``+0900``, ``+09``); no zone means UTC
* epoch milliseconds (13 digits) and epoch seconds (1-12 digits), as a JSON
  number or as digit text
* ``yyyyMMddHHmmss`` (14 digits)
* ``dd/MM/yyyy HH:mm:ss``
* RFC 1123, ``Thu, 05 Mar 2026 09:13:38 GMT`` or with a ``+hhmm`` offset

The result is cut to milliseconds.  Anything else (junk, empty, impossible
dates) yields NULL so the caller can fall back to the ingest time.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_RE = r"^\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?)?(Z|z|[+-]\d{2}(:?\d{2})?)?$"
EPOCH_MS_RE = r"^\d{13}$"
EPOCH_S_RE = r"^\d{1,12}$"
COMPACT_RE = r"^\d{14}$"
DMY_RE = r"^\d{2}/\d{2}/\d{4} \d{2}:\d{2}:\d{2}$"
RFC1123_RE = r"^[A-Za-z]{3}, (\d{1,2} [A-Za-z]{3} \d{4} \d{2}:\d{2}:\d{2}) (GMT|UTC|UT|Z|[+-]\d{4})$"


def parse_event_time(raw: Column) -> Column:
    """Typed UTC timestamp (millisecond precision) from mixed-format text."""
    s = F.btrim(raw, F.lit(" \t\n\r"))
    rfc_body = F.regexp_extract(s, RFC1123_RE, 1)
    rfc_zone = F.regexp_extract(s, RFC1123_RE, 2)
    rfc_offset = F.when(rfc_zone.rlike(r"^[+-]\d{4}$"), rfc_zone).otherwise(F.lit("+0000"))
    parsed = (
        F.when(s.rlike(ISO_RE), F.try_to_timestamp(s))
        .when(s.rlike(EPOCH_MS_RE), F.timestamp_millis(s.cast("long")))
        .when(s.rlike(EPOCH_S_RE), F.timestamp_seconds(s.cast("long")))
        .when(s.rlike(COMPACT_RE), F.try_to_timestamp(s, F.lit("yyyyMMddHHmmss")))
        .when(s.rlike(DMY_RE), F.try_to_timestamp(s, F.lit("dd/MM/yyyy HH:mm:ss")))
        .when(s.rlike(RFC1123_RE),
              F.try_to_timestamp(F.concat_ws(" ", rfc_body, rfc_offset), F.lit("d MMM yyyy HH:mm:ss Z")))
    )
    return F.date_trunc("millisecond", parsed)


def event_time_or_ingest(raw: Column, ts_ingest: Column) -> Column:
    """Event time, falling back to the ingest time when it cannot be read."""
    return F.coalesce(parse_event_time(raw), ts_ingest)


def lag_ms(ts_ingest: Column, ts_event: Column) -> Column:
    """Ingest lag in whole milliseconds (negative for future-dated events)."""
    return F.unix_millis(ts_ingest) - F.unix_millis(ts_event)
