import datetime as dt
import json

from pyspark.sql import functions as F

from builders import Raw, envelope, registry, ts
from eventloom.functions.timeparse import parse_event_time
from eventloom.operators import decode


def _parse(spark, raw):
    return decode.decode_records(raw.df(spark), registry(spark))


def test_time_formats(spark):
    cases = {
        "2026-03-01T09:06:15.472+09:00": dt.datetime(2026, 3, 1, 0, 6, 15, 472000),
        "2026-02-28T19:00:34.474-05:00": dt.datetime(2026, 3, 1, 0, 0, 34, 474000),
        "2026-03-07T19:43:25.488123Z": dt.datetime(2026, 3, 7, 19, 43, 25, 488000),
        "2026-03-01T04:22:01": dt.datetime(2026, 3, 1, 4, 22, 1),
        "2026-03-01 04:22:01": dt.datetime(2026, 3, 1, 4, 22, 1),
        "1772323730896": dt.datetime(2026, 3, 1, 0, 8, 50, 896000),
        "1773019543": dt.datetime(2026, 3, 9, 1, 25, 43),
        "20260301001114": dt.datetime(2026, 3, 1, 0, 11, 14),
        "01/03/2026 00:19:49": dt.datetime(2026, 3, 1, 0, 19, 49),
        "Thu, 05 Mar 2026 09:13:38 GMT": dt.datetime(2026, 3, 5, 9, 13, 38),
        "Thu, 05 Mar 2026 09:13:38 +0200": dt.datetime(2026, 3, 5, 7, 13, 38),
        "yesterday": None, "n/a": None, "": None, "0000-00-00 00:00:00": None,
        "2026-02-30T01:00:00Z": None, "12:30:00": None,
    }
    df = spark.createDataFrame([(k,) for k in cases], "s string")
    got = {r.s: r.t for r in df.select("s", parse_event_time(F.col("s")).alias("t")).collect()}
    assert got == cases


def test_rejects_and_reasons(spark):
    # Deliberately broken values, made up for the test.
    raw = Raw()
    good = envelope("2026-03-01T12:00:00Z")
    for value in [None, "", "   ", '{"ts_event": "2026-03-01T12:00', "[1]", "null", '"text"', "123", "hello",
                  '{"a": 1} trailing', "{}", "  " + good + "\n"]:
        raw.add("mongodb_cdc", value, "2026-03-01T12:10:00")
    rows = _parse(spark, raw).select("kafka_offset", "reject_reason").collect()
    reasons = {r.kafka_offset: r.reject_reason for r in rows}
    assert reasons == {0: "null", 1: "blank", 2: "blank", 3: "malformed", 4: "not_object", 5: "not_object",
                       6: "not_object", 7: "not_object", 8: "malformed", 9: "malformed", 10: None, 11: None}
    report = {(r.lane, r.reason): r.rejects
              for r in decode.quarantine_report(decode.rejected_records(_parse(spark, raw))).collect()}
    assert report == {("mongodb_cdc", "null"): 1, ("mongodb_cdc", "blank"): 2,
                      ("mongodb_cdc", "malformed"): 3, ("mongodb_cdc", "not_object"): 4}


def test_only_a_whole_strict_object_is_accepted(spark):
    # Deliberately broken values, made up for the test.
    raw = Raw()
    good = envelope("2026-03-01T12:00:00Z")
    broken = [good + "}", good + "} junk", good + "}" + good, good + ',"x":' + good, good + "," + good, good + "]", good + "],[" + good,
              "{'ns': 'a'}", '{"ns": NaN}', '{"other": NaN}']
    for value in [*broken, good, '{"ns": "a}}", "other": [1, {"x": "]"}]}']:
        raw.add("mongodb_cdc", value, "2026-03-01T12:10:00")
    reasons = {r.kafka_offset: r.reject_reason for r in _parse(spark, raw).select("kafka_offset", "reject_reason").collect()}
    assert reasons == {**dict.fromkeys(range(len(broken)), "malformed"), len(broken): None, len(broken) + 1: None}


def test_envelope_fields(spark):
    raw = Raw()
    # Made-up message: a numeric event id, upper-case severity, a payload sent
    # as JSON text and extra fields.
    value = json.dumps({"ts_event": 1772323730896, "source": "teams", "event_type": "comment", "ns": "teams",
                        "event_id": 700000000359, "severity": "WARN", "op": "c", "extra": {"x": 1},
                        "payload": json.dumps({"status": "", "message": "see MOB-1 🔥", "n": 2})})
    raw.add("teams_messages", value, "2026-03-01T00:09:00")
    raw.add("teams_messages", "{}", "2026-03-01T00:10:00")
    rows = decode.parsed_events(_parse(spark, raw)).orderBy("kafka_offset").collect()
    first, empty = rows
    assert first.event_id == "700000000359" and first.severity == "warn" and first.source == "teams_messages"
    assert first.ts_event == dt.datetime(2026, 3, 1, 0, 8, 50, 896000)
    assert json.loads(first.payload_json) == {"status": "", "message": "see MOB-1 🔥", "n": 2}
    assert "🔥" in first.payload_json and first.message == "see MOB-1 🔥"
    assert (empty.event_type, empty.ns, empty.op, empty.status, empty.payload_json) == ("", "", "", "", "{}")
    assert empty.ts_event == ts("2026-03-01T00:10:00")


def test_copies_collapse_but_resends_count(spark):
    raw = Raw()
    value = envelope("2026-03-01T12:00:00Z")
    raw.add("mongodb_cdc", value, "2026-03-01T12:10:00").copy_last()
    raw.add("mongodb_cdc", value, "2026-03-01T12:10:01")
    parsed = decode.parsed_events(_parse(spark, raw))
    assert parsed.count() == 2


def test_disabled_lane_is_ignored(spark):
    raw = Raw().add("pager_pages", envelope("2026-03-01T12:00:00Z"), "2026-03-01T12:10:00")
    assert _parse(spark, raw).count() == 0
