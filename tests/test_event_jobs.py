"""Episodes, traces, audits and histories with expected rows written out.  All records are made up for the tests."""

import datetime as dt
import json
import random

import pytest

from builders import LANES, TOPIC, Raw, envelope, registry
from eventloom.operators import cutover, decode, episodes, facts, lane_facts, scores
from eventloom.plans.loads import feed_json_lines
from eventloom.schema import LANE_REGISTRY_SCHEMA
from eventloom.sources import cdc, landing
from eventloom.store import EventStore


def t(text):
    return dt.datetime.fromisoformat(f"2026-03-01T{text}")


def parsed(spark, raw):
    return decode.parse_lanes(raw.df(spark), registry(spark))


@pytest.fixture(scope="module")
def aliases(spark):
    return spark.createDataFrame([("pay-api", "repo", "pay")], "alias string, kind string, service string")


def test_alerts_within_the_gap_are_one_episode(spark, aliases):
    raw = Raw()
    # Exactly 30 minutes apart is still one episode, a second more is not.
    for at, entity in [("10:00:00", "a"), ("10:30:00", "b"), ("10:59:00", "b"), ("11:29:01", "a"), ("23:50:00", "a")]:
        raw.add("splunk_alerts", envelope(f"2026-03-01T{at}Z", "Alert", "app", entity, service="pay"), "2026-03-02T00:00:00")
    raw.add("splunk_alerts", envelope("2026-03-01T10:00:00Z", "alert", "app", "x", service=""), "2026-03-02T00:00:00")
    for at, op in [("09:59:59", "c"), ("10:00:00", "c"), ("11:29:00", "c"), ("11:29:00", "u"), ("11:59:01", "c"), ("12:00:00", "c")]:
        raw.add("servicenow_incidents", envelope(f"2026-03-01T{at}Z", "incident", "it", f"i{at}", op, service="pay"), "2026-03-02T00:00:00")
    got = sorted(tuple(r) for r in episodes.alert_episodes(parsed(spark, raw), aliases).collect())
    assert got == [("pay", t("10:00:00"), t("10:59:00"), 3, 2, 2), ("pay", t("11:29:01"), t("11:29:01"), 1, 1, 1), ("pay", t("23:50:00"), t("23:50:00"), 1, 1, 0)]


def test_missing_offsets_copies_and_silence(spark, monkeypatch):
    monkeypatch.setattr(landing, "OFFSETS_AT_ONCE", 4)
    raw = Raw()
    for offset, at in [(3, "10:00:00"), (4, "10:00:05"), (7, "12:30:00"), (20, "12:30:01")]:
        raw.add("mongodb_cdc", None, f"2026-03-01T{at}", offset=offset)
    raw.copy_last().add("mongodb_cdc", "x", "2026-03-01T10:00:00", offset=9, partition=1)
    missing = landing.missing_ranges(raw.df(spark))
    assert sorted(tuple(r)[1:] for r in missing.collect()) == [(0, 5, 6), (0, 8, 19)]
    got = sorted(tuple(r)[1:] for r in landing.audit_landing(raw.df(spark), missing).collect())
    assert got == [(0, 3, 20, 4, 1, 14, 5, 8995.0), (1, 9, 9, 1, 0, 0, None, 0.0)]


def change(op, ms, status=None):
    return json.dumps({"op": op, "after": None if op == "d" else json.dumps({"status": status}), "source": {"db": "demo", "collection": "orders", "ts_ms": ms}})


def test_topics_with_equal_offsets_are_kept_and_one_state_holds_at_a_time(spark):
    key, day = json.dumps({"id": json.dumps({"$oid": "a1"})}), 86_400_000
    rows = [("t1", 0, 0, change("c", 1000, "new")), ("t2", 0, 0, change("u", 2000, "paid")), ("t1", 0, 1, change("u", 2000, "odd")),
            ("t1", 0, 2, change("d", 3 * day)), ("t1", 0, 3, change("c", 9 * day, "again")), ("t1", 0, 3, change("c", 9 * day, "again"))]
    changes = spark.createDataFrame([(*r[:3], key, t("10:00:00"), r[3]) for r in rows], "topic string, kafka_partition int, kafka_offset long, doc_key string, ts_ingest timestamp, value string")
    events = cdc.cdc_to_envelope(changes)
    assert sorted((r.topic, r.kafka_offset) for r in events.collect()) == [("t1", 0), ("t1", 1), ("t1", 2), ("t1", 3), ("t2", 0)]
    start = dt.datetime(1970, 1, 1)
    got = sorted((r.valid_from, r.status, r.valid_to) for r in cdc.document_history(events).collect())
    second, deleted, again = start + dt.timedelta(seconds=2), start + dt.timedelta(days=3), start + dt.timedelta(days=9)
    assert got == [(start + dt.timedelta(seconds=1), "new", second), (second, "odd", second), (second, "paid", deleted), (again, "again", None)]


def test_versions_of_a_lane_are_compared_by_content(spark):
    lanes = [*LANES[:1], ("acme.ops.mongodb.cdc.v2", "mongodb", "cdc", 2, True), ("acme.ops.mongodb.cdc.v3", "mongodb", "cdc", 3, True)]
    reg = spark.createDataFrame([(topic, "acme", "ops", s, st, v, f"{s}_{st}", e, []) for topic, s, st, v, e in lanes], LANE_REGISTRY_SCHEMA)
    sent = [("same", 1, "a"), ("same", 1, "a"), ("same", 3, "a"), ("changed", 1, "a"), ("changed", 3, "a"), ("changed", 3, "b"), ("old", 1, "a"), ("new", 3, "a")]
    rows = [(f"acme.ops.mongodb.cdc.v{v}", 0, i, None, t("12:00:00"), envelope("2026-03-01T10:00:00Z", event_id=e, status=s)) for i, (e, v, s) in enumerate(sent)]
    events = decode.parse_lanes(spark.createDataFrame(rows, Raw().df(spark).schema), reg)
    got = {r.event_id: (r.old_version, r.new_version, r.old_records, r.new_records, r.outcome) for r in cutover.lane_version_overlap(events, reg).collect()}
    assert got == {"same": (1, 3, 2, 1, "same"), "changed": (1, 3, 1, 2, "changed"), "old": (1, 3, 1, 0, "old_only"), "new": (1, 3, 0, 1, "new_only")}


def test_only_the_scores_of_the_same_date_decide_what_is_new(spark):
    raw = Raw()
    for day, kinds in [(1, "aaab"), (2, "ab"), (3, "ab"), (5, "a")]:
        for kind in kinds:
            raw.add("mongodb_cdc", envelope("2026-03-01T00:00:00Z", ns=kind), f"2026-03-0{day}T12:00:00")
    # Midnight itself belongs to the day that ends.
    raw.add("mongodb_cdc", envelope("2026-03-01T00:00:00Z", ns="c"), "2026-03-03T00:00:00")
    events = parsed(spark, raw)
    found = scores.novel_events(events, facts.daily_surprisal_scores(events), min_bits=1.5)
    got = sorted((str(r.d), r.ns, r.events, r.surprisal and round(r.surprisal, 3)) for r in found.collect())
    assert got == [("2026-03-02", "b", 1, 2.0), ("2026-03-03", "a", 1, 1.585), ("2026-03-03", "b", 1, 1.585), ("2026-03-03", "c", 1, 1.585)]


def test_lanes_get_the_facts_they_ask_for(spark, scratch):
    raw = Raw().add("mongodb_cdc", envelope("2026-03-01T10:00:00Z"), "2026-03-01T10:00:01").add("jira_events", envelope("2026-03-01T10:00:00Z"), "2026-03-01T10:00:01")
    asks = {"mongodb_cdc": ["fact_events_minute", "fact_jira_start_hour", None, "fact_events_minute"], "jira_events": ["no_such_fact"]}
    reg = registry(spark).collect()
    reg = spark.createDataFrame([(*r[:8], asks.get(r.lane, [])) for r in reg], LANE_REGISTRY_SCHEMA)
    got = sorted(tuple(r) for r in lane_facts.build_lane_facts(parsed(spark, raw), reg, scratch).collect())
    assert got == [("jira_events", "no_such_fact", None, None, None), ("mongodb_cdc", "fact_events_minute", 1, t("10:00:00"), t("10:00:00")),
                   ("mongodb_cdc", "fact_jira_start_hour", 0, None, None)]
    assert [r.lane for r in spark.read.parquet(f"{scratch}/fact_events_minute").collect()] == ["mongodb_cdc"]


def test_streamed_lines_are_stored_once_across_a_restart(spark, tmp_path):
    folder, topic = tmp_path / "lines", TOPIC["mongodb_cdc"]
    folder.mkdir()

    def feed():
        return sorted(tuple(r) for r in feed_json_lines(spark, {topic: str(folder)}, registry(spark), str(tmp_path / "store"), 1).collect())

    line = envelope("2026-03-01T10:00:00Z")
    (folder / "a.jsonl").write_text(f"{line}\n{line}\n\nbroken\n")
    (folder / "b.jsonl").write_text(f"{line}\n" * 300)
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "10000")
    try:
        assert feed() == [("mongodb_cdc", "orders", "order", "c", 302)]
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    (folder / "c.jsonl").write_text(line)
    assert feed() == feed() == [("mongodb_cdc", "orders", "order", "c", 303)]
    rejects = EventStore(spark, str(tmp_path / "store")).rejects().collect()
    assert sorted(r.reason for r in rejects) == ["blank", "malformed"]
    # Offsets are line numbers within a file, whatever blocks it was read in.
    offsets = EventStore(spark, str(tmp_path / "store")).read("records").groupBy("kafka_partition").agg({"kafka_offset": "max", "*": "count"}).collect()
    assert sorted(r["count(1)"] for r in offsets) == [1, 4, 300]
    assert all(r["max(kafka_offset)"] % 2**32 == r["count(1)"] - 1 for r in offsets)
