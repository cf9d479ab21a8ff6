"""Published days, merged lane versions, linked items, ticket timelines, flapping alerts and error budgets.  All records are made up for the tests."""

import datetime as dt
import random

from builders import Raw, envelope, registry
from eventloom.functions.graph import connected_components
from eventloom.operators import cutover, decode, episodes, publishing, quality, work_items
from eventloom.schema import LANE_REGISTRY_SCHEMA, RAW_LANE_SCHEMA
from eventloom.store import EventStore


def t(text):
    return dt.datetime.fromisoformat(f"2026-03-{text}")


def parsed(spark, raw):
    return decode.parse_lanes(raw.df(spark), registry(spark))


def orders(day, lags, ns="orders"):
    raw = Raw()
    for i, lag in enumerate(lags):
        at = t(f"{day}T10:00:00")
        raw.add("mongodb_cdc", envelope(at.isoformat() + "Z", ns=ns, event_id=f"o{i}"), (at + dt.timedelta(seconds=lag)).isoformat(), offset=int(day) * 1000 + i)
    return raw


def test_only_days_that_pass_are_published_and_a_failed_one_keeps_its_facts(spark, scratch):
    lanes, store = registry(spark).filter("lane in ('mongodb_cdc', 'pager_pages')"), EventStore(spark, scratch)
    # 19 of 20 lags below the limit put the 95th percentile on the slow one; 20 of 21 don't.
    first = orders("01", [1] * 20 + [40])
    first.rows += orders("03", [1] * 19 + [40]).rows
    first.add("mongodb_cdc", envelope("2026-03-01T10:00:00Z", ns=""), "2026-03-01T10:00:01", offset=5)
    first.rows = [r for r in first.rows if r[2] != 1005]
    got = {r.d.day: tuple(r)[2:] for r in publishing.publish(store, parsed(spark, first), lanes).collect()}
    assert got == {1: (20, 1, ["latency_cap"], False), 2: (0, 0, ["non_empty"], False), 3: (20, 0, ["latency_cap"], False)}
    assert store.counts().collect() == [] and store.read("held").count() == 1

    def published():
        return {r.d.day: r.n for r in store.counts().groupBy("d").agg({"c": "sum"}).withColumnRenamed("sum(c)", "n").collect()}

    both = orders("01", [1] * 20 + [40])
    both.rows += orders("02", [1] * 4).rows
    assert all(r.published for r in publishing.publish(store, parsed(spark, both), lanes).collect())
    assert published() == {1: 21, 2: 4}
    # The first day comes back with more events and passes, the second one with slow ones and fails.
    both = orders("01", [1] * 30)
    both.rows += orders("02", [50] * 9).rows
    publishing.publish(store, parsed(spark, both), lanes)
    assert published() == {1: 30, 2: 4}
    assert {r.p95_ms for r in store.latency().collect()} == {1000}
    assert publishing.publish(store, parsed(spark, both).limit(0), lanes).collect() == []
    report = publishing.daily_gates(parsed(spark, both), lanes, max_ns=1).collect()
    assert [r.failed for r in sorted(report, key=lambda r: r.d)] == [["cardinality"], ["cardinality", "latency_cap"]]


def test_history_takes_each_event_from_its_newest_version_whatever_comes_first(spark, tmp_path):
    topics = {v: f"acme.ops.mongodb.cdc.v{v}" for v in (1, 2)}
    lanes = spark.createDataFrame([(topic, "acme", "ops", "mongodb", "cdc", v, "mongodb_cdc", True, []) for v, topic in topics.items()], LANE_REGISTRY_SCHEMA)
    rows = [(topics[v], 0, i, None, t("02T12:00:00"), envelope(f"2026-03-{day}T10:00:00Z", event_id=entity, status=f"v{v}"))
            for i, (v, day, entity) in enumerate([(1, "01", "a"), (1, "01", "a"), (2, "01", "a"), (2, "01", "a"), (1, "01", "b"), (2, "01", "c"), (1, "02", "a"), (1, "02", "d"), (2, "02", "d")])]
    wanted = {2, 3, 4, 5, 6, 8}
    for name, loads in {"once": [rows], "new first": [rows[2:4] + rows[8:], rows[:2] + rows[4:8]], "old first": [rows[:2], rows[4:8], rows[2:4], rows[8:], rows]}.items():
        store = EventStore(spark, str(tmp_path / name.replace(" ", "-")))
        for load in loads:
            store.load(spark.createDataFrame(load, RAW_LANE_SCHEMA), lanes)
            cutover.update_history(store)
        got = store.read("history").collect()
        assert {r.kafka_offset for r in got} == wanted and len(got) == len(wanted)
    entries = len(store.log())
    cutover.update_history(store)
    assert len(store.log()) == entries
    store.compact()
    cutover.update_history(store)
    assert {r.kafka_offset for r in store.read("history").collect()} == wanted


def test_items_are_grouped_through_others(spark):
    raw = Raw()
    add = lambda lane, kind, entity, **more: raw.add(lane, envelope("2026-03-01T10:00:00Z", kind, "x", entity, **more), "2026-03-01T10:00:01")
    add("jira_events", "ticket_transition", "PAY-1")
    add("jira_events", "ticket_transition", "PAY-9")
    add("jira_events", "ticket_transition", "")
    add("git_events", "commit", "s1", message="PAY-1 and PAY-2", commit_sha="s1")
    add("git_events", "commit", "", message="PAY-2, PAY-3")
    add("git_events", "deploy", "d1", message="PAY-9", commit_sha="s1")
    add("git_events", "deploy", "d:2", commit_sha="")
    add("teams_messages", "comment", "7", message="see PAY-3")
    got = {(r.kind, r.item): (r.group_id, r["items"]) for r in work_items.link_work_items(parsed(spark, raw)).collect()}
    together = [("ticket", "PAY-1"), ("ticket", "PAY-2"), ("ticket", "PAY-3"), ("commit", "s1"), ("deploy", "d1"), ("comment", "7")]
    assert got == {**dict.fromkeys(together, ("comment:7", 6)), ("ticket", "PAY-9"): ("ticket:PAY-9", 1), ("deploy", "d:2"): ("deploy:d:2", 1)}


def test_components_of_text_nodes_equal_a_search(spark):
    rng = random.Random(3)
    links = [(f"n{rng.randrange(300)}", f"n{rng.randrange(300)}") for _ in range(170)]
    group = {n: {n} for link in links for n in link}
    for a, b in links:
        joined = group[a] | group[b]
        group.update(dict.fromkeys(joined, joined))
    got = {r.node: r.root for r in connected_components(spark.createDataFrame(links, "a string, b string")).collect()}
    assert got == {n: min(g) for n, g in group.items() if n != min(g)}


def test_ticket_steps_in_and_out_of_order(spark):
    raw = Raw()

    def add(lane, at, kind, entity, status="", **more):
        raw.add(lane, envelope(f"2026-03-{at}Z", kind, "x", entity, status=status, **more), "2026-03-09T00:00:00")

    for at, status in [("01T09:00:00", "Done"), ("01T10:00:00", " open "), ("01T11:00:00", "In Progress"), ("01T12:00:00", "done"), ("01T13:00:00", "done"), ("01T14:00:00", "Open")]:
        add("jira_events", at, "ticket_transition", "PAY-1", status)
    add("jira_events", "01T09:00:00", "ticket_transition", "PAY-2", "done")
    add("git_events", "01T10:30:00", "commit", "s1", message="PAY-1", commit_sha="s1")
    add("git_events", "01T10:40:00", "commit", "s1", message="PAY-1", commit_sha="s1")
    add("git_events", "01T10:20:00", "commit", "", message="PAY-1 PAY-3")
    add("git_events", "01T11:00:00", "commit", "s2", ticket_id="PAY-1", commit_sha="s2")
    for at, sha in [("01T10:29:59", "s1"), ("01T11:30:00", "s1"), ("01T11:10:00", "s2"), ("01T10:50:00", "s2"), ("01T10:31:00", "s3"), ("01T10:31:00", "")]:
        add("git_events", at, "deploy", f"d{at}", commit_sha=sha)
    got = {r.ticket_id: tuple(r)[1:] for r in work_items.ticket_delivery_timeline(parsed(spark, raw)).collect()}
    assert got == {"PAY-1": (t("01T10:00:00"), t("01T11:00:00"), t("01T10:20:00"), t("01T11:10:00"), t("01T12:00:00"), 2),
                   "PAY-2": (None, None, None, None, None, 0)}


def test_changes_count_in_the_hour_of_their_own_event(spark):
    raw = Raw()
    for at, status in [("09:59:00", "firing"), ("10:00:00", "Resolved "), ("10:10:00", "resolved"), ("10:15:00", "muted"), ("10:20:00", "FIRING"), ("11:00:00", "resolved")]:
        raw.add("splunk_alerts", envelope(f"2026-03-01T{at}Z", "Alert", "app", "a", status=status), "2026-03-02T00:00:00")
    raw.add("splunk_alerts", envelope("2026-03-01T10:05:00Z", "alert", "app", "", status="firing"), "2026-03-02T00:00:00")
    got = lambda n: sorted(tuple(r) for r in episodes.alert_flapping(parsed(spark, raw), n).collect())
    assert got(1) == [(t("01T10:00:00"), "app", "a", 2)]
    assert got(0) == [(t("01T10:00:00"), "app", "a", 2), (t("01T11:00:00"), "app", "a", 1)]


def test_error_budget_over_empty_hours(spark):
    lags = [(t("01T10:05:00"), "l", 10, 9), (t("01T10:06:00"), "l", 500, 1), (t("02T10:59:00"), "l", 499, 10)]
    got = quality.lane_error_budget(spark.createDataFrame(lags, "t_min timestamp, lane string, lag_ms long, c long"), 500, 0.75).orderBy("t_hour").collect()
    assert len(got) == 25 and tuple(got[0])[2:] == (10, 1, 0.4, 0.6) and tuple(got[23])[2:] == (0, 0, 0.4, 0.6)
    assert tuple(got[24])[2:] == (10, 0, 0.0, 0.8)
