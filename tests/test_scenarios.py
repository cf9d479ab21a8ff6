"""What one lane delivery does to counts, lag, alerts and entity state.  All events are made up for the tests."""

import datetime as dt

from builders import Raw, envelope, registry
from eventloom.operators import decode, facts, panels, views

DAY, ARRIVAL = "2026-03-03", dt.datetime(2026, 3, 3, 9, 47, 20)


def event(clock, ns="parcels", entity="pc-77", op="u", status="", kind="cdc", severity="info", **payload):
    return envelope(f"{DAY}T{clock}Z", kind, ns, entity, op, severity, status, **payload)


def deliver(spark, *values, lane="mongodb_cdc"):
    raw = Raw()
    for value in values:
        raw.add(lane, value, ARRIVAL.isoformat())
    return decode.parsed_events(decode.decode_records(raw.df(spark), registry(spark))).persist()


def counts(parsed, key):
    return {r[key]: r.c for r in facts.fact_events_minute(parsed).collect()}


def lag_seconds(parsed):
    return {r.ns: (r.p50_ms // 1000, r.p95_ms // 1000) for r in facts.fact_latency_minute(parsed, cap_ms=None).collect()}


def states(parsed):
    return {r.event_id: r.status for r in facts.entity_last_value(parsed).collect()}


def test_steps_of_several_entities_count_by_operation(spark):
    p = deliver(spark, event("09:46:50", op="c", status="labelled"), event("09:47:00", status="sorted"), event("09:47:10", status="loaded"),
                event("09:47:15", entity="pc-78", op="c", status="labelled"))
    assert counts(p, "op") == {"c": 2, "u": 2}
    assert states(p) == {"pc-77": "loaded", "pc-78": "labelled"}
    assert lag_seconds(p) == {"parcels": (20, 30)}


def test_failed_payment_counts_as_order_failure_and_recent_alert(spark):
    order = lambda clock, status, severity="info": event(clock, "orders", "ord-5", "u", status, "order", severity)
    p = deliver(spark, order("09:40:00", "payment_failed", "warn"), order("09:41:00", "payment_failed", "warn"), order("09:44:20", "paid"))
    assert [r.c for r in facts.fact_order_failures_minute(p).collect()] == [2]
    assert panels.recent_alerts(p).count() == 2 and views.vw_alerts(p).isEmpty()
    assert states(p) == {"ord-5": "paid"}


def test_deleted_entity_has_no_state_but_its_events_count(spark):
    p = deliver(spark, event("08:15:00", op="c"), event("08:20:00", status="lost"), event("08:31:00", op="d"), event("08:30:00", entity="pc-9", status="held"))
    assert counts(p, "op") == {"c": 1, "u": 2, "d": 1} and states(p) == {"pc-9": "held"}


def test_state_follows_event_time_not_arrival(spark):
    p = deliver(spark, event("07:05:09", status="returned"), event("07:05:01", status="sorted"), event("07:05:08", status="refused"))
    assert states(p) == {"pc-77": "returned"}


def test_events_of_last_night_count_in_the_minute_they_arrive(spark):
    p = deliver(spark, event("00:47:20"), event("01:47:20"), event("02:47:20"))
    assert {(r.t_min, r.c) for r in facts.fact_events_minute(p).collect()} == {(dt.datetime(2026, 3, 3, 9, 47), 3)}
    assert lag_seconds(p) == {"parcels": (8 * 3600, 9 * 3600)}
    assert {r.p95_ms for r in facts.fact_latency_minute(p, cap_ms=30_000).collect()} == {30_000}


def test_unknown_payload_fields_are_kept(spark):
    p = deliver(spark, event("09:00:00", weight={"unit": "kg", "steps": [3, 5]}, memo="fragile"))
    text = p.first().payload_json
    assert '"steps":[3,5]' in text and '"memo":"fragile"' in text


def test_namespaces_are_measured_apart(spark):
    p = deliver(spark, event("09:47:18", "returns"), event("09:46:20", "web", "AL-3", "u", "firing", "alert", "critical"),
                event("09:37:20", "hub", "HUB-8", "u", "In Progress", "ticket_transition"), event("09:47:20", "returns"))
    assert counts(p, "ns").keys() == {"returns", "web", "hub"} and sum(r.c for r in facts.fact_events_minute(p).collect()) == 4
    assert lag_seconds(p) == {"returns": (2, 2), "web": (60, 60), "hub": (600, 600)}
    assert [r.event_id for r in views.vw_alerts(p).collect()] == ["AL-3"]
    assert [r.c for r in facts.fact_jira_start_hour(p).collect()] == [1]


def test_mean_lag_has_no_cap(spark):
    p = deliver(spark, event("09:17:20"), event("09:46:20"), event("09:45:20"))
    assert [r.avg_ms for r in panels.avg_lag_minute(p).collect()] == [(1800 + 60 + 120) * 1000 / 3]
