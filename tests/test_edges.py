import datetime as dt
import os

from pyspark.sql import functions as F

from builders import Raw, envelope, registry
from eventloom.operators import decode, facts, panels, quality
from eventloom.schema import RAW_LANE_SCHEMA


def _parse(spark, raw):
    return decode.parsed_events(decode.decode_records(raw.df(spark), registry(spark)))


def test_empty_input(spark):
    raw = spark.createDataFrame([], RAW_LANE_SCHEMA)
    parsed = decode.parsed_events(decode.decode_records(raw, registry(spark)))
    counts = facts.fact_events_minute(parsed)
    assert counts.count() == 0 and facts.fact_latency_minute(parsed).count() == 0
    assert panels.events_last_hour(counts, dt.datetime(2026, 3, 1)).first()[0] == 0
    assert [r.passed for r in quality.qa_non_empty(counts, F.lit(dt.datetime(2026, 3, 1)).cast("timestamp")).collect()] == [False]
    assert [r.observed for r in quality.qa_cardinality(counts).collect()] == [0.0]


def test_align_series_spine_with_odd_grain_and_range(spark):
    from eventloom.operators import features
    raw = Raw()
    raw.add("mongodb_cdc", envelope("2026-03-01T23:50:00Z", severity="error"), "2026-03-01T23:50:01")
    raw.add("mongodb_cdc", envelope("2026-03-02T00:20:00Z", event_id="o-2"), "2026-03-02T00:20:01")
    parsed = _parse(spark, raw)
    start, end = dt.datetime(2026, 3, 1, 23, 30), dt.datetime(2026, 3, 2, 0, 30)
    rows = features.align_series(parsed, 7, panels.ts(start), panels.ts(end)).orderBy("t").collect()
    step = 7 * 60
    epoch = dt.datetime(1970, 1, 1)
    first = epoch + dt.timedelta(seconds=((start - epoch).total_seconds() // step) * step)
    last = epoch + dt.timedelta(seconds=((end - epoch).total_seconds() // step) * step)
    expected = []
    t = first
    while t <= last:
        expected.append(t)
        t += dt.timedelta(seconds=step)
    assert [r.t for r in rows] == expected
    assert sum(r.errors for r in rows) == 1 and all(r.deploys == 0 for r in rows)


def test_canonical_service_rules(spark):
    from eventloom.operators import dims
    raw = Raw()
    # Made-up payloads exercising each candidate source of the service name.
    cases = [
        dict(service="Pay-Checkout", labels={"app": "cart"}),          # payload.service wins (any alias kind)
        dict(labels={"app": "Checkout", "env": "stage"}),              # label alias differs from another only by case
        dict(repo="mono/search"),                                      # repo alias
        dict(host="pay-api-12.prod.corp.invalid"),                     # host prefix without -digits
        dict(host="unknown-77.dev.corp"),                              # unmapped host: lower-cased name, env from host
        dict(account_id="1234", region="eu-west-1"),                   # nothing names a service
    ]
    for i, extra in enumerate(cases):
        raw.add("cloudtrail_api", envelope("2026-03-01T12:00:00Z", "api_call", "ct", f"e-{i}", **extra),
                "2026-03-01T12:00:01")
    aliases = spark.createDataFrame(
        [("Pay-Checkout", "repo", "payments"), ("Checkout", "label", "checkout"), ("checkout", "label", "checkout"),
         ("cart", "label", "cart"), ("mono/search", "repo", "search"), ("pay-api", "host", "payments")],
        "alias string, kind string, service string")
    got = {r.kafka_offset: (r.service, r.env, r.account_id, r.region)
           for r in dims.canonical_dims(_parse(spark, raw), aliases).collect()}
    assert got == {0: ("payments", "", "", ""), 1: ("checkout", "stage", "", ""), 2: ("search", "", "", ""),
                   3: ("payments", "prod", "", ""), 4: ("unknown", "dev", "", ""), 5: ("", "", "1234", "eu-west-1")}


def test_quality_check_semantics(spark):
    t = lambda d, h=0, m=0: dt.datetime(2026, 3, d, h, m)
    counts = spark.createDataFrame(
        [(t(10), "a", "x", "c", "l1", 4), (t(2), "a", "x", "c", "l1", 2), (t(12), "", "x", "c", "l2", 3)],
        "t_min timestamp, ns string, event_type string, op string, lane string, c long")
    as_of = F.lit(t(14)).cast("timestamp")
    drift = {r.subject: (r.observed, r.passed) for r in quality.qa_drift(counts, as_of).collect()}
    assert drift == {"l1": (1.0, False), "l2": (None, False)}
    hygiene = {r.subject: r.observed for r in quality.qa_dim_hygiene(counts).collect()}
    assert hygiene == {"ns": 1.0, "event_type": 0.0, "op": 0.0, "lane": 0.0}
    parsed = spark.createDataFrame([(t(14, 0, 55), "l1"), (t(14, 0, 56), "l1")], "ts_ingest timestamp, source string")
    recent = spark.createDataFrame([(t(14, 0, 55), "n", "x", "c", "l1", 1)], counts.schema)
    rec = {r.subject: (r.observed, r.threshold, r.passed)
           for r in quality.qa_ingest_reconcile(parsed, recent, F.lit(t(14, 1, 0)).cast("timestamp")).collect()}
    assert rec == {"l1": (2.0, 1.0, False)}


def test_entropy_anomalies_and_surprisal_laws(spark):
    t = lambda h, m=0: dt.datetime(2026, 3, 1, h, m)
    counts = spark.createDataFrame(
        [(t(0), "a", "x", "c", "l", 5), (t(1), "b", "x", "c", "l", 3), (t(1, 5), "b", "y", "u", "l", 3)],
        "t_min timestamp, ns string, event_type string, op string, lane string, c long")
    ent = {(r.t.hour, r.ns): (r.events, r.entropy_bits) for r in facts.event_entropy(counts).collect()}
    assert ent == {(0, "a"): (5, 0.0), (1, "b"): (6, 1.0)}

    hourly = spark.createDataFrame([(t(h), "n", "x", "c", "l", c) for h, c in [(0, 10), (1, 10), (2, 12), (5, 40)]],
                                   counts.schema)
    rows = {r.t.hour: (r.volume, r.zscore, r.anomaly) for r in features_volume(hourly).collect()}
    assert rows[0] == (10, None, None) and rows[1] == (10, None, None)     # fewer than two earlier buckets / flat
    assert rows[3][0] == 0 and rows[4][0] == 0                                # missing hours count as 0
    assert rows[5][2] is True

    parsed = spark.createDataFrame([(t(1), "n", "x", "c", "s"), (t(2), "n", "x", "c", "s"), (t(2), "m", "y", "u", "")],
                                   "ts_ingest timestamp, ns string, event_type string, op string, status string")
    scores = facts.surprisal_scores(parsed, F.lit(t(3)).cast("timestamp")).collect()
    assert all(r.surprisal >= 0 for r in scores) and len(scores) == 2


def features_volume(counts):
    from eventloom.operators import features
    return features.volume_anomalies(counts, trailing=24, z=3.0)
