import os

from pyspark.sql import functions as F

from builders import Raw, envelope, registry
from eventloom.operators import approx, decode, dims, facts, risk
from eventloom.plans import jobs


def test_approx_distinct_within_five_percent(spark, data_root):
    parsed = jobs.parsed_events(spark, os.path.join(data_root, "sf0.01"))
    est = approx.approx_distinct_entities(parsed)
    exact = parsed.groupBy(F.to_date("ts_ingest").alias("d"), "ns").agg(F.count_distinct("event_id").alias("x"))
    rows = est.join(exact, ["d", "ns"]).collect()
    assert len(rows) == est.count() == exact.count()
    good = sum(abs(r.entities - r.x) <= 0.05 * r.x for r in rows)
    assert good >= 0.95 * len(rows)


def test_approx_quantiles_rank_within_one_percent(spark, data_root):
    parsed = jobs.parsed_events(spark, os.path.join(data_root, "sf0.01"))
    lag = F.unix_millis("ts_ingest") - F.unix_millis("ts_event")
    lags = (parsed.filter(lag >= 0).groupBy(F.date_trunc("hour", "ts_ingest").alias("t_hour"),
                                             F.col("source").alias("lane"))
            .agg(F.sort_array(F.collect_list(lag)).alias("v")))
    got = approx.approx_latency_quantiles(parsed).join(lags, ["t_hour", "lane"]).collect()
    assert got
    for r in got:
        n = len(r.v)
        for q, val in ((0.5, r.p50_ms), (0.95, r.p95_ms), (0.99, r.p99_ms)):
            exact_rank = int(n * q * 10000) // 10000
            ranks = [i for i, x in enumerate(r.v) if x == val]
            assert ranks and min(abs(i - exact_rank) for i in ranks) <= 0.01 * n


def test_risk_model_learns_a_planted_signal(spark):
    # Made-up minutes: every error burst of a service is followed by an incident.
    import datetime as dt
    t0 = dt.datetime(2026, 3, 1)
    rows = []
    for i in range(3000):
        t = t0 + dt.timedelta(minutes=7 * i)
        burst = i % 5 == 0
        rows.append(("svc", t, 5.0 if burst else 0.0, 0.0, 0.0, 1.0, 1.0, 1.0, 1.0 if burst else 0.0))
    feats = spark.createDataFrame(rows, "service string, t timestamp, errors_15m double, alerts_15m double, "
                                        "deploys_15m double, events_15m double, errors_now double, "
                                        "events_now double, label double")
    split = F.lit(t0 + dt.timedelta(minutes=7 * 2400)).cast("timestamp")
    _, scored = risk.incident_risk_model(feats, split)
    held_out = scored.collect()
    accuracy = sum((r.p_incident > 0.5) == (r.label == 1.0) for r in held_out) / len(held_out)
    assert accuracy > 0.95


def test_risk_job_scores_held_out_minutes(spark, data_root):
    scored = jobs.incident_risk_model(spark, os.path.join(data_root, "sf0.001"))
    rows = scored.collect()
    assert rows and all(0.0 <= r.p_incident <= 1.0 for r in rows)
    assert "Join" not in scored._jdf.queryExecution().optimizedPlan().toString(), "scoring builds the features anew"


def test_a_service_lookup_parses_each_payload_once(spark, data_root):
    parsed = jobs.JobContext(spark, os.path.join(data_root, "sf0.001"))
    per_service = dims.with_canonical_dims(parsed.parsed, parsed.tables.service_aliases()).groupBy("service").count()
    assert per_service._jdf.queryExecution().optimizedPlan().toString().count("from_json") == 1


def test_risk_features_sum_the_minutes_around(spark):
    raw = Raw()
    for minute, kind, severity in ((0, "log", "error"), (0, "deploy", "info"), (10, "alert", "info"), (16, "incident", "info")):
        raw.add("splunk_alerts", envelope(f"2026-03-01T10:{minute:02}:30Z", event_type=kind, severity=severity, service="pay"), "2026-03-01T12:00:00")
    aliases = spark.createDataFrame([], "alias string, kind string, service string")
    feats = risk.risk_features(decode.parse_lanes(raw.df(spark), registry(spark)), aliases).orderBy("t").collect()
    assert [(r.t.minute, *[r[c] for c in risk.FEATURES], r.label) for r in feats] == [
        (0, 0, 0, 0, 0, 1, 2, 1), (10, 1, 0, 1, 2, 0, 1, 1), (16, 0, 1, 0, 1, 0, 1, 0)]
