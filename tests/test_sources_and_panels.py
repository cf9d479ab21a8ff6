import datetime as dt

from pyspark.sql import functions as F

from builders import Raw, envelope, registry
from eventloom.operators import decode, facts, panels, views


def _counts(spark):
    t = lambda m: dt.datetime(2026, 3, 1, 12, m)
    return spark.createDataFrame(
        [(t(0), "a", "x", "c", "l1", 2), (t(1), "a", "x", "u", "l1", 3), (t(1), "b", "y", "c", "l2", 4),
         (t(5), "b", "y", "c", "l2", 1), (t(10), "c", "x", "c", "l1", 7)],
        "t_min timestamp, ns string, event_type string, op string, lane string, c long")


def test_range_panels_include_both_ends(spark):
    counts = _counts(spark)
    start, end = dt.datetime(2026, 3, 1, 12, 1), dt.datetime(2026, 3, 1, 12, 5)
    got = [(r.time.minute, r.lane, r.c) for r in panels.events_by(counts, "lane", start, end).collect()]
    assert got == [(1, "l1", 3), (1, "l2", 4), (5, "l2", 1)]


def test_last_hour_is_zero_when_empty(spark):
    counts = _counts(spark)
    assert panels.events_last_hour(counts, dt.datetime(2026, 3, 2)).first()[0] == 0
    assert panels.events_last_hour(counts, dt.datetime(2026, 3, 1, 12, 30)).first()[0] == 17


def test_top_k_breaks_ties_by_name(spark):
    counts = _counts(spark).filter(F.col("ns") != "c")
    got = [(r.ns, r.events_24h) for r in panels.top_noisy_namespaces(counts, dt.datetime(2026, 3, 1, 13), k=1).collect()]
    assert got == [("a", 5)]


def test_latency_series_is_long_and_sorted(spark):
    lat = spark.createDataFrame([(dt.datetime(2026, 3, 1, 12, 1), "n", "l", 5, 9), (dt.datetime(2026, 3, 1, 12, 0), "m", "l", 1, 2)],
                                "t_min timestamp, ns string, lane string, p50_ms long, p95_ms long")
    got = [(r.time.minute, r.series, r.value) for r in panels.latency_series(lat).collect()]
    assert got == [(0, "p50", 1), (0, "p95", 2), (1, "p50", 5), (1, "p95", 9)]


def test_restricted_view_hashes_and_filters(spark):
    raw = Raw()
    raw.add("mongodb_cdc", envelope("2026-03-01T12:00:00Z", ns="security", message="secret"), "2026-03-01T12:00:01")
    raw.add("mongodb_cdc", envelope("2026-03-01T12:00:00Z", ns="orders", event_id="o-9", message="hi"), "2026-03-01T12:00:01")
    parsed = decode.parsed_events(decode.decode_records(raw.df(spark), registry(spark)))
    rows = views.restricted_view(parsed).collect()
    import hashlib
    assert len(rows) == 1 and rows[0].message == hashlib.sha256(b"hi").hexdigest()
    assert rows[0].event_id == hashlib.sha256(b"o-9").hexdigest()


def test_merged_counts_sum_lanes(spark):
    t = dt.datetime(2026, 3, 1, 12, 0)
    per_lane = {"a": spark.createDataFrame([(t, "n", "x", "c", 2), (t, "n", "x", "c", 1)],
                                           "t_min timestamp, ns string, event_type string, op string, c long"),
                "b": spark.createDataFrame([(t, "n", "x", "c", 5)],
                                           "t_min timestamp, ns string, event_type string, op string, c long")}
    got = sorted((r.lane, r.c) for r in facts.merged_counts(per_lane).collect())
    assert got == [("a", 3), ("b", 5)]


def test_lookback_on_stored_counts_prunes_date_partitions(spark, scratch):
    from eventloom.operators import maintenance
    maintenance.write_fact_by_day(_counts(spark), f"{scratch}/counts")
    stored = spark.read.parquet(f"{scratch}/counts")
    df = panels.top_noisy_namespaces(stored, dt.datetime(2026, 3, 1, 13), k=10)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(d" in plan
    got = {r.ns: r.events_24h for r in df.collect()}
    assert got == {"a": 5, "b": 5, "c": 7}
