import datetime as dt

from pyspark.sql import functions as F

from eventloom.functions.quantiles import histogram_percentiles
from eventloom.operators import facts

T0 = dt.datetime(2026, 3, 1, 12, 0, 30)


def _parsed(spark, lags_ms, ns="n", lane="l"):
    rows = [(T0 - dt.timedelta(milliseconds=lag), T0, ns, lane) for lag in lags_ms]
    return spark.createDataFrame(rows, "ts_event timestamp, ts_ingest timestamp, ns string, source string")


def _brute(lags, q, cap=None):
    vals = sorted(min(x, cap) if cap is not None else x for x in lags if x >= 0)
    return vals[int(len(vals) * q * 10000) // 10000] if vals else None


def test_rank_rule_median_of_four(spark):
    row = facts.fact_latency_minute(_parsed(spark, [10, 20, 30, 40]), cap_ms=None).first()
    assert (row.p50_ms, row.p95_ms) == (30, 40)


def test_single_row_and_negatives(spark):
    rows = facts.fact_latency_minute(_parsed(spark, [-5, 7]), cap_ms=None).collect()
    assert [(r.p50_ms, r.p95_ms) for r in rows] == [(7, 7)]
    assert facts.fact_latency_minute(_parsed(spark, [-5]), cap_ms=None).count() == 0


def test_cap_boundaries(spark):
    row = facts.fact_latency_minute(_parsed(spark, [29_999, 30_000, 30_001]), cap_ms=30_000).first()
    assert (row.p50_ms, row.p95_ms) == (30_000, 30_000)
    row = facts.fact_latency_minute(_parsed(spark, [29_999, 30_000, 30_001]), cap_ms=None).first()
    assert (row.p50_ms, row.p95_ms) == (30_000, 30_001)


def test_against_brute_force(spark):
    import random
    rng = random.Random(7)
    for n in (1, 2, 3, 20, 57, 101):
        lags = [rng.choice([rng.randint(0, 40_000), 500, 500]) for _ in range(n)]
        row = facts.fact_latency_minute(_parsed(spark, lags)).first()
        assert (row.p50_ms, row.p95_ms) == (_brute(lags, 0.5, 30_000), _brute(lags, 0.95, 30_000)), lags


def test_split_histograms_merge_to_the_whole(spark):
    lags = list(range(0, 1000, 7)) + [5] * 30
    whole = facts.latency_histogram(_parsed(spark, lags))
    parts = facts.latency_histogram(_parsed(spark, lags[:50])).unionByName(
        facts.latency_histogram(_parsed(spark, lags[50:])))
    a = facts.latency_from_histogram(whole).collect()
    b = facts.latency_from_histogram(parts).collect()
    assert a == b


def test_rollup_uses_merged_state_not_averages(spark):
    hist = spark.createDataFrame(
        [(T0.replace(second=0), "n", "l", 10, 1), (T0.replace(second=0), "n", "l", 20, 1),
         (T0.replace(minute=1, second=0), "n", "l", 30, 1), (T0.replace(minute=1, second=0), "n", "l", 40, 1)],
        "t_min timestamp, ns string, lane string, lag_ms long, c long")
    row = facts.fact_latency_rollup(hist, "hour").first()
    assert (row.n, row.p50_ms, row.p95_ms, row.p99_ms) == (4, 30, 40, 40)


def test_histogram_percentiles_sums_duplicates(spark):
    hist = spark.createDataFrame([("a", 1, 2), ("a", 1, 3), ("a", 9, 1)], "k string, lag_ms long, c long")
    row = histogram_percentiles(hist, ["k"], {"p50": 0.5}, n_col="n").first()
    assert (row.n, row.p50) == (6, 1)


def test_exact_percentiles_match_brute_force_on_a_hot_group(spark):
    import random
    from eventloom.functions.quantiles import exact_percentiles
    rng = random.Random(2)
    rows = [("hot", rng.choice([rng.randint(0, 10**12), rng.randint(0, 90), 65_535, 65_536]), 1) for _ in range(3000)]
    rows += [("cold", 5, 1), ("cold", 2**47, 2)]
    hist = spark.createDataFrame(rows, "k string, lag_ms long, c long")
    got = {r.k: (r.n, r.p50, r.p95, r.p99) for r in
           exact_percentiles(hist, ["k"], {"p50": 0.5, "p95": 0.95, "p99": 0.99}, n_col="n").collect()}
    for k in ("hot", "cold"):
        vals = sorted(v for kk, lag, c in rows if kk == k for v in [lag] * c)
        n = len(vals)
        assert got[k] == (n, vals[n * 5000 // 10000], vals[n * 9500 // 10000], vals[n * 9900 // 10000])


def test_ticket_resolution_median_averages_the_middle_pair(spark):
    t = lambda minutes: dt.datetime(2026, 3, 1) + dt.timedelta(minutes=minutes)
    rows = []
    for i, (open_at, done_at) in enumerate([(0, 10), (0, 20), (5, 45), (0, 100)]):
        rows += [(t(open_at), "ns", f"T-{i}", "Open "), (t(done_at), "ns", f"T-{i}", " Done ")]
    rows += [(t(0), "ns", "T-9", "open"), (t(50), "ns", "T-8", "done")]      # unresolved, never opened
    rows += [(t(30), "ns", "T-7", "done"), (t(40), "ns", "T-7", "open"), (t(60), "ns", "T-7", "done")]
    parsed = spark.createDataFrame([(a, "ticket_transition", b, c, d) for a, b, c, d in rows],
                                   "ts_event timestamp, event_type string, ns string, event_id string, status string")
    row = facts.fact_ticket_resolution_time(parsed).first()
    # Durations 10, 20, 40, 100 and 20 (T-7) -> sorted 10, 20, 20, 40, 100: median 20.
    assert (row.ns, row.tickets, row.median_minutes) == ("ns", 5, 20.0)
    even = parsed.filter(F.col("event_id") != "T-7")
    assert facts.fact_ticket_resolution_time(even).first().median_minutes == 30.0
