import datetime as dt
import json
import os

from pyspark.sql import functions as F

from builders import Raw, envelope, registry
from eventloom.operators import decode, facts, maintenance, quality, specs
from eventloom.sources import landing


def _parsed(spark):
    raw = Raw()
    # Made-up messages with text that is hard to write as CSV.
    texts = ['plain', 'comma, inside', 'quote " inside', 'new\nline', '  padded  ', 'ünïcödé 🔥', '']
    for i, text in enumerate(texts):
        raw.add("mongodb_cdc", envelope(f"2026-03-0{1 + i % 3}T12:00:0{i}Z", event_id=f"o-{i}", message=text),
                f"2026-03-0{1 + i % 3}T12:10:0{i}")
    return decode.parsed_events(decode.decode_records(raw.df(spark), registry(spark)))


def test_raw_landing_is_append_only_and_expires(spark, scratch):
    raw = Raw()
    raw.add("mongodb_cdc", None, "2026-03-10T01:00:00").add("mongodb_cdc", "{bad", "2026-03-12T01:00:00").copy_last()
    raw.add("mongodb_cdc", envelope("2026-03-14T00:00:00Z"), "2026-03-14T01:00:00")
    as_of = F.lit(dt.datetime(2026, 3, 14, 12, 0)).cast("timestamp")
    first = landing.land_raw(spark, raw.df(spark), f"{scratch}/land", as_of, 3)
    rows = sorted((r.kafka_offset, r.value, str(r.d)) for r in first.collect())
    assert rows == [(1, "{bad", "2026-03-12"), (2, envelope("2026-03-14T00:00:00Z"), "2026-03-14")]
    again = landing.land_raw(spark, raw.df(spark), f"{scratch}/land", as_of, 3)
    assert again.count() == 2


def test_backfill_window_replaces_and_clears_days(spark, scratch):
    t = lambda d, h: dt.datetime(2026, 3, d, h, 0)
    old = spark.createDataFrame([(t(1, 1), "a", "x", "c", "l", 5), (t(2, 1), "a", "x", "c", "l", 7),
                                 (t(3, 1), "a", "x", "c", "l", 9)],
                                "t_min timestamp, ns string, event_type string, op string, lane string, c long")
    path = f"{scratch}/counts"
    maintenance.write_fact_by_day(old, path)
    rebuilt = spark.createDataFrame([(t(1, 2), "b", "x", "c", "l", 1)], old.schema)
    for _ in range(2):      # idempotent on rerun
        maintenance.backfill_window(spark, rebuilt, path, dt.date(2026, 3, 1), dt.date(2026, 3, 2))
        got = sorted((r.t_min, r.ns, r.c) for r in spark.read.parquet(path).collect())
        assert got == [(t(1, 2), "b", 1), (t(3, 1), "a", 9)]


def test_backfill_full_refuses_when_forbidden(spark, scratch):
    import pytest
    spec = specs.FactSpec(name="f", keys=("ns",), measures={"c": "count(1)"}, backfill_allowed=False)
    with pytest.raises(PermissionError):
        maintenance.backfill_full(spark, spark.range(1), f"{scratch}/f", spec)


def test_build_fact_reproduces_minute_counts(spark):
    parsed = _parsed(spark)
    a = sorted(map(tuple, specs.build_fact(parsed, specs.EVENTS_MINUTE).collect()))
    b = sorted(map(tuple, facts.fact_events_minute(parsed).collect()))
    assert a == b
    spec = specs.FactSpec(name="errs", keys=("ns",), measures={"c": "count(1)"}, include=("severity = 'error'",),
                          severity_map={"info": "error"})
    assert specs.build_fact(parsed, spec).agg(F.sum("c")).first()[0] == parsed.count()


def test_snapshot_diff_reports_surplus_both_ways(spark):
    a = spark.createDataFrame([(1, "x"), (1, "x"), (2, "y")], "n int, s string")
    e = spark.createDataFrame([(1, "x"), (3, "z")], "n int, s string")
    got = sorted((r.side, json.loads(r.row_json)["n"], r.n) for r in quality.qa_snapshot_diff(a, e).collect())
    assert got == [("extra", 1, 1), ("extra", 2, 1), ("missing", 3, 1)]
    assert quality.qa_snapshot_diff(a, a).count() == 0
