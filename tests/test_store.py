"""The event store: loads add up, count once and leave earlier data alone.  All records are made up for the tests."""

import datetime as dt

import pytest

from builders import Raw, envelope, registry
from eventloom.operators import decode, facts
from eventloom.plans import jobs, loads, storage
from eventloom.schema import PARSED_COLUMNS, RAW_LANE_SCHEMA
from eventloom.store import EventStore
from eventloom.tables import Tables


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def day(n, *events):
    """Records that arrive on the n-th of March; each event is (id, time) and a text instead is a broken value."""
    raw = Raw()
    for i, event in enumerate(events):
        value = event if isinstance(event, str) else envelope(event[1], event_id=event[0])
        raw.add("mongodb_cdc", value, f"2026-03-{n:02}T12:00:{i:02}", offset=n * 100 + i)
    return raw


def read_all(store):
    return [rows(df) for df in (store.parsed(), store.counts(), store.latency(), store.entity_state(), store.rejects(), store.arrivals())]


@pytest.fixture
def store(spark, scratch):
    return EventStore(spark, f"{scratch}/store")


@pytest.fixture
def tables(spark, scratch):
    """A folder with a few raw records of two days."""
    raw = day(1, ("a", "2026-03-01T11:59:59Z"), ("b", "2026-03-01T11:59:58Z")).rows + day(2, ("a", "2026-02-27T00:00:00Z"), "{broken").rows
    spark.createDataFrame([*raw, raw[0]], RAW_LANE_SCHEMA).write.parquet(f"{scratch}/lane_messages.parquet")
    registry(spark).write.parquet(f"{scratch}/lane_registry.parquet")
    return scratch


def test_a_late_event_joins_its_old_date_and_loads_can_be_repeated(spark, store):
    first = day(1, ("a", "2026-03-01T11:59:59Z"), "{broken")
    late = day(2, ("late", "2026-03-01T10:00:00Z"), ("b", "2026-03-02T11:59:00Z"))
    store.load(first.copy_last().df(spark), registry(spark))
    before = {f["folder"] for f in store.folders("records")}
    store.load(late.df(spark), registry(spark))
    assert before < {f["folder"] for f in store.folders("records")}
    events = {(r.event_id, str(r.d)) for r in store.parsed().collect()}
    assert events == {("a", "2026-03-01"), ("late", "2026-03-01"), ("b", "2026-03-02")}
    assert sorted((str(r.t_min), r.c) for r in store.counts().collect()) == [("2026-03-01 12:00:00", 1), ("2026-03-02 12:00:00", 2)]
    held, entries = read_all(store), len(store.log())
    store.load(first.df(spark), registry(spark))
    store.load(late.df(spark), registry(spark))
    assert read_all(store) == held and len(store.log()) == entries
    assert [(r.reason, r.value) for r in store.rejects().collect()] == [("malformed", "{broken")]


def test_a_batch_that_failed_half_way_is_not_seen(spark, store):
    raw = day(1, ("a", "2026-03-01T11:59:59Z"))
    store.write("counts", facts.fact_events_minute(decode.parse_lanes(raw.df(spark), registry(spark))).selectExpr("*", "to_date(t_min) d"), "failed")
    assert store.counts().count() == 0
    store.load(raw.df(spark), registry(spark), batch="one")
    store.load(day(2, ("b", "2026-03-02T11:59:59Z")).df(spark), registry(spark), batch="one")
    assert [r.c for r in store.counts().collect()] == [1]


def test_merged_folders_hold_the_same_and_take_in_later_batches(spark, store):
    same_minute = Raw()
    for i in range(4):
        same_minute.add("mongodb_cdc", envelope(f"2026-03-01T11:59:5{i}Z", event_id="o"), f"2026-03-01T12:00:0{i}")
        store.load(spark.createDataFrame(same_minute.rows[-1:], RAW_LANE_SCHEMA), registry(spark))
    held = read_all(store)
    assert store.read("counts").count() == 4
    store.compact()
    assert read_all(store) == held and store.read("counts").count() == 1
    assert all(len(store.folders(t)) == 1 for t in ("records", "counts", "lags", "entities"))
    entries = len(store.log())
    store.compact()
    assert len(store.log()) == entries
    store.load(same_minute.add("mongodb_cdc", envelope("2026-03-01T11:59:00Z"), "2026-03-01T12:00:30").df(spark), registry(spark))
    assert [r.c for r in store.counts().collect()] == [5] and store.parsed().count() == 5


def test_expired_dates_leave_the_tables_and_others_stay(spark, store):
    store.load(day(1, ("old", "2024-03-01T10:00:00Z"), ("new", "2024-03-02T10:00:00Z"), "{broken").df(spark), registry(spark))
    # From 1 March 2024 two calendar years end on 1 March 2026, at midnight.
    assert store.expire(dt.datetime(2026, 2, 28, 23, 59), {"records": "2 years"}) == []
    gone = store.expire(dt.datetime(2026, 3, 1), {"records": "2 years", "counts": "365 days"})
    assert [f.rsplit("/", 1)[1] for f in gone] == ["d=2024-03-01"] and store.unlisted_folders() == gone
    assert [r.event_id for r in store.parsed().collect()] == ["new"]
    assert store.counts().count() == 1 and store.rejects().count() == 1


def test_daily_loads_report_what_arrived(spark, tables):
    got = {(str(r.load_date), *r[1:]) for r in loads.load_lanes_daily(spark, tables).collect()}
    assert got == {("2026-03-01", "mongodb_cdc", 3, 2, 0, 1), ("2026-03-02", "mongodb_cdc", 2, 1, 1, 1)}


def test_jobs_read_the_named_store_and_decode_nothing(spark, tables):
    storage.ingest_lanes_batch(spark, tables, out=f"{tables}/kept")
    named = Tables(spark, tables, store=f"{tables}/kept")
    for job in (jobs.events_by_lane, jobs.fact_latency_minute, jobs.top_noisy_namespaces, jobs.vw_events, jobs.qa_drift):
        df = job(spark, named)
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "from_json" not in plan and any("/kept/" in f for f in df.inputFiles()), job.__name__
    assert rows(jobs.fact_events_minute(spark, named)) == rows(jobs.fact_events_minute(spark, tables))
    ranged = jobs.events_by_lane(spark, named, start="2026-03-02")
    assert [(r.time, r.c) for r in ranged.collect()] == [(dt.datetime(2026, 3, 2, 12), 1)]
    assert "PartitionFilters: [isnotnull(d" in ranged._jdf.queryExecution().executedPlan().toString()


def test_a_session_takes_in_new_arrivals(spark, tables):
    assert jobs.vw_events(spark, tables).count() == 3
    day(3, ("c", "2026-03-03T11:00:00Z")).df(spark).write.mode("append").parquet(f"{tables}/lane_messages.parquet")
    assert jobs.vw_events(spark, tables).count() == 4


def test_a_changed_fact_is_noticed(spark, tables):
    storage.ingest_lanes_batch(spark, tables, out=f"{tables}/kept")
    named = Tables(spark, tables, store=f"{tables}/kept")
    now = dt.datetime(2026, 3, 2, 12, 5)
    assert [r.passed for r in jobs.qa_ingest_reconcile(spark, named, now).collect()] == [True]
    assert storage.qa_snapshot_diff(spark, named).count() == 0
    store = EventStore(spark, f"{tables}/kept")
    store.commit("tampered", {"counts": store.count_deltas().filter("d = '2026-03-02'")})
    assert [(r.observed, r.threshold, r.passed) for r in jobs.qa_ingest_reconcile(spark, named, now).collect()] == [(1.0, 2.0, False)]
    assert sorted((r.side, r.n) for r in storage.qa_snapshot_diff(spark, named).collect()) == [("extra", 1), ("missing", 1)]


def test_jobs_accept_an_empty_raw_table(spark, scratch):
    spark.createDataFrame([], RAW_LANE_SCHEMA).write.parquet(f"{scratch}/lane_messages.parquet")
    registry(spark).write.parquet(f"{scratch}/lane_registry.parquet")
    assert storage.ingest_lanes_batch(spark, scratch).columns == PARSED_COLUMNS
    for job in (storage.ingest_lanes_batch, storage.raw_landing, storage.raw_to_top_namespaces, jobs.surprisal_24h, jobs.novel_event_report, storage.backfill_full,
                storage.backfill_window, loads.load_lanes_daily, loads.compact_event_store, storage.audit_landing):
        assert job(spark, scratch).collect() == [], job.__name__


def test_copies_of_a_busy_date_are_stored_once_whatever_its_pieces(spark, store, monkeypatch):
    monkeypatch.setattr("eventloom.store.PIECE_BYTES", 500)
    raw = day(1, *[(f"e{i}", "2026-03-01T11:00:00Z" if i % 2 else "2026-02-28T11:00:00Z") for i in range(40)], "{broken").df(spark)
    store.load(raw.unionByName(raw), registry(spark))
    assert sorted(r.event_id for r in store.parsed().collect()) == sorted(f"e{i}" for i in range(40))
    assert (store.rejects().count(), [r.received for r in store.arrivals().collect()]) == (1, [82])


def test_splits_are_small_unless_the_session_has_its_own_size(spark, scratch):
    own = spark.newSession()
    own.conf.set("spark.sql.files.maxPartitionBytes", "64m")
    own.conf.unset("spark.sql.files.openCostInBytes")
    EventStore(own, f"{scratch}/store")
    assert (own.conf.get("spark.sql.files.maxPartitionBytes"), own.conf.get("spark.sql.files.openCostInBytes")) == ("64m", "256k")


def test_a_daily_load_reads_only_its_own_date(spark, tables, monkeypatch):
    plans, load = [], EventStore.load
    monkeypatch.setattr(EventStore, "load", lambda store, raw, lanes: plans.append(raw._jdf.queryExecution().executedPlan().toString()) or load(store, raw, lanes))
    assert sum(r.received for r in loads.load_lanes_daily(spark, tables).collect()) == 5
    assert len(plans) == 2 and all("PartitionFilters: [isnotnull(day" in plan for plan in plans)


def test_a_load_of_one_date_is_written_by_several_tasks(spark, store, monkeypatch):
    dealt, write = [], EventStore._write_records
    monkeypatch.setattr("eventloom.store.PIECE_BYTES", 1 << 14)
    monkeypatch.setattr(EventStore, "_write_records", lambda store, records, pieces, attempt: dealt.append(pieces) or write(store, records, pieces, attempt))
    store.load(day(1, *[(f"e{i}", "2026-03-01T11:00:00Z") for i in range(60)]).df(spark), registry(spark))
    assert dealt[0][dt.date(2026, 3, 1)] >= 4 and store.parsed().count() == 60
