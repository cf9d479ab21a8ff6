import datetime as dt
import json

from eventloom.plans import storage
from eventloom.schema import RAW_CDC_SCHEMA
from eventloom.sources import cdc


def _change(op, oid, ms, status=None, coll="orders", db="demo"):
    # Made-up change records shaped like a change-data-capture connector's output.
    after = None if op == "d" else json.dumps({"_id": {"$oid": oid}, "status": status})
    return json.dumps({"op": op, "ts_ms": ms + 5, "after": after,
                       "source": {"db": db, "collection": coll, "ts_ms": ms, "snapshot": "false"}})


def _rows(spark, values):
    now = dt.datetime(2026, 3, 1, 12, 0)
    return spark.createDataFrame(
        [("t", 0, i, json.dumps({"id": json.dumps({"$oid": oid})}), now, v) for i, (oid, v) in enumerate(values)],
        RAW_CDC_SCHEMA)


def test_cdc_envelope_and_mirror(spark):
    a, b = "a" * 24, "b" * 24
    values = [(a, _change("c", a, 1000, "created")), (a, _change("u", a, 3000, "paid")),
              (b, _change("c", b, 1000, "created")), (b, _change("d", b, 2000)),
              (a, None), (a, '{"op": "u", "after"'), (a, _change("u", a, 9000, "x", coll="carts")),
              (a, _change("u", a, 9000, "x", db="archive")),
              # deliberately broken texts, made up for the test
              (a, _change("u", a, 9000, "x") + "} junk"), (a, _change("u", a, 9000, "x") + "}" + _change("u", a, 9000, "x"))]
    changes = cdc.cdc_to_envelope(_rows(spark, values))
    rows = {r.kafka_offset: r for r in changes.collect()}
    assert sorted(rows) == [0, 1, 2, 3]
    assert rows[0].event_id == a and rows[0].ns == "orders" and rows[0].status == "created"
    assert rows[0].ts_event == dt.datetime(1970, 1, 1, 0, 0, 1)
    assert rows[3].payload_json == "{}" and rows[3].op == "d"
    state = cdc.merge_documents(None, changes)
    again = cdc.merge_documents(state, changes)          # replaying is harmless
    live = sorted((r.event_id, r.status) for r in cdc.live_documents(again).collect())
    assert live == [(a, "paid")]
    # An older change replayed after the delete does not bring the document back.
    older = cdc.cdc_to_envelope(_rows(spark, [(b, _change("u", b, 1500, "late"))]))
    assert sorted(r.event_id for r in cdc.live_documents(cdc.merge_documents(again, older)).collect()) == [a]


def test_each_run_merges_into_the_stored_documents(spark, scratch):
    a, b = "a" * 24, "b" * 24
    for load, values in enumerate([[(a, _change("c", a, 1000, "created")), (b, _change("c", b, 1000, "created"))],
                                   [(a, _change("u", a, 3000, "paid")), (b, _change("d", b, 2000))], [(b, _change("u", b, 1500, "late"))]]):
        _rows(spark, values).write.parquet(f"{scratch}/{load}/cdc_changes.parquet")
    runs = [sorted((r.event_id, r.status) for r in storage.mirror_cdc_documents(spark, f"{scratch}/{load}", out=f"{scratch}/kept").collect()) for load in (0, 1, 2, 0)]
    assert runs == [[(a, "created"), (b, "created")], [(a, "paid")], [(a, "paid")], [(a, "paid")]]
