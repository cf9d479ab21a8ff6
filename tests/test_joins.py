import datetime as dt
import random

from pyspark.sql import functions as F

from eventloom.operators import  vectors

T0 = dt.datetime(2026, 3, 1, 0, 0, 0)


def _t(seconds):
    return T0 + dt.timedelta(seconds=seconds)


def test_link_by_embedding_brute_force(spark):
    import numpy as np
    rng = np.random.default_rng(0)
    rows = []
    for b in ("A", "B"):
        for i in range(25):
            rows.append((f"{b}-{i}", "ticket", b, [float(x) for x in rng.normal(size=4)]))
        for i in range(10):
            rows.append((f"c{b}{i}", "comment", b, [float(x) for x in rng.normal(size=4)]))
    rows += [("cz", "comment", None, [1.0, 0.0, 0.0, 0.0]), ("c0", "comment", "A", [0.0, 0.0, 0.0, 0.0]),
             ("cn", "comment", "A", None), ("A-dup", "ticket", "A", rows[0][3])]
    df = spark.createDataFrame(rows, "entity_id string, kind string, block string, embedding array<float>")
    got = {(r.comment_id, r.rank): (r.ticket_id, r.cosine)
           for r in vectors.link_by_embedding(df, k=3, chunk=8).collect()}
    f32 = lambda v: np.asarray(v, dtype=np.float32).astype(np.float64)
    for cid, kind, block, emb in rows:
        if kind != "comment" or block is None or emb is None or not any(emb):
            assert not any(key[0] == cid for key in got)
            continue
        c = f32(emb) / np.linalg.norm(f32(emb))
        scored = []
        for tid, tk, tb, te in rows:
            if tk == "ticket" and tb == block:
                scored.append((-(c @ (f32(te) / np.linalg.norm(f32(te)))), tid))
        best = sorted(scored)[:3]
        for rank, (neg, tid) in enumerate(best, start=1):
            assert got[(cid, rank)][0] == tid and abs(got[(cid, rank)][1] + neg) < 1e-9


def test_vectors_of_a_large_block_are_sent_once(spark, monkeypatch):
    def received(k):
        def count(comments, tickets):
            import pyarrow as pa
            return pa.table({"comment_id": [str(len(comments))], "ticket_id": [str(len(tickets))], "cosine": [1.0]})
        return count

    monkeypatch.setattr(vectors, "_top_k_fn", received)
    rows = spark.range(5000).selectExpr("string(id) entity_id", "if(id < 3000, 'comment', 'ticket') kind", "'A' block", "array(1f, float(id)) embedding")
    assert [(r.comment_id, r.ticket_id) for r in vectors.link_by_embedding(rows).collect()] == [("3000", "2000")]


def test_equal_vectors_rank_by_ticket_id(spark):
    rows = spark.range(6000).selectExpr("format_string('t%04d', id) entity_id", "'ticket' kind", "'A' block", "array(0.1f, 0.7f, 0.3f * float(id % 2)) embedding")
    comment = spark.createDataFrame([("c", "comment", "A", [0.1, 0.7, 0.0])], rows.schema)
    for chunk in (vectors.CHUNK, 1000):
        assert [r.ticket_id for r in vectors.link_by_embedding(rows.unionByName(comment), 3, chunk).orderBy("rank").collect()] == ["t0000", "t0002", "t0004"]
