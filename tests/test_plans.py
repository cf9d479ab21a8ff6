"""Plan checks: no Python in the hot path, pruned scans, bounded broadcasts."""

import os

from eventloom.operators import facts
from eventloom.plans import jobs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_core_jobs_have_no_python_udfs(spark, data_root):
    tables = os.path.join(data_root, "sf0.001")
    for name in ("fact_events_minute", "fact_latency_minute", "vw_alerts", "canonical_dims", "fact_mttd",
                 "temporal_window_join", "volume_anomalies"):
        plan = _plan(getattr(jobs, name)(spark, tables))
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan, name


def test_counts_scan_reads_only_needed_columns(spark, data_root):
    tables = os.path.join(data_root, "sf0.001")
    plan = _plan(facts.fact_events_minute(jobs.parsed_events(spark, tables)))
    lines = plan.splitlines()
    scans = [i for i, line in enumerate(lines) if "FileScan parquet" in line and "lane_messages" in line]
    assert scans and all("msg_key" not in lines[i] for i in scans)
    # No JSON parsing is pushed down next to the scan: decoding happens once,
    # after the input is spread over all cores.
    assert all("from_json" not in lines[i] and "CASE WHEN" not in lines[i] for i in scans)


def test_registry_is_broadcast(spark, data_root):
    plan = _plan(jobs.parsed_events(spark, os.path.join(data_root, "sf0.001")))
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan
