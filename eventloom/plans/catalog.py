"""Where each served query lives and which reference SQL states its result."""

from __future__ import annotations

from collections.abc import Callable

from . import jobs, loads, storage, streams

# Query name -> reference SQL file (under ``sql/``) that states its result.
REFERENCE_SQL = {
    "ingest_lanes_batch": "parsed_events",
    "stream_lanes": "parsed_events",
    "ingest_cdc_changes": "cdc_events",
    "raw_landing": "raw_landing",
    "fact_events_minute": "fact_events_minute",
    "fact_latency_minute": "fact_latency_minute",
    "stream_event_counts": "fact_events_minute",
    "stream_latency": "fact_latency_minute",
    "apply_retention": "apply_retention",
    "backfill_window": "fact_events_minute",
    "backfill_full": "fact_events_minute",
    "compact_latest_scores": "compact_latest_scores",
    "compact_additive_counts": "fact_events_minute",
    "export_events_csv": "ordered_event_export",
    "vw_events": "vw_events",
    "vw_alerts": "vw_alerts",
    "vw_changes": "vw_changes",
    "vw_comments": "vw_comments",
    "canonicalize_severity": "canonicalize_severity",
    "canonical_dims": "canonical_dims",
    "extract_ticket_ids": "extract_ticket_ids",
    "restricted_view": "restricted_view",
    "fact_order_failures_minute": "fact_order_failures_minute",
    "fact_jira_start_hour": "fact_jira_start_hour",
    "build_fact": "fact_events_minute",
    "fact_events_hour": "fact_events_hour",
    "fact_latency_rollup": "fact_latency_rollup",
    "fact_errors_minute": "fact_errors_minute",
    "fact_orders_per_minute": "fact_orders_per_minute",
    "fact_ticket_resolution_time": "fact_ticket_resolution_time",
    "fact_alerts_per_service": "fact_alerts_per_service",
    "fact_commits_per_ticket": "fact_commits_per_ticket",
    "fact_service_minute": "fact_service_minute",
    "entity_last_value": "entity_last_value",
    "surprisal_24h": "surprisal_24h",
    "event_entropy": "event_entropy",
    "events_by_lane": "events_by_lane",
    "events_by_type": "events_by_type",
    "events_by_ns": "events_by_ns",
    "events_last_hour": "events_last_hour",
    "avg_lag_minute": "avg_lag_minute",
    "op_mix_by_ns": "op_mix_by_ns",
    "latency_p95_trend": "latency_p95_trend",
    "distinct_lanes": "distinct_lanes",
    "recent_events": "recent_events",
    "recent_alerts": "recent_alerts",
    "top_noisy_namespaces": "top_noisy_namespaces",
    "latency_series": "latency_series",
    "raw_to_top_namespaces": "top_noisy_namespaces",
    "vw_events_enriched": "vw_events_enriched",
    "git_jira_join": "git_jira_join",
    "incidents_after_deploys": "incidents_after_deploys",
    "alerts_dim_service": "alerts_dim_service",
    "cross_source_alerts": "cross_source_alerts",
    "align_series": "align_series",
    "temporal_window_join": "temporal_window_join",
    "comments_per_ticket": "comments_per_ticket",
    "link_by_embedding": "link_by_embedding",
    "fact_mttd": "fact_mttd",
    "fact_lead_time": "fact_lead_time",
    "lag_lead_features": "lag_lead_features",
    "lag_correlation": "lag_correlation",
    "fact_ticket_changes": "fact_ticket_changes",
    "volume_anomalies": "volume_anomalies",
    "qa_non_empty": "qa_non_empty",
    "qa_dim_hygiene": "qa_dim_hygiene",
    "qa_cardinality": "qa_cardinality",
    "qa_latency_cap": "qa_latency_cap",
    "qa_drift": "qa_drift",
    "qa_late_events": "qa_late_events",
    "qa_ingest_reconcile": "qa_ingest_reconcile",
    "qa_snapshot_diff": "snapshot_diff_unchanged",
    "quarantine_report": "quarantine_report",
    "mirror_cdc_documents": "live_documents",
    "stream_entity_state": "entity_last_value",
    "stream_alerts_enriched": "alert_events_enriched",
    "service_daily_scorecard": "service_daily_scorecard",
    "load_lanes_daily": "load_lanes_daily",
    "compact_event_store": "compact_event_store",
    "alert_episodes": "alert_episodes",
    "audit_landing": "audit_landing",
    "document_history": "document_history",
    "novel_event_report": "novel_event_report",
    "incident_change_trace": "incident_change_trace",
    "overview_dashboard": "overview_dashboard",
    "alert_flapping": "alert_flapping",
    "lane_error_budget": "lane_error_budget",
    "publish_checked_facts": "publish_checked_facts",
    "ticket_delivery_timeline": "ticket_delivery_timeline",
}

# Results whose row order is part of the answer.
ORDERED = {"export_events_csv"}


def job(name: str) -> Callable:
    """The ``(spark, tables_dir)`` function serving a query."""
    for module in (storage, streams, loads, jobs):
        fn = getattr(module, name, None)
        if callable(fn):
            return fn
    raise KeyError(name)
