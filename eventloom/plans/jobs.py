"""Jobs over the stored tables, one per served query.

Every job has the signature ``job(spark, tables_dir, **params)`` and returns
a DataFrame.  Parameters default to "the whole data": open time ranges, and
``as_of`` equal to the latest ingest time in the raw records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import approx, cutover, decode, dims, episodes, facts, features, joins, panels, quality, risk, scorecard, scores, vectors, views, work_items
from ..session import reliable_checkpoint
from .context import JobContext


# -- decoding ---------------------------------------------------------------

def parsed_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The decoded event table, built lazily from the raw records."""
    return decode.parsed_events(JobContext(spark, tables_dir).decoded)


def quarantine_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected raw records per lane and reason."""
    return decode.quarantine_report(JobContext(spark, tables_dir).rejects)


# -- facts ------------------------------------------------------------------

def fact_events_minute(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events per ingest minute, namespace, event type, op and lane."""
    return JobContext(spark, tables_dir).counts


def fact_latency_minute(spark: SparkSession, tables_dir: str,
                        cap_ms: int | None = facts.DEFAULT_CAP_MS) -> DataFrame:
    """p50/p95 ingest lag per ingest minute, namespace and lane (lags capped at ``cap_ms``)."""
    return JobContext(spark, tables_dir).latency(cap_ms)


def fact_latency_rollup(spark: SparkSession, tables_dir: str, grain: str = "hour",
                        cap_ms: int | None = facts.DEFAULT_CAP_MS) -> DataFrame:
    """p50/p95/p99 lag per hour or day from merged minute histograms."""
    ctx = JobContext(spark, tables_dir)
    stored = cap_ms is not None and cap_ms <= facts.DEFAULT_CAP_MS
    return facts.fact_latency_rollup(ctx.store.lags(cap_ms) if stored else facts.latency_histogram(ctx.parsed, "minute", cap_ms), grain)


def fact_order_failures_minute(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Failed and payment-failed events per ingest minute, namespace and lane."""
    return facts.fact_order_failures_minute(JobContext(spark, tables_dir).parsed)


def fact_jira_start_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ticket transitions into in-progress per ingest hour, namespace and lane."""
    return facts.fact_jira_start_hour(JobContext(spark, tables_dir).parsed)


def fact_events_hour(spark: SparkSession, tables_dir: str, grain: str = "hour") -> DataFrame:
    """Minute counts re-summed to hour or day grain."""
    return facts.fact_events_rollup(JobContext(spark, tables_dir).count_deltas, grain)


def fact_errors_minute(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events, error/warn events and their share per ingest minute and namespace."""
    return facts.fact_errors_minute(JobContext(spark, tables_dir).parsed)


def fact_orders_per_minute(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order creates, updates and deletes per ingest minute and namespace."""
    return facts.fact_orders_per_minute(JobContext(spark, tables_dir).parsed)


def fact_ticket_resolution_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Median minutes from a ticket's first open to its first later done, per namespace."""
    return facts.fact_ticket_resolution_time(JobContext(spark, tables_dir).parsed)


def entity_last_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current state of each entity (newest event by event time), deleted entities left out."""
    return facts.entity_last_value(JobContext(spark, tables_dir).parsed)


def surprisal_24h(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Score the 24 hours before ``as_of`` and add them to the stored scores as a version of their own.

    A version that is stored already is not scored again.
    """
    ctx = JobContext(spark, tables_dir)
    moment = spark.range(1).select(ctx.as_of(as_of)).first()[0]
    if moment is None:
        return ctx.store.read("scores").drop("d")
    asof = F.lit(moment).cast("timestamp")
    ctx.store.add_scores(facts.surprisal_scores(ctx.parsed, asof), [moment])
    return ctx.store.read("scores").filter((F.col("d") == F.to_date(asof)) & (F.col("asof_ts") == asof)).drop("d")


def novel_event_report(spark: SparkSession, tables_dir: str, min_bits: float = 10.0) -> DataFrame:
    """Kinds of event per arrival date that were rare or unseen in the 24 hours before that date.

    The scores of every date are versions of the stored score table, and each
    date is compared with its own version only.
    """
    ctx = JobContext(spark, tables_dir)
    daily = facts.daily_surprisal_scores(ctx.parsed)
    ctx.store.add_scores(daily, [r["asof_ts"] for r in daily.select("asof_ts").distinct().collect()])
    return scores.novel_events(ctx.parsed, ctx.store.read("scores"), min_bits)


def event_entropy(spark: SparkSession, tables_dir: str, grain: str = "hour") -> DataFrame:
    """Shannon entropy of the event-type/op mix per bucket and namespace."""
    return facts.event_entropy(JobContext(spark, tables_dir).count_deltas, grain)


# -- dashboard panels ---------------------------------------------------------

def events_by_lane(spark: SparkSession, tables_dir: str, start=None, end=None) -> DataFrame:
    """Dashboard series: events per minute and lane in a time range."""
    return panels.events_by(JobContext(spark, tables_dir).count_deltas, "lane", start, end)


def events_by_type(spark: SparkSession, tables_dir: str, start=None, end=None) -> DataFrame:
    """Dashboard series: events per minute and event type in a time range."""
    return panels.events_by(JobContext(spark, tables_dir).count_deltas, "event_type", start, end)


def events_by_ns(spark: SparkSession, tables_dir: str, start=None, end=None) -> DataFrame:
    """Dashboard series: events per minute and namespace in a time range."""
    return panels.events_by(JobContext(spark, tables_dir).count_deltas, "ns", start, end)


def events_last_hour(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Total events in the hour before ``as_of`` (0 when none)."""
    ctx = JobContext(spark, tables_dir)
    return panels.events_last_hour(ctx.count_deltas, ctx.as_of(as_of))


def avg_lag_minute(spark: SparkSession, tables_dir: str, start=None, end=None) -> DataFrame:
    """Mean uncapped ingest lag per ingest minute in a time range."""
    return panels.avg_lag_minute(JobContext(spark, tables_dir).parsed, start, end)


def op_mix_by_ns(spark: SparkSession, tables_dir: str, start=None, end=None) -> DataFrame:
    """Event counts per namespace and op in a time range, largest first."""
    return panels.op_mix_by_ns(JobContext(spark, tables_dir).parsed, start, end)


def latency_p95_trend(spark: SparkSession, tables_dir: str, start=None, end=None) -> DataFrame:
    """p95 lag over time per namespace and lane."""
    return panels.latency_p95_trend(JobContext(spark, tables_dir).latency(), start, end)


def distinct_lanes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sorted list of lanes that have counts."""
    return panels.distinct_lanes(JobContext(spark, tables_dir).count_deltas)


def recent_events(spark: SparkSession, tables_dir: str, as_of=None, limit: int = 200) -> DataFrame:
    """Newest events of the last hour, message cut to 200 characters."""
    ctx = JobContext(spark, tables_dir)
    return panels.recent_events(ctx.parsed, ctx.as_of(as_of), limit)


def recent_alerts(spark: SparkSession, tables_dir: str, start=None, end=None, limit: int = 500) -> DataFrame:
    """Newest warn or error events in a range, whatever their type."""
    return panels.recent_alerts(JobContext(spark, tables_dir).parsed, start, end, limit)


def top_noisy_namespaces(spark: SparkSession, tables_dir: str, as_of=None, k: int = 10) -> DataFrame:
    """Ten busiest namespaces of the 24 hours before ``as_of``."""
    ctx = JobContext(spark, tables_dir)
    return panels.top_noisy_namespaces(ctx.count_deltas, ctx.as_of(as_of), k)


def latency_series(spark: SparkSession, tables_dir: str, start=None, end=None) -> DataFrame:
    """p50 and p95 stacked in long form over time."""
    return panels.latency_series(JobContext(spark, tables_dir).latency(), start, end)


def overview_dashboard(spark: SparkSession, tables_dir: str, as_of=None, start=None, end=None) -> DataFrame:
    """All numeric panels of the overview dashboard in one table, by default for the six hours before ``as_of``."""
    ctx = JobContext(spark, tables_dir)
    now = ctx.as_of(as_of)
    start, end = now - F.expr("INTERVAL 6 HOURS") if start is None else start, now if end is None else end
    counts, latency, parsed = ctx.count_deltas, ctx.latency(), ctx.parsed
    return panels.stacked({
        "events_by_lane": panels.events_by(counts, "lane", start, end),
        "events_by_type": panels.events_by(counts, "event_type", start, end),
        "events_by_ns": panels.events_by(counts, "ns", start, end),
        "latency_series": panels.latency_series(latency, start, end),
        "latency_p95_trend": panels.latency_p95_trend(latency, start, end),
        "avg_lag_minute": panels.avg_lag_minute(parsed, start, end),
        "op_mix_by_ns": panels.op_mix_by_ns(parsed, start, end),
        "top_noisy_namespaces": panels.top_noisy_namespaces(counts, now),
        "events_last_hour": panels.events_last_hour(counts, now),
    })


# -- views --------------------------------------------------------------------

def vw_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten-column event view without the payload."""
    return views.vw_events(JobContext(spark, tables_dir).parsed)


def vw_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alert and incident events plus warn/error/critical events of the monitoring vendors."""
    return views.vw_alerts(JobContext(spark, tables_dir).parsed)


def vw_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Data changes, commits and deploys with commit SHA and ticket id."""
    return views.vw_changes(JobContext(spark, tables_dir).parsed)


def vw_comments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chat comments with the ticket ids their text mentions."""
    return views.vw_comments(JobContext(spark, tables_dir).parsed)


def canonicalize_severity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Standard severity level per event; unmapped severities pass through."""
    ctx = JobContext(spark, tables_dir)
    return views.canonicalize_severity(ctx.parsed, ctx.tables.severity_levels())


def restricted_view(spark: SparkSession, tables_dir: str,
                    sensitive: tuple[str, ...] = ("message", "event_id"),
                    row_filter: str = "ns <> 'security'") -> DataFrame:
    """Event view with sensitive columns hashed and rows filtered."""
    return views.restricted_view(JobContext(spark, tables_dir).parsed, sensitive, row_filter)


def canonical_dims(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Canonical service, env, account and region per event."""
    ctx = JobContext(spark, tables_dir)
    return dims.canonical_dims(ctx.parsed, ctx.tables.service_aliases())


def extract_ticket_ids(spark: SparkSession, tables_dir: str, pattern: str = views.TICKET_ID_PATTERN) -> DataFrame:
    """Ticket ids found in commit and chat text, one row per event and id."""
    return dims.extract_ticket_ids(JobContext(spark, tables_dir).parsed, pattern)


# -- scores -------------------------------------------------------------------

def compact_latest_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current rarity score per key of the versioned score table."""
    return scores.compact_latest_scores(JobContext(spark, tables_dir).tables.score_versions())


def vw_events_enriched(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events with their key's current rarity score (0.0 when unscored)."""
    ctx = JobContext(spark, tables_dir)
    latest = scores.compact_latest_scores(ctx.tables.score_versions())
    return scores.vw_events_enriched(ctx.parsed, latest)


# -- cross-source joins -------------------------------------------------------

def fact_alerts_per_service(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alert counts by severity, namespace and canonical service."""
    ctx = JobContext(spark, tables_dir)
    return joins.fact_alerts_per_service(ctx.parsed, ctx.tables.service_aliases())


def fact_commits_per_ticket(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct commit SHAs linked to each known ticket."""
    return joins.fact_commits_per_ticket(JobContext(spark, tables_dir).parsed)


def fact_service_minute(spark: SparkSession, tables_dir: str, event_type: str = "deploy") -> DataFrame:
    """Created deploys (or incidents) per event minute and canonical service."""
    ctx = JobContext(spark, tables_dir)
    return joins.fact_service_minute(ctx.parsed, ctx.tables.service_aliases(), event_type)


def incidents_after_deploys(spark: SparkSession, tables_dir: str, window_minutes: int = 30) -> DataFrame:
    """Incidents of the same service in the 30 minutes after each deploy minute."""
    ctx = JobContext(spark, tables_dir)
    aliases = ctx.tables.service_aliases()
    return joins.incidents_after_deploys(joins.fact_service_minute(ctx.parsed, aliases, "deploy"),
                                         joins.fact_service_minute(ctx.parsed, aliases, "incident"),
                                         window_minutes)


def alerts_dim_service(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alerts with the owning team, tier and on-call rota of their service."""
    ctx = JobContext(spark, tables_dir)
    return joins.alerts_dim_service(ctx.parsed, ctx.tables.service_aliases(), ctx.tables.service_catalog())


def cross_source_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Splunk and Dynatrace alert counts side by side per service, host and pod."""
    ctx = JobContext(spark, tables_dir)
    return joins.cross_source_alerts(ctx.parsed, ctx.tables.service_aliases())


def git_jira_join(spark: SparkSession, tables_dir: str, as_of=None, days: int = 7) -> DataFrame:
    """Commits of the last days paired with every event of the ticket they name."""
    ctx = JobContext(spark, tables_dir)
    return joins.git_jira_join(ctx.parsed, ctx.as_of(as_of), days)


def temporal_window_join(spark: SparkSession, tables_dir: str, before_minutes: int = 60,
                         after_minutes: int = 0) -> DataFrame:
    """API calls of the same service in the hour before each incident opens."""
    ctx = JobContext(spark, tables_dir)
    return joins.temporal_window_join(ctx.parsed, ctx.tables.service_aliases(), before_minutes, after_minutes)


def comments_per_ticket(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chat comments mentioning each known ticket."""
    return joins.comments_per_ticket(JobContext(spark, tables_dir).parsed)


def fact_mttd(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean seconds from a log error to the next alert of the same service."""
    ctx = JobContext(spark, tables_dir)
    return joins.fact_mttd(ctx.parsed, ctx.tables.service_aliases())


def fact_lead_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Minutes from each commit to the first deploy of its SHA at or after it."""
    return joins.fact_lead_time(JobContext(spark, tables_dir).parsed)


def alert_episodes(spark: SparkSession, tables_dir: str, gap_minutes: float = 30) -> DataFrame:
    """Alert storms per service as episodes, with the incidents they led to."""
    ctx = JobContext(spark, tables_dir)
    return episodes.alert_episodes(ctx.parsed, ctx.tables.service_aliases(), gap_minutes)


def incident_change_trace(spark: SparkSession, tables_dir: str, window_minutes: int = 30) -> DataFrame:
    """Each incident with the last deploy of its service before it, the commit, its author and tickets."""
    ctx = JobContext(spark, tables_dir)
    return joins.incident_change_trace(ctx.parsed, ctx.tables.service_aliases(), window_minutes)


def lane_version_overlap(spark: SparkSession, tables_dir: str, start=None, end=None) -> DataFrame:
    """Two versions of a lane compared event by event during a cut-over."""
    tables = JobContext(spark, tables_dir).tables
    events = decode.parse_lanes(tables.lane_messages("cutover_messages"), tables.lane_registry())
    return cutover.lane_version_overlap(panels.time_filter(events, "ts_event", start, end), tables.lane_registry())


def link_work_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tickets, commits, deploys and comments grouped by the piece of work they belong to."""
    return work_items.link_work_items(JobContext(spark, tables_dir).parsed)


def ticket_delivery_timeline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each ticket from opening through first commit and deploy to done."""
    return work_items.ticket_delivery_timeline(JobContext(spark, tables_dir).parsed)


def alert_flapping(spark: SparkSession, tables_dir: str, n: int = 3) -> DataFrame:
    """Alerts that switch between firing and resolved more than ``n`` times in an hour."""
    return episodes.alert_flapping(JobContext(spark, tables_dir).parsed, n)


# -- features -----------------------------------------------------------------

def align_series(spark: SparkSession, tables_dir: str, grain_minutes: int = 5, start=None, end=None) -> DataFrame:
    """Errors, alerts, incidents, deploys and tickets on one zero-filled time spine."""
    return features.align_series(JobContext(spark, tables_dir).parsed, grain_minutes,
                                 panels.ts(start), panels.ts(end))


def lag_lead_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per service and minute: errors 5 min before, deploys 15 min before, tickets 30 min after."""
    ctx = JobContext(spark, tables_dir)
    return features.lag_lead_features(ctx.parsed, ctx.tables.service_aliases())


def lag_correlation(spark: SparkSession, tables_dir: str, a: str = "deploys", b: str = "incidents",
                    lags=range(-12, 13), grain_minutes: int = 5, start=None, end=None) -> DataFrame:
    """Pearson correlation of two aligned series at each lag."""
    aligned = features.align_series(JobContext(spark, tables_dir).parsed, grain_minutes, panels.ts(start), panels.ts(end))
    return features.lag_correlation(aligned, a, b, lags, grain_minutes)


def fact_ticket_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ticket moves into in-progress from a different (or no) status, per hour and namespace."""
    return features.fact_ticket_changes(JobContext(spark, tables_dir).parsed)


def volume_anomalies(spark: SparkSession, tables_dir: str, trailing: int = 24, z: float = 3.0) -> DataFrame:
    """Hourly volume z-score per namespace against its trailing zero-filled hours."""
    return features.volume_anomalies(JobContext(spark, tables_dir).counts, trailing, z)


# -- data quality -------------------------------------------------------------

def qa_non_empty(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Check: the minute fact has rows for the day of ``as_of``."""
    ctx = JobContext(spark, tables_dir)
    return quality.qa_non_empty(ctx.counts, ctx.as_of(as_of))


def qa_dim_hygiene(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Check: required dimensions of the minute fact are never empty."""
    return quality.qa_dim_hygiene(JobContext(spark, tables_dir).counts)


def qa_cardinality(spark: SparkSession, tables_dir: str, limit: int = 10_000) -> DataFrame:
    """Check: distinct namespaces stay under the limit."""
    return quality.qa_cardinality(JobContext(spark, tables_dir).count_deltas, "ns", limit)


def qa_latency_cap(spark: SparkSession, tables_dir: str, limit_ms: int = 30_000) -> DataFrame:
    """Check per lane: the largest uncapped p95 stays below the limit."""
    return quality.qa_latency_cap(JobContext(spark, tables_dir).latency(cap_ms=None), limit_ms)


def qa_drift(spark: SparkSession, tables_dir: str, as_of=None, tolerance: float = 0.5) -> DataFrame:
    """Check per lane: events of the last 7 days against the 7 before."""
    ctx = JobContext(spark, tables_dir)
    return quality.qa_drift(ctx.count_deltas, ctx.as_of(as_of), tolerance)


def qa_late_events(spark: SparkSession, tables_dir: str, max_lag_ms: int = 30_000) -> DataFrame:
    """Check per lane: late and future-dated events."""
    return quality.qa_late_events(JobContext(spark, tables_dir).parsed, max_lag_ms)


def qa_ingest_reconcile(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Check per lane: parsed rows equal fact totals over the last ten whole minutes."""
    ctx = JobContext(spark, tables_dir)
    return quality.qa_ingest_reconcile(ctx.parsed, ctx.counts, ctx.as_of(as_of))


def lane_error_budget(spark: SparkSession, tables_dir: str, limit_ms: int = 30_000, target: float = 0.95) -> DataFrame:
    """Per lane and hour, how much of the late arrivals that the service level allows is used up."""
    ctx = JobContext(spark, tables_dir)
    lags = ctx.store.lags() if limit_ms <= facts.DEFAULT_CAP_MS else facts.latency_histogram(ctx.parsed, cap_ms=None)
    return quality.lane_error_budget(lags, limit_ms, target)


# -- approximate, scorecards, vectors, models ---------------------------------

def approx_distinct_entities(spark: SparkSession, tables_dir: str, rsd: float = 0.02) -> DataFrame:
    """Estimated distinct entities per ingest day and namespace (HyperLogLog++)."""
    return approx.approx_distinct_entities(JobContext(spark, tables_dir).parsed, rsd)


def approx_latency_quantiles(spark: SparkSession, tables_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50/p95/p99 of uncapped lags per ingest hour and lane."""
    return approx.approx_latency_quantiles(JobContext(spark, tables_dir).parsed, accuracy)


def service_daily_scorecard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily alerts, incidents, deploys and failed deploys per service with its team."""
    ctx = JobContext(spark, tables_dir)
    return scorecard.service_daily_scorecard(ctx.parsed, ctx.tables.service_aliases(), ctx.tables.service_catalog())


def link_by_embedding(spark: SparkSession, tables_dir: str, k: int = 3, chunk: int = vectors.CHUNK) -> DataFrame:
    """Best-matching tickets of the same block for each comment by cosine similarity."""
    return vectors.link_by_embedding(JobContext(spark, tables_dir).tables.text_vectors(), k, chunk)


def incident_risk_model(spark: SparkSession, tables_dir: str, test_days: int = 3) -> DataFrame:
    """Held-out incident probabilities per service and minute.

    Trained on all minutes before the last ``test_days`` days of events and
    scored on those days.
    """
    ctx = JobContext(spark, tables_dir)
    # Scaling, training and scoring each read the features, so they are built once and stored.
    feats = reliable_checkpoint(risk.risk_features(ctx.parsed, ctx.tables.service_aliases()))
    split_at = ctx.as_of() - F.make_dt_interval(days=F.lit(test_days))
    _, scored = risk.incident_risk_model(feats, split_at)
    return scored
