SELECT ts_event, ts_ingest, source, ns, event_id, event_type, severity, status, message
FROM parsed
WHERE lower(event_type) IN ('alert', 'incident')
   OR ((source IN ('splunk', 'dynatrace') OR starts_with(source, 'splunk_') OR starts_with(source, 'dynatrace_'))
       AND severity IN ('warn', 'error', 'critical'))
