"""DuckDB SQL reference implementations of the service log queries."""

EVENTS_CTE = """
WITH log AS (SELECT DISTINCT * FROM service_log),
errors AS (
  SELECT service_name, event_time, coalesce(error_type, 'unknown') AS error_type
  FROM log WHERE kind = 'error'
), jobs AS (
  SELECT *, replace(job_event, 'started', 'processing') AS job_status
  FROM log
  WHERE kind = 'job' AND job_id IS NOT NULL
    AND job_event IN ('queued', 'started', 'validating', 'completed', 'failed')
)"""

SLI_METRICS = f"""{EVENTS_CTE},
recent AS (
  FROM log WHERE kind = 'request'
  QUALIFY row_number() OVER (PARTITION BY service_name ORDER BY event_time DESC, event_id DESC)
    <= 10000
)
SELECT service_name, count(*) AS requests, count(*) FILTER (http_status >= 500) AS errors,
       100 * errors / requests AS error_rate_pct, 100 - error_rate_pct AS availability_pct,
       coalesce(quantile_cont(duration_ms, 0.5), 0) AS p50_ms,
       coalesce(quantile_cont(duration_ms, 0.95), 0) AS p95_ms,
       coalesce(quantile_cont(duration_ms, 0.99), 0) AS p99_ms
FROM recent GROUP BY service_name
"""

SLO_ERROR_BUDGET_REPORT = f"""
WITH budgets AS (
  SELECT service_name, slo, requests, actual, target::double AS target, met, burn_rate_pct,
         CASE WHEN burn_rate_pct < 50 THEN 'ok' WHEN burn_rate_pct < 80 THEN 'warning'
              ELSE 'critical' END AS budget_status
  FROM ({SLI_METRICS}), LATERAL (VALUES
    ('availability', availability_pct, 99.5, availability_pct >= 99.5,
     200 * greatest(0, 99.5 - availability_pct)),
    ('p95_latency', p95_ms, 500, p95_ms <= 500, p95_ms / 5),
    ('error_rate', error_rate_pct, 1, error_rate_pct <= 1, 100 * error_rate_pct)
  ) objectives(slo, actual, target, met, burn_rate_pct)
)
SELECT *, if(bool_and(met) OVER service, 'healthy', 'degraded') AS service_health,
       arg_max(budget_status, burn_rate_pct) OVER service AS service_budget
FROM budgets WINDOW service AS (PARTITION BY service_name)
"""

JOB_QUEUE_METRICS = f"""{EVENTS_CTE},
marked AS (
  SELECT *, event_time >= '2025-06-30 23:00:00' AS recent,
         if(recent AND job_event = 'completed' AND duration_ms > 0, duration_ms, NULL) AS took,
         row_number() OVER (PARTITION BY service_name, job_id
                            ORDER BY event_time DESC, event_id DESC) = 1 AS is_state
  FROM jobs WHERE job_event <> 'validating' AND event_time <= '2025-07-01'
)
SELECT service_name, count(*) FILTER (is_state AND job_event = 'queued') AS queue_depth,
       count(*) FILTER (is_state AND job_event = 'started') AS jobs_processing,
       count(*) FILTER (recent AND job_event = 'completed') AS completed_1h,
       count(*) FILTER (recent AND job_event = 'failed') AS failed_1h,
       coalesce(avg(took), 0) AS avg_processing_ms,
       coalesce(quantile_cont(took, 0.95), 0) AS p95_processing_ms
FROM marked GROUP BY service_name
"""

STUCK_JOBS = f"""{EVENTS_CTE}
SELECT service_name, job_id, job_status, event_time AS updated_at, engine_name,
       datesub('minute', event_time, TIMESTAMP '2025-07-01') AS idle_minutes
FROM (SELECT DISTINCT ON (service_name, job_id) * FROM jobs WHERE event_time <= '2025-07-01'
      ORDER BY event_time DESC, event_id DESC)
WHERE job_event IN ('started', 'validating') AND event_time < '2025-06-30 23:30:00'
"""

ERROR_SPIKES = f"""{EVENTS_CTE},
counts AS (
  SELECT service_name, spike_time, error_type, count(*) AS n
  FROM (SELECT DISTINCT service_name, event_time AS spike_time FROM errors)
  JOIN errors USING (service_name)
  WHERE event_time BETWEEN spike_time - INTERVAL 60 SECOND AND spike_time GROUP BY ALL
)
SELECT service_name, spike_time, sum(n)::bigint AS error_count,
       first(error_type ORDER BY n DESC, error_type) AS top_error_type, max(n) AS top_type_count
FROM counts GROUP BY service_name, spike_time HAVING sum(n) >= 10
"""

AUDIT_TRAIL_SEARCH = f"""{EVENTS_CTE},
found AS (
  SELECT 'recent' AS search_name, * FROM log
  UNION ALL SELECT 'auth_since_noon', * FROM log
  WHERE audit_type = 'auth' AND event_time >= '2025-06-30 12:00:00'
  UNION ALL SELECT 'system_etl', * FROM log WHERE actor = 'system' AND audit_type = 'etl'
)
SELECT search_name,
       row_number() OVER (PARTITION BY search_name ORDER BY event_time DESC, event_id DESC)::int
         AS place,
       event_id, event_time, actor, audit_type, audit_action, audit_status
FROM found WHERE kind = 'audit' QUALIFY place <= 100
"""
