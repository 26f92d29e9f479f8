"""DuckDB SQL for the expected final results of the streaming queries over the full extracts."""

from starloom.domains.duckdb_dialect import trimmed
from starloom.domains.energy.duckdb_sql import READINGS
from starloom.domains.operations.duckdb_sql import EVENTS_CTE, JOB_QUEUE_METRICS

STREAM_ERROR_SPIKES = f"""{EVENTS_CTE},
counts AS (
  SELECT service_name, error_type, count(*) AS n,
         time_bucket(INTERVAL 10 SECOND, event_time) - to_seconds(10 * step) AS window_start
  FROM (SELECT *, unnest(range(6)) AS step FROM errors) GROUP BY ALL
)
SELECT service_name, window_start, sum(n)::bigint AS error_count,
       first(error_type ORDER BY n DESC, error_type) AS top_error_type, max(n) AS top_type_count
FROM counts GROUP BY service_name, window_start HAVING sum(n) >= 10
"""

STREAM_JOB_STATE = f"""{EVENTS_CTE}
SELECT DISTINCT ON (service_name, job_id)
       service_name, job_id, job_status, event_time AS updated_at, engine_name,
       min(event_time) OVER job AS first_seen_at,
       count(*) FILTER (job_event = 'started') OVER job AS attempts
FROM jobs WINDOW job AS (PARTITION BY service_name, job_id) ORDER BY event_time DESC, event_id DESC
"""

STREAM_JOB_WATCHDOG = f"""{EVENTS_CTE}
SELECT service_name, job_id, event_id, job_status, engine_name,
       event_time + INTERVAL 30 MINUTE AS alert_at,
       lead(event_time) OVER job AS resolved_at, lead(job_event) OVER job AS resolved_by
FROM jobs WHERE event_time <= TIMESTAMP '2025-07-01'
WINDOW job AS (PARTITION BY service_name, job_id ORDER BY event_time, event_id)
QUALIFY job_event IN ('started', 'validating')
    AND alert_at < coalesce(resolved_at, TIMESTAMP '2025-07-01')
"""

STREAM_QUEUE_METRICS = JOB_QUEUE_METRICS

STREAM_GRID_UPSERT = f"""{READINGS}
SELECT ba_code, data_type, fueltype, period_start, last(x ORDER BY fetched_at, x) AS value_mw,
       max(fetched_at) AS fetched_at, min(fetched_at) AS first_fetched_at
FROM readings WHERE period_start IS NOT NULL AND x IS NOT NULL GROUP BY ALL
"""

_LATEST_READINGS = f"""{READINGS},
revised AS (
  SELECT DISTINCT ON (ba_code, data_type, fueltype, period_start) *
  FROM (SELECT *, try_cast(x AS decimal(24, 6)) AS mw FROM readings)
  WHERE period_start IS NOT NULL AND mw IS NOT NULL ORDER BY fetched_at DESC, mw DESC
)"""

STREAM_DAILY_GENERATION = f"""{_LATEST_READINGS},
days AS (
  SELECT ba_code, reading_date, coalesce(fuel_category, 'Other') AS fuel_category,
         count(*) AS n, sum(mw) AS total, min(mw) AS low, max(mw) AS high
  FROM revised WHERE data_type = 'generation' GROUP BY ALL
)
SELECT ba_code, reading_date, fuel_category, n AS reading_count, total::double AS total_gen,
       low::double AS min_gen, high::double AS max_gen,
       100 * total::double / nullif(sum(total) OVER (PARTITION BY ba_code, reading_date), 0)
         AS pct_of_day
FROM days
"""

STREAM_HOURLY_DEMAND = f"""{_LATEST_READINGS}
SELECT ba_code, hour(period_start)::int AS hour_of_day, count(*) AS reading_count,
       avg(mw) AS avg_demand, min(mw)::double AS min_demand, max(mw)::double AS max_demand,
       avg(mw) / nullif(avg(avg(mw)) OVER (PARTITION BY ba_code), 0) AS peak_factor
FROM revised WHERE data_type = 'demand' GROUP BY ba_code, hour_of_day
"""

STREAM_RESPONSE_INTAKE = f"""
SELECT feed, fetched_at::date AS fetch_date,
       CASE WHEN http_status IS DISTINCT FROM 200 THEN 'http_error'
            WHEN coalesce({trimmed("payload")}, '') = '' THEN 'empty'
            WHEN json_valid(payload) THEN 'usable' ELSE 'malformed' END AS outcome,
       count(*) AS responses, coalesce(sum(length(payload)), 0)::bigint AS payload_chars
FROM api_responses GROUP BY ALL
"""
