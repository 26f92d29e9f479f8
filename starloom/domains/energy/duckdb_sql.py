"""DuckDB SQL that defines the expected results of the grid queries."""

from starloom.domains.duckdb_dialect import number, rounded, parse_hour

READINGS = f"""
WITH readings AS (
  SELECT *, {parse_hour("period_text")} AS period_start, period_start::date AS reading_date,
         {number("value_text")} AS x, if(data_type = 'demand', x, NULL) AS demand_mw,
         if(data_type = 'generation', x, NULL) AS generation_mw,
         min(ba_region) OVER (PARTITION BY ba_code) AS region,
         min(ba_name) OVER (PARTITION BY ba_code) AS authority,
         CASE WHEN fueltype IN ('COL', 'NG', 'OIL') THEN 'Fossil'
              WHEN fueltype = 'NUC' THEN 'Nuclear'
              WHEN fueltype IN ('SUN', 'WND', 'WAT', 'BIO', 'GEO') THEN 'Renewable'
              WHEN fueltype IN ('PS', 'BAT') THEN 'Storage'
              WHEN fueltype IS NOT NULL THEN 'Other' END AS fuel_category
  FROM grid_readings
), demand AS (FROM readings WHERE data_type = 'demand'),
generation AS (FROM readings WHERE data_type = 'generation'),
measured AS (FROM demand UNION ALL FROM generation)"""

RENEWABLE_PENETRATION_RUN = f"""{READINGS}
SELECT ba_code, reading_date,
       coalesce(sum(x) FILTER (fueltype IN ('SUN', 'WND', 'WAT', 'OTH')), 0) AS renewable_mwh,
       coalesce(sum(x) FILTER (fueltype IN ('NG', 'COL', 'PET')), 0) AS fossil_mwh,
       coalesce(sum(x) FILTER (fueltype = 'NUC'), 0) AS nuclear_mwh,
       coalesce(sum(if(fueltype SIMILAR TO 'SUN|WND|WAT|OTH|NG|COL|PET|NUC', 0, x)), 0)
         AS other_mwh,
       coalesce(sum(x), 0) AS total_mwh,
       100 * renewable_mwh / nullif(total_mwh, 0) AS renewable_pct,
       100 * fossil_mwh / nullif(total_mwh, 0) AS fossil_pct
FROM generation WHERE period_start IS NOT NULL GROUP BY ba_code, reading_date
"""

WEEKDAY_LOAD_PROFILE = f"""{READINGS},
known AS (
  SELECT *, (isodow(period_start) - 1)::int AS day_of_week FROM demand
  WHERE period_start IS NOT NULL AND x IS NOT NULL
)
SELECT ba_code, day_of_week, day_of_week IN (5, 6) AS is_weekend, count(*) AS reading_count,
       sum(x) AS total_demand, avg(x) AS avg_demand, min(x) AS min_demand, max(x) AS max_demand,
       avg(x) / nullif(avg(avg(x)) OVER (PARTITION BY ba_code), 0) AS day_factor
FROM known GROUP BY day_of_week, ROLLUP (ba_code)
"""

GRID_INTERCHANGE_LOAD = f"""
WITH flows AS (
  SELECT ba_code, neighbor_code, {parse_hour("period_text")} AS hour, {number("value_text")} AS x
  FROM grid_interchange WHERE neighbor_code IS NOT NULL AND hour IS NOT NULL AND x IS NOT NULL
  QUALIFY row_number() OVER (
    PARTITION BY ba_code, neighbor_code, hour ORDER BY fetched_at DESC, x DESC) = 1
), regions AS (SELECT ba_code AS code, min(ba_region) AS area FROM grid_readings GROUP BY ALL)
SELECT coalesce(own.area, 'Unknown') AS region, coalesce(other.area, 'Unknown') AS neighbor_region,
       hour::date AS flow_date, count(*) AS flow_count,
       count(DISTINCT (ba_code, neighbor_code)) AS tie_count, sum(if(x > 0, x, 0)) AS export_mwh,
       sum(if(x < 0, -x, 0)) AS import_mwh, sum(x) AS net_export_mwh
FROM flows LEFT JOIN regions own ON own.code = ba_code
LEFT JOIN regions other ON other.code = neighbor_code GROUP BY ALL
"""

GRID_CAPACITY_FACTORS = f"""{READINGS},
output AS (
  SELECT DISTINCT ON (ba_code, fueltype, period_start) * FROM generation
  WHERE fueltype IS NOT NULL AND period_start IS NOT NULL AND x IS NOT NULL
  ORDER BY fetched_at DESC, x DESC
), rated AS (
  SELECT *, (SELECT arg_max(nameplate_mw, (effective_date, capacity_seq)) FROM grid_capacity c
             WHERE c.ba_code = output.ba_code AND c.fueltype = output.fueltype
               AND effective_date <= reading_date AND nameplate_mw > 0) AS rating
  FROM output
)
SELECT ba_code, fueltype, count(*) AS hours, sum(x) AS generation_mwh, count(rating) AS rated_hours,
       arg_max(rating, period_start) AS nameplate_mw,
       sum(x) FILTER (rating > 0) / sum(rating) AS capacity_factor, max(x / rating) AS peak_use
FROM rated GROUP BY ALL
"""

PENETRATION_SUMMARY = f"""
SELECT ba_code, count(*) AS days, avg(renewable_pct) AS avg_renewable_pct,
       min(renewable_pct) AS min_renewable_pct, max(renewable_pct) AS max_renewable_pct,
       sum(total_mwh) AS total_mwh
FROM ({RENEWABLE_PENETRATION_RUN}) GROUP BY ROLLUP (ba_code) HAVING count(*) > 0
"""

GENERATION_SUMMARY = f"""{READINGS}
SELECT ba_code, count(*) AS readings, count(DISTINCT reading_date) AS days,
       coalesce(sum(x), 0) AS total_mwh, avg(x) AS avg_mwh
FROM generation WHERE period_start IS NOT NULL GROUP BY ROLLUP (ba_code) HAVING count(*) > 0
"""

GRID_WAREHOUSE_LOAD = f"""{READINGS}
SELECT ba_code, region AS ba_region,
       CASE WHEN region = 'Western' THEN 'America/Los_Angeles'
            WHEN region IN ('Central', 'Texas') THEN 'America/Chicago'
            ELSE 'America/New_York' END AS timezone,
       period_start, hour(period_start) BETWEEN 14 AND 19 AS is_peak_hour,
       isodow(period_start) > 5 AS is_weekend, data_type, fueltype, fuel_category,
       fueltype IN ('NUC', 'SUN', 'WND', 'WAT', 'GEO', 'BAT') AS is_clean, demand_mw, generation_mw
FROM measured
"""

GRID_TIMESERIES_GATES = f"""{READINGS},
steps AS (
  SELECT ba_code,
         period_start - lag(period_start) OVER (PARTITION BY ba_code ORDER BY period_start) AS step
  FROM measured WHERE period_start IS NOT NULL GROUP BY ba_code, period_start
), by_hour AS (
  SELECT ba_code,
         count(*) / (SELECT datediff('hour', min(period_start), max(period_start)) + 1
                     FROM measured) AS coverage,
         coalesce(avg((step <= INTERVAL 4 HOUR)::int), 1) AS continuity
  FROM steps GROUP BY ba_code
), by_row AS (
  SELECT ba_code, count(DISTINCT (data_type, fueltype, period_start)) / count(*) AS consistency,
         count(*) FILTER (demand_mw > 0 OR generation_mw >= 0) / count(*) AS in_range
  FROM measured WHERE period_start IS NOT NULL GROUP BY ba_code
)
SELECT *, (consistency + in_range + coverage + continuity) / 4 AS overall,
       consistency >= 0.95 AND in_range >= 0.98 AND coverage >= 0.9 AND continuity >= 0.9 AS passed
FROM by_row JOIN by_hour USING (ba_code)
"""

GRID_MISSING_INTERVALS = f"""{READINGS},
known AS (
  SELECT ba_code, period_start,
         lag(period_start) OVER (PARTITION BY ba_code ORDER BY period_start) AS previous
  FROM demand WHERE period_start IS NOT NULL AND x IS NOT NULL GROUP BY ba_code, period_start
)
SELECT ba_code, previous + INTERVAL 1 HOUR AS gap_start, period_start - INTERVAL 1 HOUR AS gap_end,
       datediff('hour', previous, period_start) - 1 AS missing_hours, missing_hours > 3 AS is_breach
FROM known WHERE missing_hours > 0
"""

AUTHORITY_DEMAND_PROFILE = f"""{READINGS}
SELECT ba_code, count(x) AS reading_count, coalesce(sum(x), 0) AS total_demand,
       avg(x) AS avg_demand, max(x) AS peak_demand, min(x) AS min_demand, stddev(x) AS demand_std,
       coalesce(avg(x) / nullif(max(x), 0), 0) AS load_factor,
       max(x) / nullif(avg(x), 0) AS peak_ratio
FROM demand GROUP BY ba_code
"""

GENERATION_MIX = f"""{READINGS}
SELECT fueltype, fuel_category, count(x) AS reading_count, coalesce(sum(x), 0) AS total_gen,
       avg(x) AS avg_gen, max(x) AS max_gen,
       100 * total_gen / nullif(sum(sum(x)) OVER (), 0) AS pct_of_total
FROM generation WHERE fueltype IS NOT NULL GROUP BY fueltype, fuel_category
"""

DAILY_GENERATION = f"""{READINGS}
SELECT ba_code, reading_date, coalesce(fuel_category, 'Other') AS fuel_category,
       count(x) AS reading_count, coalesce(sum(x), 0) AS total_gen, max(x) AS max_gen
FROM generation WHERE period_start IS NOT NULL GROUP BY ALL
"""

HOURLY_LOAD_PROFILE = f"""{READINGS},
profile AS (
  SELECT ba_code, hour(period_start)::int AS hour_of_day, count(*) AS reading_count,
         sum(x) AS total_demand, avg(x) AS avg_demand, min(x) AS min_demand, max(x) AS max_demand
  FROM demand WHERE period_start IS NOT NULL AND x IS NOT NULL
  GROUP BY hour_of_day, ROLLUP (ba_code)
)
SELECT *, avg_demand / nullif(avg(avg_demand) OVER (PARTITION BY ba_code), 0) AS peak_factor
FROM profile
"""

REGIONAL_ENERGY_BALANCE = f"""{READINGS},
areas AS (
  SELECT 'authority' AS grain, ba_code AS area, * FROM measured
  UNION ALL SELECT 'region', region, * FROM measured WHERE region IS NOT NULL
)
SELECT grain, area, count(DISTINCT ba_code) AS authorities,
       coalesce(sum(demand_mw), 0) AS total_demand,
       coalesce(sum(generation_mw), 0) AS total_generation,
       coalesce(sum(generation_mw) FILTER (fuel_category = 'Renewable'), 0) AS renewable_generation,
       total_generation - total_demand AS net_generation, max(demand_mw) AS peak_demand,
       coalesce(100 * renewable_generation / nullif(total_generation, 0), 0) AS renewable_pct
FROM areas GROUP BY grain, area
"""

DEMAND_FORECAST_ACCURACY = f"""{READINGS},
newest AS (
  SELECT DISTINCT ON (ba_code, period_start, data_type) * FROM readings WHERE x IS NOT NULL
  ORDER BY fetched_at DESC, x DESC
), errors AS (
  SELECT ba_code, a.reading_date, abs(f.x - a.x) / a.x AS miss
  FROM newest a JOIN newest f USING (ba_code, period_start)
  WHERE a.data_type = 'demand' AND f.data_type = 'forecast' AND a.x > 0
)
SELECT ba_code, reading_date, count(*) AS paired_hours, 100 * avg(miss) AS mape_pct,
       1 - avg(miss) AS accuracy, 100 * max(miss) AS worst_error_pct
FROM errors GROUP BY ALL
"""

# Representative columns of each warehouse view, computed directly from the extract.
VIEW_COLUMNS = {
    "v_grid_operations": f"""{READINGS}
        SELECT ba_code, authority AS ba_name, period_start, dayname(period_start) AS day_name,
               fuel_category, demand_mw, generation_mw
        FROM measured WHERE period_start IS NOT NULL""",
    "v_regional_demand": f"""{READINGS}
        SELECT region AS ba_region, reading_date AS full_date, hour(period_start) AS hour,
               sum(x) AS total_demand, avg(x) AS avg_demand, max(x) AS peak_demand
        FROM demand WHERE period_start IS NOT NULL GROUP BY ALL""",
    "v_renewable_share": f"""{READINGS}
        SELECT ba_code, reading_date AS full_date,
               sum(if(fuel_category = 'Renewable', x, 0)) AS renewable_mw, sum(x) AS total_mw,
               {rounded("100 * renewable_mw / nullif(total_mw, 0)", 2)} AS renewable_pct
        FROM generation WHERE period_start IS NOT NULL AND fueltype IS NOT NULL
        GROUP BY ba_code, reading_date""",
}
