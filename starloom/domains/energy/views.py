"""SQL views of the grid warehouse."""

GRID_OPERATIONS = """
SELECT ba_code, ba_name, ba_region, period_start, full_date, hour, day_name, is_peak_hour,
       data_type, fuel_name, fuel_category, is_renewable, value, demand_mw, generation_mw
FROM {fact_readings}
JOIN {dim_authority} USING (authority_id)
JOIN {dim_hour} USING (hour_id)
LEFT JOIN {dim_fuel} USING (fuel_id)
"""

REGIONAL_DEMAND = """
SELECT ba_region, full_date, hour,
       sum(value) AS total_demand, avg(value) AS avg_demand, max(value) AS peak_demand
FROM {fact_readings}
JOIN {dim_authority} USING (authority_id)
JOIN {dim_hour} USING (hour_id)
WHERE data_type = 'demand'
GROUP BY ALL
"""

RENEWABLE_SHARE = """
WITH days AS (
  SELECT authority_id, full_date,
         sum(if(is_renewable, value, 0)) AS renewable_mw, sum(value) AS total_mw
  FROM {fact_readings}
  JOIN {dim_fuel} USING (fuel_id)
  JOIN {dim_hour} USING (hour_id)
  WHERE data_type = 'generation'
  GROUP BY ALL
)
SELECT ba_code, ba_name, ba_region, full_date, renewable_mw, total_mw,
       round(try_divide(100 * renewable_mw, total_mw), 2) AS renewable_pct
FROM days
JOIN {dim_authority} USING (authority_id)
"""

VIEWS = {
    "v_grid_operations": GRID_OPERATIONS,
    "v_regional_demand": REGIONAL_DEMAND,
    "v_renewable_share": RENEWABLE_SHARE,
}
