"""DuckDB reference SQL for the expected results of the hospital queries."""

from starloom.domains.duckdb_dialect import (
    json_items,
    json_text,
    number,
    trimmed,
    usable,
)

_HOSPITALS_CTE = f"""
WITH facilities AS (
  SELECT response_seq, r_no, {trimmed(json_text("r", ".facility_id"))} AS facility_id,
         {json_text("r", ".facility_name")} AS facility_name, {json_text("r", ".state")} AS state,
         {json_text("r", ".hospital_type")} AS kind,
         {json_text("r", ".hospital_ownership")} AS ownership,
         {number(json_text("r", ".hospital_overall_rating"))} AS rating
  FROM {usable("hospitals")}, {json_items("doc", ".results", "r")}
)"""

HOSPITAL_QUALITY_RUN = f"""{_HOSPITALS_CTE},
gates(gate, score, threshold, checked, weight) AS (
  SELECT 'completeness',
         (count(facility_id) + count(facility_name) + count(state) + count(kind))
           / greatest(1, 4 * count(*)), 0.9::double, count(*), 0.25
  FROM facilities
  UNION ALL
  SELECT 'uniqueness', count(DISTINCT [facility_id]) / greatest(1, count(*)), 0.99, count(*), 0.25
  FROM facilities
  UNION ALL
  SELECT 'range_rating', coalesce(avg((rating BETWEEN 1 AND 5)::int), 0), 0.95, count(rating), 0.15
  FROM facilities
  UNION ALL
  SELECT 'suppression', coalesce(avg(({number(json_text("r", ".score"))} IS NOT NULL)::int), 1),
         0.6, count(*), 0.2
  FROM {usable("hospital_measures")}, {json_items("doc", ".results", "r")}
)
SELECT gate, score, threshold, score >= threshold AS passed, checked FROM gates
UNION ALL SELECT 'overall', sum(score * weight) / 0.85, NULL, NULL, NULL FROM gates
"""

HOSPITAL_RATING_COMPARISON = f"""{_HOSPITALS_CTE}
SELECT ['state', 'ownership', 'all'][grouping(state, ownership)] AS breakdown,
       coalesce(state, ownership, '') AS group_name, count(*) AS hospitals, count(rating) AS rated,
       avg(rating) AS avg_rating, median(rating) AS median_rating,
       {", ".join(f"count(*) FILTER (rating = {n}) AS stars_{n}" for n in range(1, 6))}
FROM facilities GROUP BY GROUPING SETS ((state), (ownership), ())
HAVING breakdown = 'all' OR coalesce(state, ownership) IS NOT NULL
"""

HOSPITAL_EXTREMES = f"""{_HOSPITALS_CTE},
rated AS (
  SELECT DISTINCT ON (facility_id) * FROM facilities
  WHERE facility_id <> '' AND rating BETWEEN 1 AND 5 ORDER BY response_seq DESC, r_no DESC
)
SELECT board,
       row_number() OVER (PARTITION BY board ORDER BY way * rating, response_seq, r_no)::int
         AS place,
       facility_id, facility_name, state, rating
FROM (SELECT *, unnest(['best', 'worst']) AS board, unnest([-1, 1]) AS way FROM rated)
QUALIFY place <= 10
"""
