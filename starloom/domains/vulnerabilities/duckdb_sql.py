"""DuckDB SQL equivalents of the vulnerability queries."""

from starloom.domains.duckdb_dialect import (
    json_items,
    json_list,
    json_number,
    json_text,
    number,
    usable,
    parse_date,
)

_SCORED_ADVISORIES_CTE = f"""
WITH advisories AS (
  SELECT {json_text("r", ".cve.id")} AS cve_id,
         ({json_list("r", ".cve.metrics.cvssMetricV31")}
          || {json_list("r", ".cve.metrics.cvssMetricV30")})[1] AS v3,
         {json_number("v3", ".cvssData.baseScore")} AS cvss_v3,
         {json_number("r", ".cve.metrics.cvssMetricV2[0].cvssData.baseScore")} AS cvss_v2,
         coalesce({json_text("v3", ".cvssData.baseSeverity")}, 'UNKNOWN') AS severity,
         list_filter(json_extract_string(r, '$.cve.weaknesses[*].description[*].value'),
                     lambda w: starts_with(w, 'CWE-')) AS weaknesses,
         list_filter({json_list("r", ".cve.descriptions")},
                     lambda d: {json_text("d", ".lang")} = 'en')[1] AS english
  FROM {usable("cves")}, {json_items("doc", ".vulnerabilities", "r")} WHERE cve_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY cve_id ORDER BY response_seq DESC, r_no DESC) = 1
), exploits AS (
  SELECT {json_text("r", ".cveID")} AS cve_id, true AS known,
         min({parse_date(json_text("r", ".dateAdded"))}) AS added
  FROM {usable("exploited")}, {json_items("doc", ".vulnerabilities", "r")}
  WHERE cve_id IS NOT NULL GROUP BY cve_id
), chances AS (
  SELECT {json_text("r", ".cve")} AS cve_id, {number(json_text("r", ".epss"))} AS epss
  FROM {usable("exploit_scores")}, {json_items("doc", ".data", "r")}
  QUALIFY row_number() OVER (PARTITION BY cve_id ORDER BY response_seq DESC, r_no DESC) = 1
), scored AS (
  SELECT *, known IS NOT NULL AS is_exploited,
         50 * coalesce(cvss_v3, cvss_v2, 5)::varchar::decimal(28, 15)
           + 300 * coalesce(epss, 0.01)::varchar::decimal(28, 15) + if(known, 300, 0) AS cents,
         if(abs(cents % 1) = 0.5, 2 * round(cents * 0.5), round(cents)) / 100 AS priority
  FROM advisories LEFT JOIN exploits USING (cve_id) LEFT JOIN chances USING (cve_id)
)"""

VULNERABILITY_PRIORITY_RUN = f"""{_SCORED_ADVISORIES_CTE}
SELECT cve_id, cvss_v3, cvss_v2, severity, nullif(array_to_string(weaknesses, ','), '') AS cwe_ids,
       nullif(left({json_text("english", ".value")}, 500), '') AS description,
       is_exploited, epss, priority
FROM scored
"""

WEAKNESS_FREQUENCY = f"""{_SCORED_ADVISORIES_CTE}
SELECT row_number() OVER (ORDER BY count(*) DESC, cwe_id)::int AS place, cwe_id,
       count(*) AS mentions, count(DISTINCT cve_id) AS vulnerabilities
FROM (SELECT cve_id, unnest(weaknesses) AS cwe_id FROM advisories)
GROUP BY cwe_id QUALIFY place <= 10
"""

SEVERITY_SUMMARY = f"""{_SCORED_ADVISORIES_CTE}
SELECT severity, count(*) AS vulnerabilities, count(known) AS exploited,
       avg(cvss_v3) AS avg_cvss_v3, avg(epss) AS avg_epss, avg(priority) AS avg_priority
FROM scored GROUP BY ROLLUP (severity) HAVING count(*) > 0
"""

TOP_PRIORITY = f"""{_SCORED_ADVISORIES_CTE}
SELECT row_number() OVER (ORDER BY priority DESC, cve_id)::int AS place,
       cve_id, priority, severity, cvss_v3, epss, is_exploited
FROM scored QUALIFY place <= 10
"""

EXPLOITED_CATALOG_STATS = f"""{_SCORED_ADVISORIES_CTE}
SELECT count(*) AS catalog_size,
       count(*) FILTER (DATE '2025-07-01' - added BETWEEN 0 AND 30) AS recent_additions
FROM exploits
"""
