"""DuckDB SQL reference implementations of the prescribing queries."""

from starloom.domains.duckdb_dialect import US_STATES, listed, trimmed

_OPIOID_PATTERN = (
    "hydrocodone|oxycodone|morphine|fentanyl|codeine|tramadol|methadone|buprenorphine"
    "|hydromorphone|oxymorphone"
)
_ANTIBIOTIC_PATTERN = (
    "amoxicillin|azithromycin|ciprofloxacin|doxycycline|cephalexin|metronidazole|clindamycin"
    "|sulfamethoxazole|levofloxacin|penicillin"
)
_LINES_CTE = f"""
WITH named AS (SELECT *, coalesce(brand_name, generic_name) AS drug_name FROM prescriptions),
prescribers AS (
  SELECT DISTINCT ON (npi) npi, specialty,
         {trimmed("concat(provider_first_name, ' ', provider_last_name)")} AS provider_name
  FROM named ORDER BY line_seq
), drugs AS (
  SELECT DISTINCT ON (drug_name) drug_name, generic_name,
         regexp_matches(lower(coalesce(generic_name, '')), '{_OPIOID_PATTERN}') AS is_opioid,
         regexp_matches(lower(coalesce(generic_name, '')), '{_ANTIBIOTIC_PATTERN}') AS is_antibiotic
  FROM named ORDER BY line_seq
), lines AS (
  SELECT *, coalesce(total_claims, 0) AS claims, coalesce(total_drug_cost, 0) AS cost,
         coalesce(total_beneficiaries, 0) AS patients, coalesce(total_day_supply, 0) AS supply
  FROM (SELECT * EXCLUDE (specialty, generic_name) FROM named)
  LEFT JOIN prescribers USING (npi) LEFT JOIN drugs USING (drug_name)
)"""
_VOLUME_AGGREGATES = """sum(claims)::bigint AS total_claims, sum(cost)::double AS total_cost,
       sum(patients)::bigint AS total_beneficiaries"""

PRESCRIPTIONS_WAREHOUSE_LOAD = f"""{_LINES_CTE}
SELECT row_number() OVER (ORDER BY line_seq) AS fact_id, npi, provider_name,
       CASE regexp_matches(lower(provider_name), 'clinic|center|hospital|health|medical')
         WHEN true THEN 'Organization' WHEN false THEN 'Individual' END AS entity_type,
       drug_name, is_opioid, is_antibiotic,
       if(state_code SIMILAR TO 'CA|NY|TX|FL|IL|PA|OH|GA|NC|MI', 'Urban', 'Suburban/Rural')
         AS urban_rural,
       data_year, total_claims, total_drug_cost / nullif(total_claims, 0) AS avg_cost_per_claim
FROM lines
"""

PRESCRIBER_YEARLY_LOAD = f"""{_LINES_CTE},
years AS (
  SELECT npi, data_year, {_VOLUME_AGGREGATES}, count(DISTINCT drug_name) AS unique_drugs,
         sum(if(is_opioid, claims, 0))::bigint AS opioid_claims,
         100 * opioid_claims / nullif(sum(claims), 0) AS opioid_rate
  FROM lines WHERE npi IS NOT NULL GROUP BY npi, data_year
)
SELECT *, opioid_rate - lag(opioid_rate) OVER (PARTITION BY npi ORDER BY data_year)
            AS opioid_rate_change
FROM years
"""

PRESCRIBER_YEARS_UPKEEP = PRESCRIBER_YEARLY_LOAD

DRUG_CLASS_TRENDS = f"""{_LINES_CTE},
years AS (
  SELECT if(is_opioid, 'opioid', if(is_antibiotic, 'antibiotic', 'other')) AS drug_class,
         if(state_code SIMILAR TO 'CA|NY|TX|FL|IL|PA|OH|GA|NC|MI', 'Urban', 'Suburban/Rural')
           AS urban_rural,
         data_year, sum(claims)::bigint AS total_claims, sum(cost)::double AS total_cost,
         count(DISTINCT npi) AS prescriber_count,
         100 * sum(if(lower(drug_name) = own_generic, claims, 0)) / nullif(sum(claims), 0)
           AS generic_pct
  FROM lines JOIN (SELECT line_seq, lower(generic_name) AS own_generic FROM named) USING (line_seq)
  WHERE drug_name IS NOT NULL GROUP BY ALL
)
SELECT *, 100 * (total_cost / nullif(lag(total_cost) OVER pair, 0) - 1) AS cost_growth_pct
FROM years WINDOW pair AS (PARTITION BY drug_class, urban_rural ORDER BY data_year)
"""

PRESCRIBER_SUMMARY = f"""{_LINES_CTE}
SELECT npi, specialty, {_VOLUME_AGGREGATES}, sum(supply)::bigint AS total_day_supply,
       count(DISTINCT drug_name) AS unique_drugs,
       sum(cost) / nullif(sum(patients), 0) AS cost_per_beneficiary,
       sum(claims) / nullif(sum(patients), 0) AS claims_per_beneficiary,
       sum(cost) / nullif(sum(claims), 0) AS cost_per_claim
FROM lines WHERE npi IS NOT NULL GROUP BY ALL
"""

OPIOID_PRESCRIBING_RATES = f"""{_LINES_CTE}
SELECT npi, sum(claims) FILTER (is_opioid)::bigint AS opioid_claims,
       sum(cost) FILTER (is_opioid)::double AS opioid_cost,
       sum(patients) FILTER (is_opioid)::bigint AS opioid_beneficiaries,
       sum(supply) FILTER (is_opioid)::bigint AS opioid_day_supply,
       sum(claims)::bigint AS all_claims, 100 * opioid_claims / nullif(all_claims, 0) AS opioid_rate
FROM lines WHERE npi IN (SELECT npi FROM lines WHERE is_opioid) GROUP BY npi
"""

DRUG_UTILIZATION = f"""{_LINES_CTE}
SELECT drug_name, coalesce(data_year::varchar, 'all') AS scope, {_VOLUME_AGGREGATES},
       sum(supply)::bigint AS total_day_supply, count(DISTINCT npi) AS prescriber_count,
       sum(cost) / nullif(sum(claims), 0) AS cost_per_claim,
       sum(supply) / nullif(sum(claims), 0) AS days_per_claim
FROM lines WHERE drug_name IS NOT NULL GROUP BY drug_name, ROLLUP (data_year)
"""

DRUG_YEARS_UPKEEP = f"""
SELECT drug_name, scope::int AS data_year, * EXCLUDE (drug_name, scope)
FROM ({DRUG_UTILIZATION}) WHERE scope != 'all'
"""

PRESCRIBING_BY_SPECIALTY_AND_STATE = f"""{_LINES_CTE},
grouped AS (
  SELECT 'specialty' AS breakdown, specialty AS group_name, * FROM lines WHERE specialty IS NOT NULL
  UNION ALL SELECT 'state', state_code, * FROM lines WHERE state_code IN {listed(US_STATES)}
)
SELECT breakdown, group_name, {_VOLUME_AGGREGATES}, count(DISTINCT npi) AS prescriber_count,
       count(DISTINCT drug_name) AS unique_drugs,
       sum(claims) / nullif(prescriber_count, 0) AS claims_per_prescriber,
       sum(cost) / nullif(sum(claims), 0) AS cost_per_claim,
       sum(cost) / nullif(sum(patients), 0) AS cost_per_beneficiary,
       sum(claims) / nullif(sum(patients), 0) AS claims_per_beneficiary
FROM grouped GROUP BY breakdown, group_name
"""

COLUMN_PROFILE = """
WITH numbers AS (
  FROM (SELECT COLUMNS('^total_|line_seq|data_year')::double FROM prescriptions)
  UNPIVOT INCLUDE NULLS (x FOR column_name IN (COLUMNS(*)))
), texts AS (
  FROM (SELECT COLUMNS('npi|_name|city|state_code|specialty') FROM prescriptions)
  UNPIVOT INCLUDE NULLS (x FOR column_name IN (COLUMNS(*)))
)
SELECT column_name, count(*) AS row_count, count(*) - count(x) AS null_count, min(x) AS min_value,
       max(x) AS max_value, avg(x) AS mean_value, NULL AS distinct_count
FROM numbers GROUP BY column_name
UNION ALL
SELECT column_name, count(*), count(*) - count(x), NULL, NULL, NULL, count(DISTINCT x)
FROM texts GROUP BY column_name
"""

# Reference queries for representative columns of each warehouse view, run directly on the extract.
VIEW_COLUMNS = {
    "v_prescription_facts": f"""{_LINES_CTE}
        SELECT npi, provider_name, specialty, drug_name, generic_name, city, state_code, data_year,
               total_drug_cost
        FROM lines WHERE npi IS NOT NULL AND drug_name IS NOT NULL""",
    "v_opioid_prescribers": f"""{_LINES_CTE}
        SELECT npi, state_code, sum(total_claims) AS opioid_claims,
               sum(total_drug_cost) AS opioid_cost, sum(total_beneficiaries) AS opioid_beneficiaries
        FROM lines WHERE npi IS NOT NULL AND is_opioid GROUP BY ALL""",
    "v_specialty_summary": f"""{_LINES_CTE}
        SELECT specialty, data_year, count(DISTINCT npi) AS prescriber_count,
               sum(total_drug_cost) AS total_cost,
               avg(total_drug_cost / nullif(total_claims, 0)) AS avg_cost_per_claim
        FROM lines WHERE npi IS NOT NULL GROUP BY ALL""",
}
