"""SQL views of the prescribing warehouse."""

PRESCRIPTION_FACTS = """
SELECT npi, provider_name, specialty, drug_name, generic_name, is_opioid, is_antibiotic,
       city, state_code, state_name, data_year,
       total_claims, total_day_supply, total_drug_cost, total_beneficiaries, avg_cost_per_claim
FROM {fact_prescriptions}
JOIN {dim_prescriber} USING (prescriber_id)
JOIN {dim_drug} USING (drug_id)
JOIN {dim_year} USING (year_id)
LEFT JOIN {dim_location} USING (location_id)
"""

OPIOID_PRESCRIBERS = """
WITH totals AS (
  SELECT prescriber_id, state_code,
         sum(total_claims) AS opioid_claims,
         sum(total_drug_cost) AS opioid_cost,
         sum(total_beneficiaries) AS opioid_beneficiaries
  FROM {fact_prescriptions}
  JOIN {dim_drug} USING (drug_id)
  LEFT JOIN {dim_location} USING (location_id)
  WHERE is_opioid
  GROUP BY ALL
)
SELECT npi, provider_name, specialty, totals.* EXCEPT (prescriber_id)
FROM totals
JOIN {dim_prescriber} USING (prescriber_id)
"""

SPECIALTY_SUMMARY = """
WITH prescribers AS (
  SELECT prescriber_id, year_id, sum(total_claims) AS claims, sum(total_drug_cost) AS cost,
         sum(avg_cost_per_claim) AS ratio_sum, count(avg_cost_per_claim) AS ratios
  FROM {fact_prescriptions}
  GROUP BY ALL
)
SELECT specialty, data_year,
       count(*) AS prescriber_count,
       sum(claims) AS total_claims,
       sum(cost) AS total_cost,
       try_divide(sum(ratio_sum), sum(ratios)) AS avg_cost_per_claim
FROM prescribers
JOIN {dim_prescriber} USING (prescriber_id)
JOIN {dim_year} USING (year_id)
GROUP BY ALL
"""

VIEWS = {
    "v_prescription_facts": PRESCRIPTION_FACTS,
    "v_opioid_prescribers": OPIOID_PRESCRIBERS,
    "v_specialty_summary": SPECIALTY_SUMMARY,
}
