"""SQL views of the awards warehouse."""

AWARD_FACTS = """
SELECT awarding_agency, awarding_sub_agency, recipient_name, recipient_type,
       place_city, place_state, state_name, fiscal_year, fiscal_period,
       award_amount, total_outlays, award_type, naics_code, cfda_number, description
FROM {fact_awards}
JOIN {dim_agency} USING (agency_id)
JOIN {dim_recipient} USING (recipient_id)
JOIN {dim_date} USING (date_id)
LEFT JOIN {dim_location} USING (location_id)
"""

STATE_SPENDING = """
WITH places AS (
  SELECT location_id, date_id, count(*) AS awards,
         sum(award_amount) AS amount, count(award_amount) AS amounts
  FROM {fact_awards}
  GROUP BY ALL
)
SELECT place_state, state_name, fiscal_year,
       sum(awards) AS award_count,
       double(sum(amount)) AS total_spending,
       try_divide(double(sum(amount)), sum(amounts)) AS avg_award
FROM places
JOIN {dim_location} USING (location_id)
JOIN {dim_date} USING (date_id)
GROUP BY ALL
"""

TOP_RECIPIENTS = """
WITH totals AS (
  SELECT recipient_id, sum(award_amount) AS total_awards, count(*) AS award_count,
         avg(double(award_amount)) AS avg_award
  FROM {fact_awards}
  GROUP BY ALL
)
SELECT recipient_name, recipient_type, total_awards, award_count, avg_award
FROM totals
JOIN {dim_recipient} USING (recipient_id)
ORDER BY total_awards DESC
"""

VIEWS = {
    "v_award_facts": AWARD_FACTS,
    "v_state_spending": STATE_SPENDING,
    "v_top_recipients": TOP_RECIPIENTS,
}
