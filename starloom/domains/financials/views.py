"""SQL views of the financials warehouse."""

FINANCIAL_FACTS = """
SELECT cik, entity_name, ticker, concept, category, fiscal_year, fiscal_period, quarter_label,
       fact_value, unit, form, filed, accession_number
FROM {fact_financials}
JOIN {dim_company} USING (company_id)
JOIN {dim_metric} USING (metric_id)
JOIN {dim_date} USING (date_id, fiscal_year)
"""

COMPANY_KPIS = """
SELECT cik, entity_name, ticker, fiscal_year, fiscal_period,
       gross_margin, operating_margin, net_margin, roa, roe,
       debt_to_equity, current_ratio, quick_ratio
FROM {company_period_ratios}
"""

VIEWS = {
    "v_financial_facts": FINANCIAL_FACTS,
    "v_company_kpis": COMPANY_KPIS,
}
