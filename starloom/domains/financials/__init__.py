"""Company filings: reported facts, data quality, ratios, benchmarks and valuation."""
