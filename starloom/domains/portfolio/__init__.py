"""Cross-domain jobs: a combined snapshot run, SQL view registration and a KPI scorecard."""
