"""Public spending awards: procurement KPIs, the awards warehouse and daily incremental loads."""
