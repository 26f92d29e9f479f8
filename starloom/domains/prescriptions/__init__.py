"""Yearly prescribing totals: file ingestion, the prescribing warehouse and drug analytics."""
