"""Reusable job patterns: run logs, file ETL, daily snapshots and SQL views."""
