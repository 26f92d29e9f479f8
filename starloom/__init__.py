"""Dimensional warehouses, quality gates and KPIs as Spark jobs."""

__version__ = "0.1.0"
