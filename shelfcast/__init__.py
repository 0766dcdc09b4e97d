"""Retail demand analytics on Spark: ingestion, models, checks, history, dashboards, forecasts."""

__version__ = "0.1.0"
