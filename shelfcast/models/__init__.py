"""Data model layers: staging, intermediate metrics, marts and forecasting features."""
