"""Datasets for the accuracy, inventory, economy, weather and business dashboards."""
