"""Per-series and pooled forecasting models, and their backtests."""
