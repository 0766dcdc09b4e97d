"""Multi-step pipelines: model run, monthly refresh, backfill and incremental mart update."""
