"""History tables for retail mart snapshots and source data revisions."""
