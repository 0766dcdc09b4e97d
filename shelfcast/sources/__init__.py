"""Data I/O: input table definitions, stored tables and shared scratch space."""
