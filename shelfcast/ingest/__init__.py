"""Validate fetched JSON payloads, flatten them and upsert them into the stored source tables."""
