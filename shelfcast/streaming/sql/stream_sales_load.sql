-- Streaming the payloads gives the same table as loading them at once.
SELECT * FROM ${sales_load}
