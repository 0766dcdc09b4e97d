"""Structured Streaming jobs that incrementally update result tables.

The jobs use no watermark, so late data is never dropped. Results are independent of arrival
order and micro-batch boundaries, and batch processing is idempotent.
"""
