"""Streaming jobs that incrementally update tables from source rows.

Corrections can arrive months late, so rows must never be dropped by a watermark, and a state store would
grow unbounded on the executors. Stream state is therefore kept in keyed tables, where each micro-batch
rewrites only the files that contain its keys. Results are independent of arrival order and batch
boundaries.
"""
