"""Structured Streaming jobs that incrementally update result tables as samples and documents arrive.

Rows can arrive weeks late and none may be dropped, so a watermark could never evict state from
Spark's state store. Instead, each job persists its state in its own table, and a micro-batch
rewrites only the affected partitions.
"""
