"""Structured Streaming jobs that update the vault, marts and monitors from the change feed.

No job uses a watermark, because changes must be applied however late they arrive. Most jobs keep
their state in stored tables, which batch jobs can also read. Each micro-batch is a single
idempotent commit, so Spark's at-least-once delivery yields exactly-once results.
"""
