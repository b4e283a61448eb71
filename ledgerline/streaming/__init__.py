"""Structured Streaming jobs: items, vehicle sales and tab exports processed as they arrive.

Every job keeps its progress in a checkpoint folder: the file source records
which files each micro-batch took, and the sinks are either Spark's Parquet
file sink (exactly-once through its commit log) or ``foreachBatch`` writers
that are idempotent per batch id.  A job stopped at any point and started
again with the same checkpoint neither loses nor repeats input.
"""
