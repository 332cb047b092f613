"""Structured Streaming jobs.

These jobs accept arbitrarily late events, so they set no watermark and their state grows with the
feed. On a cluster, keep that state off-heap by setting
``spark.sql.streaming.stateStore.providerClass`` to Spark's RocksDB provider.
"""
