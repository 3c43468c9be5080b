"""Streaming jobs that update tables incrementally.

Rows may arrive out of order and arbitrarily late, so there is no watermark after which state could be
evicted. Job state is therefore stored in tables partitioned by date or by key, rather than in the
state store, and each micro-batch reads and rewrites only the affected partitions.
"""
