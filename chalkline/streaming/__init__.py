"""Structured Streaming jobs.

Log rows can arrive days late. Most jobs must not drop late data, so they have no watermark:
they keep their state in stored tables, and each batch updates only the affected partitions.
``windows`` and ``archive`` use a watermark instead, and let Spark evict older state.
"""
