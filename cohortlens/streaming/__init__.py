"""Structured Streaming versions of the coverage and coding-quality tables.

Rows arrive as files in a folder; a checkpointed streaming aggregation keeps
the per-year state and a ``foreachBatch`` sink rewrites the current result
table after each micro-batch. On restart from the same checkpoint Spark
replays only uncommitted input, so rows are neither lost nor counted twice,
and the result equals the batch analysis over everything that arrived.

There is no watermark on purpose: a registration or episode arriving years
late must still update its year, and the state is one row per year (or year
and type), so it stays small however long the stream runs.
"""
