"""Structured Streaming versions of the feeds and current-state tables.

Every query keeps its progress in a checkpoint folder under the run's
workspace, so a stopped query restarts where it left off: file sinks commit
each batch exactly once through their metadata log, and ``foreachBatch``
sinks replace or upsert rows idempotently, so replaying a batch after a
failure neither loses nor doubles rows.
"""
