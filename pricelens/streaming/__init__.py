"""Structured Streaming jobs that incrementally update output tables as files arrive.

Rows can arrive weeks late and must never be dropped, so a watermark could never evict state. History
is therefore kept in the output tables, where it can be pruned by date, rather than in the state store.
Writes are idempotent by batch id, so replaying a micro-batch after a restart adds no duplicates.
"""
