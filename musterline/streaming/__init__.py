"""Structured Streaming jobs that incrementally update a stored table as files arrive.

Marks can arrive many weeks late and must never be dropped, so there are no watermarks.
Instead, every update is idempotent: duplicates, arrival order, batch boundaries and restarts cannot
change a result. No stream uses a state store. Each micro-batch reads and rewrites only the affected
partitions of the stored tables.

Each job is a ``LiveJob``, whose ``start`` returns the running query. The matching ``stream_*``
function processes all available data and returns the table; given a trigger interval as ``every``,
it runs continuously instead. ``files_per_batch`` splits a large backlog into micro-batches.
"""
