"""Structured Streaming versions of the load and the live reports.

Sources are file streams with declared schemas.  Sinks are catalog tables
written from ``foreachBatch``: every write is logged per (query, batch,
table), so a micro-batch replayed after a restart skips the writes that
already committed.  Stateful results that change over time (daily counts,
current users, sessions) are written as a changelog tagged with the batch id;
the current table is the latest version of each key.
"""
