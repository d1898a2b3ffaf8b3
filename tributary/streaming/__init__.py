"""Structured Streaming versions of the pipeline's jobs.

Every stream reads files with a declared schema, keeps its progress in a
checkpoint folder (a restart reads only files it has not seen), and can run
with an available-now trigger (process everything, then stop) or a fixed
interval.  Stateful upserts run in ``foreachBatch`` with idempotent,
versioned table commits, so a micro-batch retried after a failure gives the
same tables.
"""
