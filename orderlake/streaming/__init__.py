"""Structured Streaming versions of the incremental loads.

Each stream runs ``foreachBatch`` micro-batches that merge into
date-partitioned lake tables by the rules of the batch jobs. Stored rows keep
their arrival, so a micro-batch holding older deliveries than the stored rows
still resolves to the latest arrival; merges are idempotent, so a micro-batch
replayed after a restart (from the streaming checkpoint) changes nothing.

A stream needs a lake of its own: facts are stored as in the batch jobs, but
its dimension, anomaly and quarantine tables have columns and rows that only
the stream's readers know.
"""
