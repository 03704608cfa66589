"""Structured Streaming jobs over broker records.

Each job reads records as a stream, applies the same operators as the batch
jobs, and writes through a checkpointed sink: file sinks (with their commit
log) or ``foreachBatch`` writers that key every write by batch id, so a
retried micro-batch replaces its own output instead of duplicating it.
"""
