"""Structured Streaming jobs.

Every sink is written from ``foreachBatch`` into a folder named after the
micro-batch id with overwrite semantics, so a batch replayed after a failure
or restart replaces its own output instead of adding to it; together with the
source offsets kept in the checkpoint this gives exactly-once results.
"""
