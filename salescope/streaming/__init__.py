"""Structured Streaming jobs over landed extract files.

Sinks write each micro-batch into its own `batch_id=N` partition with dynamic
partition overwrite, so a batch replayed after a failure replaces its own
output instead of adding to it; together with the query checkpoint (offsets
and state) this gives exactly-once results. Upserting sinks keep a changelog
of the rows each batch updated and are read back as the newest version per key.
"""
