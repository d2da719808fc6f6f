"""Structured Streaming jobs: landed files are read as a stream in arrival
order, state lives in Spark's checkpointed state store, and every sink write
is keyed by its batch id so a replayed batch overwrites, never duplicates."""
