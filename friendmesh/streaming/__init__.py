"""Incremental maintenance as adjacency and profile files land.

Each job is a Structured Streaming query over a landing folder.  Progress
lives in the query's checkpoint; results are written per micro-batch with
the batch id as version, so a batch replayed after a failure rewrites the
same version instead of applying twice.
"""
