"""Incremental jobs on Structured Streaming.

Every job reads files with a declared schema, keeps its progress in a checkpoint, runs
with ``availableNow`` (process what is there, then stop) and writes each micro-batch into
its own ``batch_id`` partition with dynamic overwrite. A batch that is replayed after a
failure therefore replaces its own earlier output instead of adding to it.
"""
