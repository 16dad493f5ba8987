"""Structured Streaming forms of the event jobs.

Each stream reads a log folder with an explicit schema and keeps its progress
in a checkpoint. Streams that maintain tables write one folder per
micro-batch (``batch=<id>``), overwritten if the batch is replayed, so a
restart after a failure neither loses nor repeats a change.
"""
