"""Structured Streaming runners for the flows.

Every runner reads a change stream (Kafka, or an archive folder read file by file),
does its work per micro-batch in ``foreachBatch`` with the same DataFrame functions as
the batch jobs, and writes replay-safe output: a micro-batch written again after a
restart replaces its own earlier output.
"""
