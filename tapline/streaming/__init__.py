"""Structured Streaming versions of landing, dedup and the summaries.

Feeds are read with declared schemas from file sources. Progress lives in
each query's checkpoint; stored results are written so that a batch re-run
after a restart changes nothing (file sink commit log, or state tables that
record the batch id they were written by).
"""
