"""Structured Streaming versions of the incremental jobs.

Each job reads a table folder as a file stream, keeps its progress and
state in a checkpoint under a target folder, and publishes results so that
a restart neither loses nor repeats work. Jobs run with an
``availableNow`` trigger by default (process what has landed, then stop),
which suits scheduled runs; pass ``trigger={"processingTime": "1 minute"}``
to keep them running.
"""
