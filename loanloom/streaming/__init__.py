"""Structured Streaming jobs that incrementally update stored tables.

Each job checkpoints inside its output directory and commits every micro-batch under its batch ID, so it can be stopped
and restarted at any point without losing or duplicating data. Late data is always processed: there are no watermarks,
and state grows with the number of keys.
"""
