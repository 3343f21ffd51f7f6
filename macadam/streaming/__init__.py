"""Incrementally update tables from incoming files with Structured Streaming.

No watermarks are used, so late data is never dropped.
"""
