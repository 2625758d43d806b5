"""Streaming queries that incrementally update tables from index rows, quotes and files.

Statistics can be revised years later, so no watermarks are used and late data is never dropped. State is kept in
built-in aggregates, which use partial aggregation before the shuffle and hold bounded state per key. Each ``start_*``
function stores its checkpoint next to its tables and resumes from it when restarted with the same output directory.
"""
