"""Structured Streaming jobs that incrementally update stored tables.

Each job provides a class for live streams and a ``(spark, data_dir)`` function that replays the
logs in a data directory through it. The jobs do not use watermarks because they must process
arbitrarily late records; use the RocksDB state store if deduplication state exceeds executor memory.
"""
