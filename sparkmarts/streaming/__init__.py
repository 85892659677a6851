"""Streaming ingestion and marts that are updated incrementally as files arrive.

Every stream checkpoints its progress and resumes without losing or duplicating rows. No stream uses a watermark:
late data is always processed, so state is retained indefinitely, on disk in RocksDB.
"""
