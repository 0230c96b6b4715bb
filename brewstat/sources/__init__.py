"""Readers and writers: raw feeds, marts, result hand-off and flat exports."""

from brewstat.sources.raw import RAW_SCHEMAS, RAW_TABLES, RawSource, read_raw

__all__ = ["RAW_SCHEMAS", "RAW_TABLES", "RawSource", "read_raw"]
