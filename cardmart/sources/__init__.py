"""Readers and writers of the mart: raw tables, JSON files, HTTP payloads, JDBC, snapshots."""

from cardmart.sources.tables import conform, read_raw
from cardmart.sources.snapshots import append_table, read_snapshot, write_snapshot

__all__ = ["append_table", "conform", "read_raw", "read_snapshot", "write_snapshot"]
