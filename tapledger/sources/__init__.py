"""Readers and writers for Parquet tables, CSV feeds and reports, batch stores and replays."""
