"""File-based batch jobs for ingestion, reporting and table maintenance."""
