"""Vendor feed ingestion: incremental load planning, change detection and load attempt logging."""
