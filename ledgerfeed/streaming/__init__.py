"""Structured Streaming jobs: the export driven by arriving records, and the ledger ingest."""
