"""Structured Streaming versions of the reports and the incremental loader."""
