"""Persisted tables that are updated incrementally from batches of delivered lines, without a full rebuild."""
