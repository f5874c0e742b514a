"""Shared storage utilities for publishing output, truncating lineage and committing batches."""
