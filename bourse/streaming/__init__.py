"""Structured Streaming versions of the reports over the append-only price feed."""
