"""Ingestion of the raw CSV feeds used by the analyses."""
