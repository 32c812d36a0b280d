"""Ingestion: catalog, validate and load delivered files, then merge them into stored tables."""
