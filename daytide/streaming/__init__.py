"""Streaming ingestion of landed files."""
