"""Streaming ingestion of the review feed."""
