"""Readers that turn the raw feeds into typed staging rows."""
